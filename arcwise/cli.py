"""Rank, convert and check CSR graphs, benchmark the engines, and publish their results."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from arcwise.operators.pagerank import DEFAULT_SETTINGS, RankSettings
from arcwise.operators.run_records import with_summary_text
from arcwise.plans.batches import (
    DEFAULT_ENGINES,
    NO_CORE_EXIT,
    RESULT_FILE,
    Isolation,
    run_batch,
)
from arcwise.plans.csr_graphs import csr_validate
from arcwise.plans.engines import ENGINES, Workload, run_engine
from arcwise.plans.reports import COMPARISON_TITLES, publish_comparison
from arcwise.session import build_session, can_schedule_task
from arcwise.sources.graph_files import export_csr, read_csr
from arcwise.sources.result_files import read_runs_csv
from arcwise.storage.snapshots import current_snapshot, read_output

HEAP_CONFIG_KEYS = ("spark.driver.memory", "spark.executor.memory")
SOURCE_HELP = "a folder of CSR tables, or a .duckdb or .db file"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    settings = dict(args.conf)
    if args.heap and not getattr(args, "isolate", False):
        settings |= dict.fromkeys(HEAP_CONFIG_KEYS, args.heap)
    spark = build_session(args.master, {"spark.log.level": "ERROR", **settings})
    return args.command(spark, args)


def engine(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one engine and print its result line."""
    if args.core_wait is not None and not can_schedule_task(spark, args.core_wait):
        return NO_CORE_EXIT
    run_engine(spark, args.name, _build_workload(args), args.output)
    return 0


def batch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run engines in turn and write a record for each; fail if any engine does."""
    isolation = Isolation(
        args.heap, args.sample_interval, dict(args.conf), args.core_wait
    )
    apart = isolation if args.isolate else None
    ended = run_batch(spark, _build_workload(args), args.engine, args.output, apart)
    summary = with_summary_text(ended.runs).orderBy("run_id")
    summary.select("engine", "status", "peak_rss_human", "total_text").show(
        truncate=False
    )
    print(f"Records are in {ended.csv_path}")
    return ended.exit_code


def export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Convert CSR arrays to vertex and edge tables, and print the manifest."""
    csr = read_csr(spark, args.source, args.prefix, args.memory_limit)
    _, manifest = export_csr(csr, args.output)
    print(json.dumps(manifest._asdict(), indent=2))
    return 0


def validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check CSR arrays; fail if they break a rule."""
    reader = {"prefix": args.prefix, "memory_limit": args.memory_limit}
    counts = csr_validate(spark, args.source, output_dir=args.output, **reader)
    counts.orderBy("rule").show()
    return int(not counts.filter("violations > 0").isEmpty())


def report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the comparison table of result files; fail if one has no data row."""
    paths = {}
    for scenario, path in args.results:
        batch_output = current_snapshot(spark, path)
        paths[scenario] = batch_output.path(RESULT_FILE) if batch_output else path
    comparison = publish_comparison(read_runs_csv(spark, paths), args.output)
    comparison.orderBy("file_id").select(*COMPARISON_TITLES).show(truncate=False)
    errors = read_output(spark, args.output, "errors")
    if errors.isEmpty():
        return 0
    errors.show(truncate=False)
    return 1


def _build_workload(args: argparse.Namespace) -> Workload:
    settings = RankSettings(args.reset_probability, args.tol, args.max_iter)
    return Workload(
        args.source, settings, args.prefix, args.memory_limit, args.export_dir
    )


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--master", help="Spark master, such as local[8]")
    session.add_argument("--heap", help="heap size of Spark's JVMs, such as 16g")
    session.add_argument(
        "--conf", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--source", required=True, help=SOURCE_HELP)
    source.add_argument(
        "--prefix", help="which graph to read from a file that holds several"
    )
    source.add_argument(
        "--memory-limit", help="cap on the database reader, such as 200MB"
    )

    ranking = argparse.ArgumentParser(add_help=False)
    ranking.add_argument(
        "--reset-probability", type=float, default=DEFAULT_SETTINGS.reset
    )
    ranking.add_argument("--tol", type=float, default=DEFAULT_SETTINGS.tol)
    ranking.add_argument("--max-iter", type=int, help="cap on iterations")
    ranking.add_argument(
        "--export-dir", help="keep the exported vertex and edge tables here"
    )

    parser = argparse.ArgumentParser(prog="arcwise", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name, purpose = command.__name__, command.__doc__
        options = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        options.set_defaults(command=command)
        return options

    options = add(engine, source, ranking, session)
    options.add_argument("name", choices=ENGINES)
    options.add_argument("--output", help="folder for the ranks")
    options.add_argument(
        "--core-wait", type=float, help="seconds to wait for a core at most"
    )

    options = add(batch, source, ranking, session)
    default = f"repeatable; by default {' and '.join(DEFAULT_ENGINES)}"
    options.add_argument(
        "--engine", choices=ENGINES, action="append", default=[], help=default
    )
    options.add_argument("--output", required=True, help="folder for the result file")
    apart = (
        "run each engine as its own application within --heap, and measure its memory"
    )
    options.add_argument("--isolate", action="store_true", help=apart)
    options.add_argument(
        "--sample-interval", type=float, default=Isolation.sample_interval
    )
    options.add_argument("--core-wait", type=float, default=Isolation.core_wait)

    options = add(export, source, session)
    options.add_argument("--output", required=True, help="folder for the tables")

    options = add(validate, source, session)
    options.add_argument("--output", help="folder for the offending rows")

    options = add(report, session)
    options.add_argument("results", type=_pair, nargs="+", metavar="SCENARIO=PATH")
    options.add_argument("--output", required=True, help="folder for the comparison")
    return parser
