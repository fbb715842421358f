"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arcwise.operators.csr import Csr
from arcwise.operators.graph import Graph
from arcwise.session import session_settings, create_small_df
from arcwise.sources.tables import SCHEMAS
from arcwise.storage.scratch import get_checkpoint_folder

ALL_SCHEMAS = {
    **SCHEMAS,
    "graph_vertices": "id long, handle string, posts long, verified boolean",
}


def make_graph(
    spark: SparkSession, ids: Iterable[int], edges: Iterable[Sequence]
) -> Graph:
    vertices = create_small_df(spark, [(vertex,) for vertex in ids], "id long")
    return Graph(vertices, create_small_df(spark, edges, SCHEMAS["graph_edges"]))


def make_csr(spark: SparkSession, indptr: Sequence[int], indices: Sequence[int]) -> Csr:
    return Csr(
        create_small_df(
            spark, [(0, len(indptr) - 1, len(indices), True)], SCHEMAS["graph_metadata"]
        ),
        create_small_df(spark, enumerate(indptr), SCHEMAS["csr_indptr"]),
        create_small_df(spark, enumerate(indices), SCHEMAS["csr_indices"]),
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write rows to the Parquet input tables. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in ALL_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return conn.sql(sql).to_arrow_table()


def to_row_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two multisets of rows are equal, using a relative tolerance for floats."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-15)
        return type(a) is type(b) and a == b

    actual, expected = (
        sorted(to_row_tuples(table), key=sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query with AQE disabled and return the total rows output by its table scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if re.search("parquet|InMemory", node.nodeName()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action in the local session and return the shuffle bytes written."""

    def get_total_shuffle_bytes() -> int:
        sc = spark._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    bytes_written = get_total_shuffle_bytes() - bytes_before
    assert bytes_written > 0, "no shuffle was seen"
    return bytes_written


def list_scratch_entries(spark: SparkSession) -> set[Path]:
    return set(Path(urlparse(get_checkpoint_folder(spark)).path).iterdir())
