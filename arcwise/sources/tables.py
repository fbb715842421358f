"""Input table schemas and readers. Each table is a `<name>.parquet` file or directory."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES_PER_CORE = 256 << 20

SCHEMAS = {
    "graph_metadata": "first_id long, n_nodes long, n_edges long, directed boolean",
    "csr_indptr": "pos long, ptr long",
    "csr_indices": "pos long, target long",
    "graph_edges": "src long, dst long",
    "new_edges": "src long, dst long",
    "graph_catalog": "db string, n_nodes long, n_edges long, directed boolean",
    "bench_runs": (
        "run_id long, batch_id long, engine string, db string, reset_probability double,"
        " tol double, max_iter long, db_memory_limit string, driver_memory string,"
        " shuffle_partitions long, sample_interval double, root_pid long,"
        " started_at timestamp_ntz, returncode long"
    ),
    "process_samples": (
        "run_id long, tick long, pid long, ppid long, rss_bytes long, sampled_at timestamp_ntz"
    ),
    "run_logs": "run_id long, line_no long, line string",
    "result_files": "file_id long, scenario string, written_at timestamp_ntz, csv_text string",
    "part": "p_partkey long",
    "lineitem": "l_orderkey long, l_partkey long",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema. Raises ValueError on missing columns."""
    schema = StructType.fromDDL(SCHEMAS[name])
    df = read_columns(spark, data_dir, name, schema.names)
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def read_columns(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns without casting. Raises ValueError on missing columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    missing = [column for column in columns if column not in map(str.lower, df.columns)]
    if missing:
        raise ValueError(
            f"the table {name} lacks {', '.join(missing)}; it has {df.columns}"
        )
    return df.select(*columns)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files in its directory.

    A backlog is processed in micro-batches of about `batch_bytes`, so that progress is checkpointed
    incrementally.
    """
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(posixpath.join(data_dir, f"{{{name}}}.parquet"))
