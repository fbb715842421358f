"""Parallel reader for CSR arrays stored in a DuckDB database file.

The file contains `<prefix>_metadata`, `<prefix>_indptr_edges` and `<prefix>_indices_edges`. The
arrays have no position column, so positions are derived from storage order. Each task opens the
file read-only, so it must be available at the same path on all executors. Requires `duckdb`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from arcwise.operators.csr import Csr
from arcwise.operators.ordering import with_row_number
from arcwise.operators.sizing import choose_partition_count
from arcwise.session import create_small_df
from arcwise.sources.tables import SCHEMAS

# Table name suffixes, appended to the graph's prefix.
METADATA_SUFFIX = "_metadata"
INDPTR_SUFFIX = "_indptr_edges"
INDICES_SUFFIX = "_indices_edges"
MAPPING_SUFFIX = "_mapping_user"

# Matches DuckDB's row group size, so that row id ranges never scan the same row group twice.
ROWS_PER_READ = 122_880


def read_csr_database(
    spark: SparkSession,
    path: str,
    prefix: str | None = None,
    memory_limit: str | None = None,
) -> Csr:
    """Read a graph's three CSR tables. `prefix` is required only if the file has multiple graphs.

    `memory_limit` (e.g. '200MB') caps DuckDB's memory usage in each task.
    """
    import duckdb

    config = _reader_settings(memory_limit)
    with duckdb.connect(path, read_only=True, config=config) as conn:
        prefix = _resolve_prefix(conn, prefix)

        def read_part(suffix: str, **dtypes: str) -> DataFrame:
            return _read_in_order(
                spark, conn, path, config, _quote_identifier(prefix + suffix), dtypes
            )

        indptr = read_part(INDPTR_SUFFIX, ptr="bigint")
        indices = read_part(INDICES_SUFFIX, target="bigint")
        metadata_types = {
            "n_nodes": "bigint",
            "n_edges": "bigint",
            "directed": "boolean",
        }
        relation = conn.sql(
            f"SELECT * FROM {_quote_identifier(prefix + METADATA_SUFFIX)} ORDER BY rowid"
        )
        if "first_id" in relation.columns:
            metadata = read_part(
                METADATA_SUFFIX, first_id="bigint", **metadata_types
            ).drop("pos")
        else:
            # Without per-block metadata, the first row covers the whole graph and ids start at 0.
            rows = (
                relation.limit(1)
                .project(f"0 AS first_id, {_build_casts(metadata_types)}")
                .fetchall()
            )
            metadata = create_small_df(spark, rows, SCHEMAS["graph_metadata"])
    return Csr(metadata, indptr, indices)


def read_id_mapping(
    spark: SparkSession,
    path: str,
    prefix: str | None = None,
    memory_limit: str | None = None,
) -> DataFrame:
    """Read the table that maps each vertex index (`pos`) to its original `id`."""
    import duckdb

    config = _reader_settings(memory_limit)
    with duckdb.connect(path, read_only=True, config=config) as conn:
        table = _quote_identifier(
            _resolve_prefix(conn, prefix, MAPPING_SUFFIX) + MAPPING_SUFFIX
        )
        return _read_in_order(spark, conn, path, config, table, {"id": "bigint"})


def _reader_settings(memory_limit: str | None) -> dict:
    return {"threads": 1, **({"memory_limit": memory_limit} if memory_limit else {})}


def _read_in_order(
    spark: SparkSession,
    conn,
    path: str,
    config: dict,
    table: str,
    dtypes: dict[str, str],
) -> DataFrame:
    """Read columns in parallel by row id range, adding each row's storage-order index as `pos`."""
    ((row_count, rowid_end),) = conn.sql(
        f"SELECT count(*), coalesce(max(rowid) + 1, 0) FROM {table}"
    ).fetchall()
    query = f"SELECT rowid AS pos, {_build_casts(dtypes)} FROM {table}"
    step = ROWS_PER_READ

    # This closure does not reference the package, so executors do not need it installed.
    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import duckdb

        with duckdb.connect(path, read_only=True, config=config) as task_conn:
            for batch in batches:
                for start in batch.column(0).to_pylist():
                    chunk = task_conn.sql(
                        f"{query} WHERE rowid >= {start} AND rowid < {start + step}"
                    )
                    yield from chunk.to_arrow_reader(step)

    num_partitions = min(
        choose_partition_count(spark, row_count), rowid_end // step + 1
    )
    schema = ", ".join(
        ["pos bigint", *(f"{name} {dtype}" for name, dtype in dtypes.items())]
    )
    df = spark.range(0, rowid_end, step, num_partitions).mapInArrow(read_ranges, schema)
    if row_count == rowid_end:
        return df
    # Deleted rows leave gaps in the row ids.
    renumbered = with_row_number(
        df.withColumnRenamed("pos", "row_id"), ["row_id"], "pos"
    )
    return renumbered.select("pos", *dtypes)


def _resolve_prefix(conn, prefix: str | None, *extra_suffixes: str) -> str:
    """Resolve the graph's table prefix and validate that all required tables exist."""
    tables = [name for (name,) in conn.sql("SHOW TABLES").fetchall()]
    prefixes = [
        name.removesuffix(INDPTR_SUFFIX)
        for name in tables
        if name.endswith(INDPTR_SUFFIX)
    ]
    if not prefix and len(prefixes) != 1:
        raise ValueError(f"expected one graph in the database file, found {prefixes}")
    prefix = prefix or prefixes[0]
    required = (
        prefix + suffix
        for suffix in (METADATA_SUFFIX, INDPTR_SUFFIX, INDICES_SUFFIX, *extra_suffixes)
    )
    if missing := [name for name in required if name not in tables]:
        raise ValueError(
            f"the database file lacks {', '.join(missing)}; its graphs are {prefixes}"
        )
    return prefix


def _build_casts(dtypes: dict[str, str]) -> str:
    return ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
    )


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
