"""Column expressions shared across operators. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "_row"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, so Spark does not re-evaluate it in lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function.

    Appending to an accumulator would copy it once per element. Instead, each element is combined
    with the one 1, 2, 4, ... positions before it (Hillis-Steele scan), taking O(log n) passes.
    """

    def scan_level(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan_array(array: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), array, scan_level)

    return let(values, scan_array)


def fingerprint(value: Column | str) -> list[Column]:
    """Return two 64-bit hashes, `key_a` and `key_b`, that together identify a value."""
    return [
        F.xxhash64(value).alias("key_a"),
        F.xxhash64(F.lit(1), value).alias("key_b"),
    ]


def pack_row() -> Column:
    """Pack all input columns into the `ROW` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias(ROW)


def unpack_row_with_fields(packed_df: DataFrame, results: Column) -> DataFrame:
    """Unpack `ROW` and append the `results` struct's fields, replacing columns of the same name."""
    structs_df = packed_df.select(ROW, results.alias("results"))
    row_names, result_names = (field.dataType.names for field in structs_df.schema)
    passthrough_names = [name for name in row_names if name.lower() not in result_names]
    return structs_df.select(
        *(F.col(ROW)[name].alias(name) for name in passthrough_names), "results.*"
    )


def with_fields(df: DataFrame, results: Column) -> DataFrame:
    """Append the `results` struct's fields to `df`, replacing columns of the same name."""
    return unpack_row_with_fields(
        df.select(pack_row(), results.alias("computed")), F.col("computed")
    )
