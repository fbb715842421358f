"""Numeric parsing and null- and zero-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 1024**3

# Stricter than a cast, which would also accept "2d", "nan" or "0x1p3" as numbers.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# A JVM heap size, such as "16g" or "4096M". The units are successive powers of 1024.
HEAP_SIZE_PATTERN = r"\A([0-9]{1,6})([kmgtKMGT])\z"
HEAP_UNITS = "kmgt"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding spaces; null if invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_heap_bytes(text: Column) -> Column:
    """Parse a JVM heap size into bytes, or return null if it is invalid."""
    amount = F.regexp_extract(text, HEAP_SIZE_PATTERN, 1).try_cast("long")
    exponent = F.instr(
        F.lit(HEAP_UNITS), F.lower(F.regexp_extract(text, HEAP_SIZE_PATTERN, 2))
    )
    return amount * F.pow(F.lit(1024), exponent).cast("long")


def zero_if_negligible(value: Column, tolerance: float) -> Column:
    """Replace nulls and values smaller in magnitude than `tolerance` with 0."""
    return F.when(F.abs(value) >= tolerance, value).otherwise(0.0)


def power_of_two_floor(count: Column) -> Column:
    """Round `count` down to the nearest power of two, returning 0 for 0."""
    highest_bit = F.length(F.bin(count)) - 1
    return F.when(count > 0, F.pow(F.lit(2), highest_bit).cast("long")).otherwise(0)


def total(column: Column | str, name: str | None = None) -> Column:
    """Sum `column`, defaulting to 0. The result keeps the column name unless `name` is given."""
    return F.coalesce(F.sum(column), F.lit(0)).alias(name or column)
