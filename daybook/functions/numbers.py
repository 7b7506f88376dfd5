"""Numeric parsing. Unparseable, infinite and NaN values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    greatest,
    least,
    lit,
    raise_error,
    when,
)

# Stricter than a cast, which also accepts `7d`, `0x1p3`, `NaN` and `inf`.
NUMBER_PATTERN = r"\A[ \t\r\n]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t\r\n]*+\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"

LONG_LIMIT = float(2**63)
EXACT_DOUBLE_LIMIT = float(2**53)


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null input."""
    # Spark orders NaN above infinity.
    return F.abs(value) < float("inf")


def is_positive(value: Column) -> Column:
    """Return true for finite positive numbers. This form supports Parquet predicate pushdown."""
    return (value > 0) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def clip(value: Column, limit: Column | float) -> Column:
    """Clip a non-null value to the range [-limit, limit]."""
    return greatest(least(value, lit(limit)), -lit(limit))


def truncate(value: Column, strict: bool = False) -> Column:
    """Truncate a double toward zero, returning null on bigint overflow. With `strict`, raise on fractional values."""
    integer = when(
        (value >= -LONG_LIMIT) & (value < LONG_LIMIT), value.try_cast("bigint")
    )
    if not strict:
        return integer
    return when(
        integer != value, raise_error(format_string("%s is not a whole number", value))
    ).otherwise(integer)


def parse_number(text: Column) -> Column:
    """Parse a double from text such as `12`, `-.5` or `3.1e+06`, allowing surrounding whitespace."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse a bigint from text containing only digits and an optional sign."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse numeric text as a bigint, truncating toward zero. Integers beyond double precision stay exact."""
    value = text.try_cast("double")
    exact_integer = when(F.abs(value) >= EXACT_DOUBLE_LIMIT, text.try_cast("bigint"))
    return when(text.rlike(NUMBER_PATTERN), coalesce(exact_integer, truncate(value)))
