"""Strict CSV line parsing. Spark's built-in reader repairs malformed quoting instead of reporting it."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    try_element_at,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
FIELD_AND_COMMA_PATTERN = rf"({_FIELD}),"


def split_record(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(FIELD_AND_COMMA_PATTERN)
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(RECORD_PATTERN), transform(quoted_fields, _unquote)
    )


def field_at(fields: Column, position: Column | int) -> Column:
    """Return the field at a 1-based position, or null if it is missing or empty."""
    return nullif(try_element_at(fields, lit(position)), lit(""))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
