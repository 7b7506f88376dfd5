"""String helpers shared by all feeds. Rules are ASCII-only, so keys do not depend on locale or Unicode version."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    substring_index,
    translate,
    when,
)

WHITESPACE = " \t\r\n"


def strip(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE))


def ascii_upper(text: Column) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def second_token(text: Column) -> Column:
    """Return the second space-delimited token (`4. close` -> `close`), or null if the text has no space."""
    return when(
        text.contains(" "), substring_index(substring_index(text, " ", 2), " ", -1)
    )


def field_name(label: Column) -> Column:
    """Convert a label to upper snake case (`Adj Close` -> `ADJ_CLOSE`)."""
    return translate(label, string.ascii_lowercase + " ", string.ascii_uppercase + "_")


def non_empty(texts: Column) -> Column:
    """Remove nulls and empty strings from an array."""
    return F.filter(texts, lambda text: text != "")


def flat_name(levels: Column) -> Column:
    """Flatten a multi-level header (`[ABC, Close]` -> `ABC_Close`), skipping empty levels."""
    return concat_ws("_", non_empty(levels))


def sql_literal(value: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
