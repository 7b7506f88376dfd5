"""Parse and normalise ticker symbols from user-entered settings."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, coalesce, split, transform

from daybook.functions.json import parse_document, string_elements
from daybook.functions.text import ascii_upper, non_empty, strip


def normalize_symbol(text: Column) -> Column:
    return ascii_upper(strip(text))


def parse_list_entries(text: Column) -> Column:
    """Return the strings in a JSON array, falling back to splitting on commas. Entries are not normalised."""
    return coalesce(string_elements(parse_document(text)), split(text, ","))


def parse_symbol_list(text: Column) -> Column:
    """Parse a list into distinct, normalised, non-blank symbols. Return null for null input."""
    return array_distinct(
        non_empty(transform(parse_list_entries(text), normalize_symbol))
    )
