"""Strict JSON parsing built on Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    map_keys,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_document(text: Column) -> Column:
    """Parse text into a variant, or return null unless it contains exactly one JSON value.

    Spark stops reading after the first value and would accept `{} junk`. To detect trailing content, the
    text is wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return when(is_single_value, try_variant_get(parsed, "$[0]", "variant"))

    # Bind the result to a lambda argument so that the text is parsed once rather than once per reference.
    return transform(array(wrapped), unwrap)[0]


def object_keys(document: Column, path: str = "$") -> Column:
    """Return the keys of the object at `path`, or null if there is no object."""
    return map_keys(try_variant_get(document, path, "map<string,boolean>"))


def string_elements(document: Column) -> Column:
    """Return the string elements of a JSON array, or null if the document is not an array."""
    elements = try_variant_get(document, "$", "array<variant>")
    strings = F.filter(elements, lambda element: schema_of_variant(element) == "STRING")
    return strings.cast("array<string>")
