"""Parse responses from the JSON daily-series API.

A valid response maps dates to fields under a single top-level key:
`{"Time Series (Daily)": {"2025-09-26": {"1. open": "13.45", ..., "5. volume": "243500"}}}`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    explode,
    explode_outer,
    get,
    map_keys,
    map_values,
    transform,
    try_variant_get,
    when,
)

from daybook.functions.json import object_keys, parse_document
from daybook.functions.numbers import parse_number, parse_whole_number
from daybook.functions.text import second_token
from daybook.functions.times import parse_iso_date
from daybook.operators.columns import evaluate_once, not_null

# JSON path of the series and the price field names in an API response.
SERIES_PATH = "$['Time Series (Daily)']"
PRICE_FIELDS = ("open", "high", "low", "close")

STATUS_OK = "ok"


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add the parsed `document` and a `status`: missing, malformed, no_series, empty_series or ok."""
    document = col("document")
    entry_count = array_size(object_keys(document, SERIES_PATH))
    status = (
        when(entry_count > 0, STATUS_OK)
        .when(col("payload").isNull(), "missing")
        .when(object_keys(document).isNull(), "malformed")
        .when(entry_count.isNull(), "no_series")
        .otherwise("empty_series")
    )
    return evaluate_once(
        evaluate_once(payloads, document=parse_document(col("payload"))), status=status
    )


def extract_series(document: Column) -> Column:
    """Extract the series as a map of date keys to field maps. Entries that are not objects become null."""
    return try_variant_get(document, SERIES_PATH, "map<string,map<string,string>>")


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each response once for storage, adding `status` and `series`. Keep `payload` only if it is invalid."""
    parsed = (
        classify_payloads(payloads)
        .withColumn("series", extract_series(col("document")))
        .drop("document")
    )
    return parsed.withColumn(
        "payload", when(col("status") != STATUS_OK, col("payload"))
    )


def explode_payload_entries(payloads: DataFrame) -> DataFrame:
    """Explode each series into one row per entry, with `date_key` and `fields`.

    Accepts raw payloads or the output of `parsed_payloads`. Invalid payloads produce no rows.
    """
    series = (
        col("series")
        if "series" in payloads.columns
        else extract_series(parse_document(col("payload")))
    )
    return payloads.select(
        "payload_id",
        "symbol",
        "fetched_at",
        explode(series).alias("date_key", "fields"),
    )


def payload_bars(payloads: DataFrame) -> DataFrame:
    """Return one typed bar per entry with a valid date. Missing or unparseable fields become null."""
    return not_null(_parse_entries(explode_payload_entries(payloads)), "date")


def parse_bars_with_status(payloads: DataFrame) -> DataFrame:
    """Compute `payload_bars` and every response's `status` in one pass. Rows with a null `date` are not bars."""
    entries = explode_outer(extract_series(col("document"))).alias("date_key", "fields")
    return _parse_entries(
        classify_payloads(payloads).select(
            "payload_id", "symbol", "fetched_at", "status", entries
        )
    )


def _parse_entries(entries: DataFrame) -> DataFrame:
    with_field_names = evaluate_once(
        entries,
        date=parse_iso_date(col("date_key")),
        names=transform(map_keys("fields"), second_token),
    )

    def get_field(name: str) -> Column:
        return get(
            map_values("fields"), (array_position("names", name) - 1).cast("int")
        )

    return with_field_names.select(
        *entries.drop("date_key", "fields").columns,
        "date",
        *(parse_number(get_field(name)).alias(name) for name in PRICE_FIELDS),
        parse_whole_number(get_field("volume")).alias("volume"),
    )
