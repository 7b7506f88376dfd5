"""Parse the numbered lines of session CSV files against their schemas.

Each parser returns one row per record, with typed columns or the `reason` the record is invalid. Header
rows are also kept, so that files with no records still appear in the output.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    max_by,
    octet_length,
    size,
    struct,
    when,
)

from daybook.functions.arrays import first_position
from daybook.functions.csv import field_at, split_record
from daybook.functions.numbers import parse_integer
from daybook.functions.text import ascii_lower
from daybook.functions.times import parse_time
from daybook.operators.columns import any_of, evaluate_once, not_null
from daybook.operators.numbering import OFFSET, SERIAL, with_scan_row_number
from daybook.scratch import materialize
from daybook.sources.landing import (
    has_content_column,
    split_content_into_lines,
    strip_trailing_cr,
)
from daybook.sources.session_files import (
    CHANNEL_FILE,
    FILE_KEY,
    FILE_METADATA_COLUMNS,
    LINE_END,
    TIMESTAMP_FILE,
    explode_file_lines,
    filter_session_files,
)
from daybook.tables import CHANNEL_RECORD, TIMESTAMP_RECORD
from daybook.warehouse import Field

FILE_SCHEMAS = {CHANNEL_FILE: CHANNEL_RECORD, TIMESTAMP_FILE: TIMESTAMP_RECORD}
FIELDS = {field.name: field for schema in FILE_SCHEMAS.values() for field in schema}
PARSERS = {"bigint": parse_integer, "timestamp_ntz": parse_time}
PARSED_COLUMNS = [*FILE_KEY, "line_no", *FIELDS, "reason", "record_text"]
# The reader skips the byte order mark, but it still counts toward the file size.
BYTE_ORDER_MARK_BYTES = 3


def is_header() -> Column:
    return col("line_no") == 1


def split_lines(lines: DataFrame) -> DataFrame:
    """Split headers and non-empty records into string `fields`, which is null if the quoting is malformed."""
    return evaluate_once(
        lines.filter(is_header() | (col("line") != "")),
        fields=split_record(col("line")),
    )


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Parse fields by their position in the file's schema, ignoring the column names in the header."""

    def lookup_by_file(values: Mapping[str, int]) -> Column:
        return coalesce(
            *(when(col("file_name") == file, value) for file, value in values.items())
        )

    positions = {
        name: lookup_by_file(
            {
                file: schema.index(field) + 1
                for file, schema in FILE_SCHEMAS.items()
                if field in schema
            }
        )
        for name, field in FIELDS.items()
    }
    field_count = lookup_by_file(
        {file: len(schema) for file, schema in FILE_SCHEMAS.items()}
    )
    return _parse(lines, positions, field_count).drop("line", "fields")


def parse_contents(files: DataFrame) -> DataFrame:
    """Apply `parse_by_position` to a table of file contents and materialize the result for reuse."""
    parsed = materialize(parse_by_position(explode_file_lines(files)))
    return parsed.withColumns(
        {
            "file_bytes": lit(None).cast("bigint"),
            "modified_at": lit(None).cast("timestamp"),
        }
    )


def parse_landed(text: DataFrame) -> DataFrame:
    """Apply `parse_by_position` to whole files or lines from a landing folder, keeping `FILE_METADATA_COLUMNS`.

    Whole files must already be deduplicated with `deduplicate_session_files` and take one pass with no shuffle.
    For line input, duplicate files are dropped here. Lines are parsed during the scan and materialized. Only then
    is it known which line is a file's header, and whether a trailing CR on the last line is data (no LF follows it).
    """
    if has_content_column(text):
        lines = split_content_into_lines(filter_session_files(text), LINE_END)
        return parse_by_position(lines).select(*PARSED_COLUMNS, *FILE_METADATA_COLUMNS)

    line = col("line")
    # Line numbers are not known yet, so treat lines as records. Mark empty lines as headers so they are not dropped.
    provisional_records = filter_session_files(text).withColumns(
        {
            "line": strip_trailing_cr(line),
            "line_no": when(strip_trailing_cr(line) == "", 1).otherwise(2),
            "line_bytes": octet_length(line) + 1,
            "with_return": when(line.endswith("\r"), line),
        }
    )
    split_aggregates = [
        first("file_bytes").alias("size"),
        F.sum("line_bytes").alias("bytes"),
        count("*").alias("lines"),
        max_by("with_return", SERIAL).alias("line"),
    ]
    parsed = parse_by_position(provisional_records).withColumn("is_empty", is_header())
    numbered = with_scan_row_number(
        parsed, ["path"], ["split"], "line_no", _describe_splits, split_aggregates
    )

    last_record = col("last_record")
    is_last = col("line_no") == last_record["line_no"]
    overrides = {
        name: when(is_last, last_record[name]).otherwise(col(name))
        for name in (*FIELDS, "reason", "record_text")
    }
    lines = numbered.filter(is_header() | is_last | ~col("is_empty")).withColumns(
        overrides
    )
    return lines.withColumn("reason", when(~is_header(), col("reason"))).select(
        *PARSED_COLUMNS, *FILE_METADATA_COLUMNS
    )


def parse_header_layouts(lines: DataFrame, file_name: str) -> DataFrame:
    """Return the `field_count` and column `positions` of each file named `file_name` with a parseable header.

    Column names are matched case-insensitively.
    """
    schema = FILE_SCHEMAS[file_name]

    def find_position(field: Field) -> Column:
        return (
            first_position(col("fields"), field.name)
            if field in schema
            else lit(None).cast("int")
        )

    headers = lines.filter(
        (col("file_name") == file_name) & is_header() & (col("line") != "")
    )
    parsed_headers = not_null(
        split_lines(headers.withColumn("line", ascii_lower(col("line")))), "fields"
    )
    positions = struct(
        *(find_position(field).alias(name) for name, field in FIELDS.items())
    )
    return parsed_headers.select(
        *FILE_KEY, size("fields").alias("field_count"), positions.alias("positions")
    )


def parse_by_header(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse files that have a layout from `parse_header_layouts`. Columns missing from a header use their defaults."""
    positions = {name: col("positions")[name] for name in FIELDS}
    with_defaults = {
        name: when(positions[name].isNull(), FIELDS[name].default).otherwise(col(name))
        for name in FIELDS
    }
    parsed = _parse(lines.join(layouts, FILE_KEY), positions, col("field_count"))
    return parsed.withColumns(with_defaults).select(*PARSED_COLUMNS)


def good_records(parsed: DataFrame, file_name: str) -> DataFrame:
    """Return the valid records from files named `file_name`, with `drop_id` and the schema's columns."""
    valid_records = parsed.filter(
        ~is_header() & col("reason").isNull() & (col("file_name") == file_name)
    )
    return valid_records.select(
        "drop_id", *(field.name for field in FILE_SCHEMAS[file_name])
    )


def bad_records(parsed: DataFrame) -> DataFrame:
    return not_null(parsed, "reason").select(
        *FILE_KEY, "line_no", "reason", "record_text"
    )


def _describe_splits(splits: DataFrame) -> DataFrame:
    """Keep the splits of each file's first copy by path, reparsing the last line if the file ends in a bare CR."""
    file_window = Window.partitionBy("path")
    lacks_line_feed = (F.sum("bytes").over(file_window) - col("size")).isin(
        1, 1 - BYTE_ORDER_MARK_BYTES
    )
    ends_with_bare_cr = (
        lacks_line_feed
        & (col("split") == F.max("split").over(file_window))
        & col("line").isNotNull()
    )
    annotated_splits = filter_session_files(splits).withColumns(
        {
            "line_no": when(
                ends_with_bare_cr, F.sum("lines").over(file_window)
            ).otherwise(1),
            "is_original": col("path")
            == F.min("path").over(Window.partitionBy(*FILE_KEY)),
        }
    )
    last_record = when(~is_header(), struct(*PARSED_COLUMNS)).alias("last_record")
    return parse_by_position(annotated_splits.filter("is_original")).select(
        "path", "split", OFFSET, last_record
    )


def _parse(
    lines: DataFrame, positions: Mapping[str, Column], field_count: Column
) -> DataFrame:
    fields = col("fields")
    raw_values = {name: field_at(fields, positions[name]) for name in FIELDS}
    typed_values = {
        name: PARSERS[field.type](raw_values[name])
        for name, field in FIELDS.items()
        if field.type in PARSERS
    }
    # The first matching error becomes the reason. Unparseable values are reported by column name.
    error_conditions = {
        "quoting": fields.isNull(),
        "field_count": size(fields) != field_count,
        **{
            name: col(name).isNull() & raw_values[name].isNotNull()
            for name in typed_values
        },
        "too_long": any_of(
            *(
                length(name) > field.width
                for name, field in FIELDS.items()
                if field.width
            )
        ),
    }
    reason = when(
        ~is_header(),
        coalesce(
            *(when(condition, name) for name, condition in error_conditions.items())
        ),
    )
    validated = evaluate_once(
        split_lines(lines), **raw_values | typed_values
    ).withColumn("reason", reason)
    return validated.withColumn(
        "record_text", when(col("reason").isNotNull(), col("line"))
    )
