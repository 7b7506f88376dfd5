"""Read price files from a landing folder: JSON daily-series documents and wide CSV downloads.

Files are stored at any depth under `json/` and `wide/`. A file may also be the only file in a folder
named after it. Each file is registered by a JSON Lines entry under `manifest/`, for example:

    {"file": "7.csv", "file_id": 7, "fetched_at": "2025-09-30T06:00:00", "symbols": "AAA,BBB", "header_lines": 2}

A wide file has the date in its first column and one line per header level. A file is not processed until
it appears in the manifest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    collect_list,
    get,
    lit,
    regexp_extract,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    url_decode,
    when,
)

from daybook.folders import Folder
from daybook.functions.csv import split_record
from daybook.functions.times import parse_time
from daybook.operators.columns import not_null
from daybook.operators.keyed import min_row_per_key
from daybook.operators.numbering import with_scan_row_number
from daybook.sources.landing import (
    has_content_column,
    split_content_into_lines,
    strip_trailing_cr,
)

JSON_FEED = "json"
WIDE_FEED = "wide"
MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "file string, file_id bigint, fetched_at string, symbols string, header_lines int"
)
FILE_NAME = r"/([^/]+\.(?:json|csv))(?:/[^/]+)?$"


def has_files(spark: SparkSession, landing_dir: str, feed: str) -> bool:
    folder = Folder(spark, landing_dir)
    return folder.exists(feed) and folder.exists(MANIFEST)


def join_manifest(listing: DataFrame, landing_dir: str) -> DataFrame:
    """Join one feed's file listing (`path`, `is_small`) to the manifest and deduplicate by `file_id`."""
    manifest = listing.sparkSession.read.schema(MANIFEST_SCHEMA).json(
        f"{landing_dir}/{MANIFEST}", recursiveFileLookup=True
    )
    manifest = not_null(
        manifest.withColumn("fetched_at", parse_time(col("fetched_at"))),
        "file_id",
        "fetched_at",
    )
    file_name = url_decode(
        replace(regexp_extract("path", FILE_NAME, 1), lit("+"), lit("%2B"))
    )
    files = listing.select("path", "is_small", file_name.alias("file")).join(
        manifest, "file"
    )
    return min_row_per_key(
        files.fillna({"header_lines": 1, "symbols": ""}), ["file_id"], ["path"]
    )


def to_payloads(files: DataFrame, documents: DataFrame) -> DataFrame:
    """Convert whole JSON files to the schema expected by `sources.payloads`."""
    joined = documents.join(files, "path").select(
        "file_id", "symbols", "fetched_at", "content"
    )
    return joined.toDF("payload_id", "symbol", "fetched_at", "payload")


def to_downloads(files: DataFrame, text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert wide files, read whole or by line, to the downloads and rows expected by `sources.wide_downloads`."""
    lines = split_content_into_lines(text) if has_content_column(text) else text
    records = lines.select(
        "path", "split", split_record(strip_trailing_cr(col("line"))).alias("fields")
    )
    numbered = with_scan_row_number(records, ["path"], ["split"], "line_no").join(
        files, "path"
    )
    numbered = numbered.withColumnRenamed("file_id", "download_id")
    cells = transform(
        F.slice("fields", 2, size("fields")), lambda cell: when(cell != "", cell)
    )
    is_header = col("line_no") <= col("header_lines")

    levels = sort_array(collect_list(struct("line_no", cells.alias("cells"))))["cells"]
    headers = (
        numbered.filter(is_header)
        .groupBy("download_id", "fetched_at", "symbols")
        .agg(levels.alias("levels"))
    )
    column_indices = sequence(
        lit(0), array_max(transform("levels", lambda level: array_size(level)))
    )
    headings = transform(
        column_indices,
        lambda index: transform("levels", lambda level: get(level, index)),
    )
    rows = numbered.filter(~is_header).select(
        "download_id",
        col("line_no").alias("row_no"),
        get("fields", 0).alias("date_text"),
        cells.alias("cells"),
    )
    return headers.withColumn("headings", headings).drop("levels"), rows
