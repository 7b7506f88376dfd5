"""Handle session CSV files stored in a table of file contents or in a landing folder.

Files are stored at any depth of a landing folder as `drop_id=<n>/<file name>` or `drop_id=<n>.<file name>`.
A file may also be the only file in a folder with such a name, or in `drop_id=<n>/file_name=<file name>/`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
)

from daybook.operators.columns import evaluate_once
from daybook.operators.keyed import min_row_per_key
from daybook.sources.landing import repartition_by_file, write_files

CHANNEL_FILE = "user_session_channel.csv"
TIMESTAMP_FILE = "session_timestamp.csv"
FILE_NAMES = [CHANNEL_FILE, TIMESTAMP_FILE]
FILE_KEY = ["drop_id", "file_name"]
# Used to distinguish a corrected file from a previously rejected version.
FILE_METADATA_COLUMNS = ["file_bytes", "modified_at"]

LANDING_PATH_PATTERN = r"/drop_id=(-?[0-9]+)(?:/file_name=|[/.])([^/]+)(?:/[^/]+)?$"
LINE_END = "\r?\n"
LINES_PER_CHUNK = 10_000


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode file contents into one row per line, with `drop_id`, `file_name`, `line_no` and `line`.

    Files are shuffled in chunks of lines, which deduplicates them and spreads large files across tasks.
    """
    chunk_starts = sequence(lit(1), size("lines"), lit(LINES_PER_CHUNK))
    chunks = posexplode(
        transform(chunk_starts, lambda start: F.slice("lines", start, LINES_PER_CHUNK))
    )
    line_no = col("chunk_no") * LINES_PER_CHUNK + col("index") + 1
    return (
        evaluate_once(
            files.filter(_is_session_file()), lines=split("content", LINE_END)
        )
        .select(*FILE_KEY, chunks.alias("chunk_no", "chunk"))
        .dropDuplicates([*FILE_KEY, "chunk_no"])
        .select("*", posexplode("chunk").alias("index", "line"))
        .select(*FILE_KEY, line_no.alias("line_no"), "line")
    )


def land_files(files: DataFrame, landing_dir: str) -> None:
    """Write the session files in a table of file contents to a landing folder."""
    keyed = files.filter(_is_session_file()).select(
        concat_ws(".", *FILE_KEY).alias("drop_id"), "content"
    )
    deduplicated = (
        repartition_by_file(keyed, "drop_id")
        .dropDuplicates(["drop_id"])
        .withColumnRenamed("content", "line")
    )
    # Spark appends a line terminator. Use CRLF, since a bare LF would make a trailing CR part of the terminator.
    write_files(deduplicated, "drop_id", landing_dir, line_end="\r\n")


def filter_session_files(df: DataFrame) -> DataFrame:
    """Keep rows whose `path` matches a session file, adding the `drop_id` and `file_name` parsed from it."""
    drop_id, file_name = (
        regexp_extract("path", LANDING_PATH_PATTERN, group) for group in (1, 2)
    )
    keyed = df.withColumns(
        {"drop_id": drop_id.try_cast("bigint"), "file_name": file_name}
    )
    return keyed.filter(_is_session_file() & col("drop_id").isNotNull())


def deduplicate_session_files(listing: DataFrame) -> DataFrame:
    """Apply `filter_session_files` and deduplicate by `FILE_KEY`, keeping the path that sorts first."""
    return min_row_per_key(filter_session_files(listing), FILE_KEY, ["path"])


def _is_session_file() -> Column:
    return col("file_name").isin(FILE_NAMES)
