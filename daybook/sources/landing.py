"""Write text files to a landing folder and read them recursively, opening only the selected files."""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    decode,
    encode,
    expr,
    is_valid_utf8,
    left,
    length,
    lit,
    pmod,
    posexplode,
    size,
    spark_partition_id,
    split,
    substr,
    url_encode,
    when,
    xxhash64,
)

from daybook.folders import Folder
from daybook.functions.text import sql_literal
from daybook.operators.columns import any_of, evaluate_once, union_by_name
from daybook.operators.skew import materialize_lookup, shuffle_partitions
from daybook.operators.workers import map_batches
from daybook.scratch import StagedResult, create_scratch_folder, stage, staged
from daybook.session import defaults

FILES_PER_BATCH = 20_000
# Opening a file costs about as much as parsing this many bytes. Spark's 4 MB default packs too few files per task.
OPEN_COST_BYTES = 2**15
# Spark only lists subfolders in parallel when there are more than 32.
MIN_WRITE_PARTITIONS = 48
DELETE_THREADS = 8
LOCAL_FS_SCHEME = "file:"
# Files up to this size are read whole into a task's memory, unless they may be compressed.
SMALL_FILE_BYTES = 2**22
UNCOMPRESSED_SUFFIXES = (".csv", ".json", ".txt")
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
BYTE_ORDER_MARK = "\ufeff"
BYTE_PRESERVING_ENCODING = "ISO-8859-1"

Reader = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class FileListing:
    """A listing of `files` in a landing folder, with columns `path`, `file_bytes`, `modified_at` and `is_small`.

    Small files are read whole, because Hadoop's text readers take longer to open one than Spark takes to parse it.
    """

    landing: str
    files: StagedResult
    small_contents: DataFrame

    def read(
        self, selected_files: DataFrame, group_cols: Sequence[str], reader: Reader
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield a (files, text) pair for each batch of `selected_files`, which must have `path` and `is_small`.

        The text is the full `content` for batches of small files and the output of `reader` otherwise.
        See `iter_path_batch_filters` for how files are batched.
        """
        yield from self._read_small(selected_files.filter("is_small"), group_cols)
        large_files = selected_files.filter("NOT is_small")
        if self.files.metrics["small"] < self.files.count and (
            batch_filters := list(iter_path_batch_filters(large_files, group_cols))
        ):
            text_df = reader(selected_files.sparkSession, self.landing)
            for batch_filter in batch_filters:
                yield large_files.filter(batch_filter), text_df.filter(batch_filter)

    def _read_small(
        self, selected_files: DataFrame, group_cols: Sequence[str]
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        for batch_filter in iter_path_batch_filters(
            selected_files, group_cols, self.files.metrics["small"]
        ):
            yield selected_files.filter(batch_filter), self.small_contents.filter(
                batch_filter
            )


class _MicroBatchListing(FileListing):
    """A micro-batch file listing. Its small files are already staged, so they are selected by join in one batch."""

    def _read_small(
        self, selected_files: DataFrame, group_cols: Sequence[str]
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        excluded_paths = self.small_contents.select("path").join(
            selected_files.select("path"), "path", "left_anti"
        )
        yield selected_files, self.small_contents.join(
            materialize_lookup(excluded_paths), "path", "left_anti"
        )


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return session `defaults` that scale listing and read tasks with cores and data size rather than file count."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
    }


@contextmanager
def scratch_landing(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary landing folder in scratch storage and delete it on exit."""
    folder = create_scratch_folder(spark)
    try:
        yield folder.location
    finally:
        folder.remove(DELETE_THREADS)


def repartition_by_file(df: DataFrame, file_col: str) -> DataFrame:
    """Repartition by `file_col` so that each file's rows share a partition, as `write_files` requires."""
    return df.repartition(
        max(MIN_WRITE_PARTITIONS, shuffle_partitions(df.sparkSession)), file_col
    )


def write_files(
    df: DataFrame,
    file_col: str,
    landing: str,
    sort_cols: Sequence[str] = (),
    line_end: str = "\n",
) -> None:
    """Write each row's `line` to the file `lot=<id>/<file_col>=<value>`, ordered by `sort_cols`.

    `df` must be partitioned with `repartition_by_file`. Each task writes its own subfolder, allowing parallel listing.
    On non-local filesystems, the path is a folder containing one file, because Spark's writer cannot name files.
    """
    lines = df.withColumn("lot", spark_partition_id()).sortWithinPartitions(
        "lot", file_col, *sort_cols
    )
    location = Folder(df.sparkSession, landing).location
    if location.startswith(LOCAL_FS_SCHEME):
        _write_to_disk(
            lines, file_col, location.removeprefix(LOCAL_FS_SCHEME), line_end
        )
    else:
        lines.select("lot", file_col, "line").write.mode("append").partitionBy(
            "lot", file_col
        ).text(landing, lineSep=line_end)


def list_files(spark: SparkSession, landing: str) -> FileListing:
    """List the files currently in the landing folder. Spark skips zero-byte files."""
    scan = _load_files(spark, landing, "binaryFile")
    return FileListing(
        landing,
        stage(_select_with_file_metadata(scan), small=count_if("is_small")),
        _read_small_files(scan),
    )


def stream_files(spark: SparkSession, landing: str) -> DataFrame:
    """Stream each new file once, including `content` for small files, for use with `list_batch_files`."""
    with defaults(spark, small_file_settings(spark)):
        scan = spark.readStream.load(
            landing, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
    return union_by_name(
        _read_small_files(scan), _select_with_file_metadata(scan).filter("NOT is_small")
    )


def list_batch_files(batch_df: DataFrame, landing: str) -> FileListing:
    """List the files in one micro-batch from `stream_files`."""
    files = stage(batch_df, small=count_if("is_small"))
    return _MicroBatchListing(
        landing,
        replace(files, rows=files.rows.drop("content")),
        files.rows.filter("is_small"),
    )


def read_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Read each LF-delimited `line` with its `split` offset and its file's `path`, `file_bytes` and `modified_at`."""
    text_df = _load_files(spark, landing, "text", lineSep="\n")
    return text_df.select(
        *_file_metadata_columns(),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def has_content_column(df: DataFrame) -> bool:
    return "content" in df.columns


def split_content_into_lines(files: DataFrame, line_end: str = "\n") -> DataFrame:
    """Split each file's `content` on the regex `line_end`, returning the `read_lines` columns plus `line_no`."""
    content = col("content")
    is_utf8 = col("is_utf8")
    line = col("line")
    without_bom = when(
        content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    flagged_df = evaluate_once(files, is_utf8=is_valid_utf8(content))
    # Splitting directly would replace invalid UTF-8 bytes, which must be preserved in quarantined records.
    text = when(is_utf8, without_bom).otherwise(
        decode(without_bom.cast("binary"), BYTE_PRESERVING_ENCODING)
    )
    restored_line = when(is_utf8, line).otherwise(
        encode(line, BYTE_PRESERVING_ENCODING).cast("string")
    )
    return (
        evaluate_once(flagged_df, lines=split(text, line_end))
        .withColumn("last", size("lines") - 1)
        .select("*", posexplode("lines").alias("index", "line"))
        .filter((col("index") < col("last")) | (line != ""))
        .withColumns(
            {
                "line": restored_line,
                "line_no": col("index").cast("bigint") + 1,
                "split": lit(0),
            }
        )
        .drop("content", "is_utf8", "lines", "last", "index")
    )


def read_documents(spark: SparkSession, landing: str) -> DataFrame:
    """Read each file as a single row with its metadata and full `content`."""
    return _load_files(spark, landing, "text", wholetext=True).select(
        *_file_metadata_columns(), col("value").alias("content")
    )


def iter_path_batch_filters(
    files: DataFrame, group_cols: Sequence[str], total_files: int | None = None
) -> Iterator[Column]:
    """Yield path predicates that each select about `FILES_PER_BATCH` files, so Spark can prune the rest.

    Files with the same `group_cols` values share a batch. If `files` covers all `total_files` in the folder,
    no path filter is needed and a single always-true predicate is yielded.
    """
    with staged(
        files.select("path", xxhash64(*group_cols).alias("hash"))
    ) as staged_paths:
        if staged_paths.count and staged_paths.count == total_files:
            yield lit(True)
            return
        num_batches = math.ceil(staged_paths.count / FILES_PER_BATCH)
        for batch_index in range(num_batches):
            batch_paths = staged_paths.rows.filter(
                pmod("hash", num_batches) == batch_index
            )
            # Build a single SQL expression, because `isin` would send the paths to the JVM one by one.
            yield expr(
                f"path IN ({', '.join(['NULL', *(sql_literal(row.path) for row in batch_paths.collect())])})"
            )


def strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _write_to_disk(
    lines: DataFrame, file_col: str, landing: str, line_end: str
) -> None:
    """Write files directly from each task. Without its native library, Hadoop would spawn a `chmod` process per file.

    Files are renamed into place atomically, in folders unique to this call, so task retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (partition_dir, file_name), file_rows in groupby(rows, itemgetter(0, 1)):
            temp_path = Path(landing, partition_dir, f".draft-{uuid.uuid4().hex}")
            temp_path.parent.mkdir(exist_ok=True)
            with temp_path.open("wb") as stream:
                stream.writelines(text for *_, text in file_rows)
            temp_path.replace(temp_path.with_name(file_name))
        yield from ()

    output_df = lines.select(
        concat(lit(f"lot={uuid.uuid4().hex}-"), col("lot").cast("string")).alias("lot"),
        concat_ws("=", lit(file_col), url_encode(file_col)).alias("file"),
        concat_ws("", "line", lit(line_end)).cast("binary").alias("text"),
    )
    Path(landing).mkdir(parents=True, exist_ok=True)
    map_batches(output_df, write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def _load_files(
    spark: SparkSession, landing: str, file_format: str, **options: str | bool
) -> DataFrame:
    with defaults(spark, small_file_settings(spark)):
        return spark.read.load(
            landing, file_format, recursiveFileLookup=True, **options
        )


def _file_metadata_columns() -> list[Column]:
    fields_by_alias = {
        "path": "file_path",
        "file_bytes": "file_size",
        "modified_at": "file_modification_time",
    }
    return [
        col(f"_metadata.{field}").alias(alias)
        for alias, field in fields_by_alias.items()
    ]


def _select_with_file_metadata(scan: DataFrame, *columns: Column) -> DataFrame:
    within_size_limit = col("file_bytes") <= min(
        SMALL_FILE_BYTES, _bytes_per_task(scan.sparkSession)
    )
    is_uncompressed = any_of(
        *(col("path").endswith(suffix) for suffix in UNCOMPRESSED_SUFFIXES)
    )
    return scan.select(*_file_metadata_columns(), *columns).withColumn(
        "is_small", within_size_limit & is_uncompressed
    )


def _read_small_files(scan: DataFrame) -> DataFrame:
    return _select_with_file_metadata(scan, col("content").cast("string")).filter(
        "is_small"
    )


def _bytes_per_task(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    number, unit = re.search("([0-9]+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
