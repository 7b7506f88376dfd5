"""Export the price table as sorted CSV files, partitioned by month, for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from daybook.folders import Folder, UniqueFolder
from daybook.functions.numbers import finite_or_null
from daybook.functions.times import iso_month, iso_time
from daybook.operators.numbering import with_scan_row_number
from daybook.plans.outcome import Outcome, report

# A folder is only treated as a previous export if it contains this marker file.
EXPORT_MARKER = "_PRICE_EXPORT"
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
FILE_SCHEMA = (
    "symbol string, trade_date string, open double, high double, low double, close double, "
    "adj_close double, volume bigint, load_ts string"
)
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_prices(prices: DataFrame, path: str) -> Outcome:
    """Write the export to a staging folder, then move it to `path` once it is complete.

    The previous export is archived under `<path>.earlier/`; deleting it is left to your retention job.

    Range partitioning lets multiple tasks write the same month. Spark numbers the part files in range
    order, so reading a folder's files in name order yields rows sorted by symbol and date.
    """
    spark = prices.sparkSession
    target = Folder(spark, path)
    if target.names() and not target.exists(EXPORT_MARKER):
        raise FileExistsError(
            f"{target.location} holds something other than a price export"
        )
    sort_columns = ["folder", "symbol", "trade_date"]
    with_month = prices.withColumn("folder", iso_month(col("trade_date")))
    sorted_prices = with_month.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    formatted = sorted_prices.select(
        "folder",
        "symbol",
        col("trade_date").cast("string"),
        *(finite_or_null(col(column)).alias(column) for column in PRICE_COLUMNS),
        "volume",
        iso_time(col("load_ts")).alias("load_ts"),
    )
    staging = UniqueFolder(spark, f"{target.location}.earlier")
    try:
        formatted.write.partitionBy("folder").options(**CSV_OPTIONS).csv(
            staging.location
        )
        staging.create_text(EXPORT_MARKER, "")
    except BaseException:
        staging.remove()
        raise
    if target.exists():
        target.move_to(UniqueFolder(spark, f"{target.location}.earlier"))
    staging.move_to(target)
    return report(target.location)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, adding each row's physical position within its folder's files as `row_position`."""
    reader = spark.read.schema(f"{FILE_SCHEMA}, folder string").options(
        **CSV_OPTIONS, multiLine=True
    )
    df = reader.csv(path).withColumn("file", col("_metadata.file_name"))
    return with_scan_row_number(df, ["folder"], ["file"], "row_position").select(
        "folder",
        "row_position",
        # The CSV reader parses empty strings as null, but a symbol is never null.
        coalesce("symbol", lit("")).alias("symbol"),
        "trade_date",
        *PRICE_COLUMNS,
        "volume",
        "load_ts",
    )
