"""Rolling maximum and minimum over a long trailing window, at a cost independent of the window length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from daybook.functions.times import day_number


def with_trailing_range(
    df: DataFrame, key: str, date_col: str, value_col: str, window_days: int
) -> DataFrame:
    """Add the rolling `high` and `low` of `value_col` to a daily series.

    The window covers the `window_days` calendar days ending at each row.

    Spark rescans a sliding frame for every row. To avoid that, the series is split into blocks of the
    window length (van Herk, 1992). Each window is then a prefix of one block plus a suffix of the
    previous block, and both are running aggregates. Each row is copied into the next block to supply
    that suffix.
    """
    day = day_number(col(date_col))
    is_copy = col("_copy") == 1
    with_blocks = df.withColumns(
        {"_block": floor(day / window_days), "_offset": pmod(day, lit(window_days))}
    )
    block_window = Window.partitionBy(key, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )

    prefix = block_window.orderBy("_offset")
    with_prefix = with_blocks.withColumns(
        {"high": F.max(value_col).over(prefix), "low": F.min(value_col).over(prefix)}
    )
    replicated = with_prefix.withColumn("_copy", explode(lit([0, 1]))).withColumn(
        "_block", col("_block") + col("_copy")
    )

    suffix = block_window.orderBy(desc("_offset"), "_copy")
    previous_value = when(is_copy, col(value_col))
    combined = replicated.withColumns(
        {
            "high": greatest("high", F.max(previous_value).over(suffix)),
            "low": least("low", F.min(previous_value).over(suffix)),
        }
    )
    return combined.filter(~is_copy).select(*df.columns, "high", "low")
