"""Sets of numbered periods (hours, days, weeks, months) encoded as bitmasks.

One row (`block`, `mask`) holds up to 60 consecutive periods. Joining these rows instead of individual
periods avoids row explosion for keys that are always active. Set union is `bit_or`, which Spark
partially aggregates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    floor,
    getbit,
    lit,
    log2,
    pmod,
    rint,
    sequence,
)

PERIODS_PER_BLOCK = 60


def block_of(period: Column) -> Column:
    return floor(period / PERIODS_PER_BLOCK).cast("int").alias("block")


def pack_periods(
    df: DataFrame, key: Sequence[str], period: Column, *extra_aggs: Column
) -> DataFrame:
    """Pack each key's period numbers into bitmasks, computing `extra_aggs` per block."""
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(period, lit(PERIODS_PER_BLOCK))
    )
    return df.groupBy(*key, block_of(period)).agg(
        bit_or(bit).alias("mask"), *extra_aggs
    )


def union_periods_agg() -> Column:
    """Return an aggregate that unions a group's period sets. The grouping columns must include `block`."""
    return bit_or("mask").alias("mask")


def unpack_periods(packed: DataFrame, output_col: str) -> DataFrame:
    """Explode each bitmask into one row per period, with the period number in `output_col`."""
    mask = col("mask")
    # Test only the bits between these bounds, which for most masks is a single bit.
    lowest_bit = bit_count(mask.bitwiseAND(-mask) - 1)
    upper_bound = rint(log2(mask)).cast("int")
    set_bits = packed.withColumn(
        "_bit", explode(sequence(lowest_bit, upper_bound))
    ).filter(getbit(mask, "_bit") == 1)
    return set_bits.withColumn(
        output_col, col("block") * PERIODS_PER_BLOCK + col("_bit")
    ).drop("block", "mask", "_bit")
