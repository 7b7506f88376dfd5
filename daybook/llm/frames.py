"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from daybook.operators.skew import lookup_join
from daybook.operators.workers import make_arrow_udf
from daybook.scratch import materialize, stage, staged

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 2**17


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Split an array into slices of about `CHUNK_BYTES`. Values stay whole, so a slice's last one may overrun."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_text_chunks(
    func: Callable[[list[str]], Sequence], text: Column, return_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF. It takes a chunk of whole texts and returns one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[chunk].to_pylist()), arrow_type)
            for chunk in chunks(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return make_arrow_udf(process_batch, return_type)(sanitise_text(text))


def sanitise_text(text: Column) -> Column:
    """Convert nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"{prefix}_{suffix}") not in existing
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating a large `value` once so Spark does not recompute or copy it per array element."""
    return transform(array(value), func)[0]


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output: str
) -> DataFrame:
    """Left join `lookup_df` (unique key, value) on `key`, adding the value as `output`, or null if unmatched.

    Hot keys are split to handle skew, and `df` may have any column names.
    """
    # Rename the columns: packing them into a struct can make planning time exponential in the column count.
    positional_cols = _positional_column_names(df)
    value_col = unused_column_name(df, output)
    joined_df = lookup_join(
        df.select(key, "*").toDF("key", *positional_cols),
        lookup_df.toDF("key", "value"),
        ["key"],
        "left",
    )
    return (
        joined_df.drop("key")
        .toDF(*df.columns, value_col)
        .drop(output)
        .withColumnRenamed(value_col, output)
    )


def with_record_keys(
    docs: DataFrame, output: str, content: Column | str = "text"
) -> DataFrame:
    """Add a new column with a 64-bit surrogate key that is unique per row, regardless of partitioning.

    The key is the hash of `doc_id`. For duplicate ids, including repeated nulls, it also covers `content`
    and a sequence number. Only those rows are shuffled.
    """
    id_hash = xxhash64("doc_id")
    count_col = unused_column_name(docs, "copies")
    duplicate_ids = stage(
        docs.groupBy(id_hash.alias("id")).count().where(col("count") > 1)
    )
    if not duplicate_ids.count:
        duplicate_ids.folder.remove()
        return docs.withColumn(output, id_hash)
    counted_df = join_lookup(docs, id_hash, duplicate_ids.rows, count_col)
    unique_df, duplicates_df = (
        counted_df.where(predicate(count_col)).drop(count_col)
        for predicate in (isnull, isnotnull)
    )
    return unique_df.withColumn(output, id_hash).union(
        _with_copy_keys(duplicates_df, xxhash64("doc_id", content))
    )


def deterministic_uniform(key: Column, seed: int = 0) -> Column:
    """Return a uniform value in [0, 1) that depends only on the key and seed, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def bounded_sample(
    df: DataFrame, key_col: str, total_rows: int, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` of `total_rows` by hashing `key_col`. Rows are filtered before the single-task limit."""
    random_value = deterministic_uniform(col(key_col), seed=1)
    return (
        df.where(random_value < 1.1 * max_rows / max(total_rows, 1))
        .orderBy(random_value)
        .limit(max_rows)
    )


def _with_copy_keys(df: DataFrame, record_hash: Column) -> DataFrame:
    """Return the columns under positional names, plus a hash of `record_hash` and the duplicate's sequence number.

    Duplicates are numbered per input partition, then offset. The result is materialized because a retried
    task might number them in a different order.
    """
    group_cols = ["record", "partition"]
    positional_cols = _positional_column_names(df)
    with staged(
        df.select(record_hash, spark_partition_id(), "*").toDF(
            *group_cols, *positional_cols
        )
    ) as tagged:
        offset = F.sum("count").over(
            Window.partitionBy("record").orderBy("partition")
        ) - col("count")
        offsets_df = (
            tagged.rows.groupBy(*group_cols)
            .count()
            .select(*group_cols, offset.alias("earlier"))
        )
        seq_num = col("earlier") + row_number().over(
            Window.partitionBy(*group_cols).orderBy("record")
        )
        return materialize(
            tagged.rows.join(offsets_df, group_cols).select(
                *positional_cols, xxhash64("record", seq_num).alias("key")
            )
        )


def _positional_column_names(df: DataFrame) -> list[str]:
    return [f"column_{i}" for i in range(len(df.columns))]
