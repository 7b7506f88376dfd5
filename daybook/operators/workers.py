"""Run Python functions on executors. Code is pickled by value, so executors do not need this package installed."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

import daybook

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that is evaluated once per row.

    It is marked nondeterministic because Spark would otherwise duplicate it in downstream filters.
    """
    cloudpickle.register_pickle_by_value(daybook)
    return arrow_udf(func, return_type).asNondeterministic()


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    cloudpickle.register_pickle_by_value(daybook)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each group of rows with the same key. The caller must bound the group size."""
    cloudpickle.register_pickle_by_value(daybook)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by key and apply `func` to each pair of groups. The caller must bound the group size."""
    cloudpickle.register_pickle_by_value(daybook)
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(func, schema)
