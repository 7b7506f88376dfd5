"""Small helpers for DataFrames and column expressions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline_outer, struct


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With `withColumn`, predicate pushdown inlines the expression into every filter that references it. Spark
    cannot push such a filter through a generator, and a single-row generator stays within whole-stage codegen.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", inline_outer(array(values)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_of(*conditions: Column) -> Column:
    return reduce(lambda left, right: left & right, conditions)


def any_of(*conditions: Column) -> Column:
    return reduce(lambda left, right: left | right, conditions)


def not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return rows.filter(all_of(*(col(column).isNotNull() for column in columns)))
