"""Data-quality checks. Each returns a DataFrame of violations, which is empty if the check passes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
)

from daybook.operators.columns import not_null


def key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `row_count` per key. Nulls form one group."""
    return df.groupBy(*key).agg(count("*").alias("row_count"))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur more than once. One null key passes; two do not."""
    return key_counts(df, key).filter(col("row_count") > 1)


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that violate uniqueness. Use `null_rows` to check for nulls."""
    return duplicate_keys(not_null(df, column), [column])


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.filter(col(column).isNull())


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that match each named condition, as `row_count`, in a single pass."""
    counts = map_from_arrays(lit(list(rules)), array(*map(count_if, rules.values())))
    return df.agg(counts.alias("counts")).select(
        explode("counts").alias("rule", "row_count")
    )


def most_frequent(counts: DataFrame) -> DataFrame:
    """Return the `key_counts` row with the highest count, breaking ties by the smallest key."""
    return counts.orderBy(desc("row_count"), *counts.columns).limit(1)


def first_violation(violations: DataFrame) -> DataFrame:
    """Return the first violation in sort order, if any, as a deterministic example."""
    return violations.orderBy(*violations.columns).limit(1)


def describe_repeats(counts: DataFrame) -> list[str]:
    """Return one message naming the most frequent key in a `key_counts` result, or an empty list if it has no rows."""
    top_row = most_frequent(counts).first()
    if top_row is None:
        return []
    formatted = {
        name: repr(value) if isinstance(value, str) else value
        for name, value in top_row.asDict().items()
    }
    key = ", ".join(
        f"{name}={value}" for name, value in formatted.items() if name != "row_count"
    )
    return [f"{key} occurs {top_row.row_count} times"]
