"""Table definitions: columns, defaults, constraints, key and partitioning."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from daybook.functions.times import iso_month, timestamp_literal

# Sentinel column default that resolves to the timestamp of the run writing the row.
RUN_TIME = object()


class ConstraintViolation(ValueError):
    """Rows violate a constraint of the target table. Nothing was committed."""


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    required: bool = False
    width: int | None = None
    default: Any = None


@dataclass(frozen=True)
class Table:
    """The definition of a table named `schema.table`.

    Not-null and maximum length constraints are enforced on every write. `key` is the merge key for upserts;
    uniqueness is enforced only where a job checks it. `partition` must give each row a short, non-null partition
    value of letters, digits and dashes. An upsert rewrites only the partitions its batch affects.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition: Callable[[], Column] | None = None

    @classmethod
    def shaped_like(cls, name: str, df: DataFrame) -> Self:
        """Return a table definition with the schema of `df` and no constraints."""
        return cls(name, tuple(Field(column, dtype) for column, dtype in df.dtypes))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def short_name(self) -> str:
        return self.name.rpartition(".")[2]

    def named(self, name: str) -> Self:
        """Return a copy of this definition under a new name, preserving defaults and constraints."""
        return replace(self, name=name)

    def in_schema(self, schema: str) -> Self:
        return self.named(f"{schema}.{self.short_name}")

    def with_fields(self, *fields: Field) -> Self:
        return replace(self, fields=self.fields + fields)

    def conform(self, df: DataFrame, run_ts: datetime) -> DataFrame:
        """Cast `df` to the table schema, matching column names case-insensitively.

        Missing columns are filled with their defaults; existing nulls are preserved.
        """
        input_columns = {column.lower() for column in df.columns}
        if unknown_columns := input_columns - {
            column.lower() for column in self.columns
        }:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )

        def resolve_column(field: Field) -> Column:
            if field.name.lower() in input_columns:
                return col(quoted(field.name))
            return (
                timestamp_literal(run_ts)
                if field.default is RUN_TIME
                else lit(field.default)
            )

        return df.select(
            *(
                resolve_column(field).cast(field.type).alias(field.name)
                for field in self.fields
            )
        )

    def violations(self) -> dict[str, Column]:
        """Map each constraint name to a condition that is true for rows violating it."""
        conditions = {}
        for field in self.fields:
            if field.required:
                conditions[f"{field.name} is required"] = col(field.name).isNull()
            if field.width is not None:
                conditions[f"{field.name} is at most {field.width} long"] = (
                    length(field.name) > field.width
                )
        return conditions


def partition_by_month(column: str) -> Callable[[], Column]:
    """Partition by the month of a non-null date or timestamp column."""
    return lambda: iso_month(col(column))


def partition_by_hash(column: str, num_buckets: int) -> Callable[[], Column]:
    """Partition into a fixed number of buckets by a column's hash."""
    return lambda: pmod(xxhash64(column), num_buckets).cast("string")


def quoted(name: str) -> str:
    """Quote an identifier with backticks so Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"
