"""Publish a query result as a table using the write-audit-publish pattern."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.operators.quality import describe_repeats, duplicate_keys
from daybook.plans.outcome import REFUSED, Outcome, report
from daybook.warehouse import Change, ConstraintViolation, Table, Warehouse


def staging_name(table: str) -> str:
    return f"{table}_staging"


def validate_and_publish(
    warehouse: Warehouse,
    schema: str,
    table: str,
    query: DataFrame,
    primary_key: Sequence[str] = (),
    distinct_on: Sequence[str] = (),
    allow_empty: bool = False,
) -> Outcome:
    """Write `query` to a staging table, validate it, and swap it with the live table.

    The result must be non-empty (unless `allow_empty` is set) and unique on both `primary_key` and `distinct_on`.
    After a swap, staging holds the previous live rows for `restore_previous`. If validation fails, it
    holds the rejected result for inspection, and the live table is unchanged.
    """
    live_table = Table.shaped_like(f"{schema}.{table}", query)
    staging_table = live_table.named(staging_name(live_table.name))
    with warehouse.change() as change:
        change.create(live_table)
        row_count = change.replace(staging_table, query)
        change.mark(_was_live_marker(staging_table.name), False)

    findings = _check_keys(warehouse.read(staging_table), primary_key, distinct_on)
    if not row_count and not allow_empty:
        findings.append("the build is empty")
    if findings:
        return report(live_table.name, REFUSED, findings, rows_built=row_count)
    with warehouse.change() as change:
        change.swap(live_table.name, staging_table.name)
        change.mark(_was_live_marker(staging_table.name), True)
    return report(live_table.name, rows_built=row_count)


def restore_previous(warehouse: Warehouse, schema: str, table: str) -> Outcome:
    """Roll back the last `validate_and_publish` swap, unless a later build has overwritten the staging table."""
    live_name = f"{schema}.{table}"
    if not warehouse.mark(_was_live_marker(staging_name(live_name))):
        return report(live_name, REFUSED, ["staging does not hold former live rows"])
    with warehouse.change() as change:
        change.swap(live_name, staging_name(live_name))
    return report(live_name)


def replace_with_unique_key(change: Change, table: Table, df: DataFrame) -> int:
    """Overwrite a table within an existing transaction, raising `ConstraintViolation` on duplicate keys."""
    written_count = change.replace(table, df)
    if findings := describe_repeats(duplicate_keys(change.read(table), table.key)):
        raise ConstraintViolation(f"{table.name}: {findings[0]}")
    return written_count


def _check_keys(
    df: DataFrame, primary_key: Sequence[str], distinct_on: Sequence[str]
) -> list[str]:
    findings = describe_repeats(duplicate_keys(df, primary_key)) if primary_key else []
    implied_by_primary_key = (
        primary_key and not findings and set(primary_key) <= set(distinct_on)
    )
    if distinct_on and not implied_by_primary_key:
        findings += describe_repeats(duplicate_keys(df, distinct_on))
    return findings


def _was_live_marker(staging_table_name: str) -> str:
    return f"was_live/{staging_table_name}"
