"""Maintain SCD Type 2 history for any table."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from daybook.operators.columns import not_null, union_by_name
from daybook.operators.history import close_versions, open_versions
from daybook.operators.quality import describe_repeats, duplicate_keys
from daybook.plans.outcome import REFUSED, Outcome, report
from daybook.scratch import staged
from daybook.tables import OPEN_VERSIONS, open_or_closed
from daybook.warehouse import Field, Table, Warehouse


def snapshot_table(
    warehouse: Warehouse,
    source: DataFrame,
    key: Sequence[str],
    updated_at: str,
    target: str,
    deleted_at: datetime | None = None,
) -> Outcome:
    """Add a version to `target` for each source row with a new key or a later `updated_at`.

    `target` is created from the source schema if it does not exist. Keys missing from the source are closed
    at `deleted_at`, or stay open if it is None. Rows with a null key column are ignored, and a source with
    duplicate keys is rejected. Reruns are idempotent.
    """
    time_type = source.select(updated_at).dtypes[0][1]
    validity_fields = Field("valid_from", time_type), Field("valid_to", time_type)
    history_table = Table.shaped_like(target, source).with_fields(*validity_fields)
    history_table = replace(
        history_table, key=(*key, "valid_from"), partition=open_or_closed
    )
    with staged(not_null(source, *key)) as staged_source:
        if findings := describe_repeats(duplicate_keys(staged_source.rows, key)):
            return report(target, REFUSED, findings)
        written_count = apply_snapshot(
            warehouse, history_table, staged_source.rows, key, updated_at, deleted_at
        )
    return report(
        target, source_rows=staged_source.count, versions_written=written_count
    )


def apply_snapshot(
    warehouse: Warehouse,
    history_table: Table,
    source: DataFrame,
    key: Sequence[str],
    updated_at: str,
    deleted_at: datetime | None,
) -> int:
    """Apply a snapshot of a materialized source with unique keys. Files of closed versions are not rewritten."""
    with warehouse.change() as change:
        change.create(history_table)
        new_versions = open_versions(
            change.read(history_table), source, key, updated_at
        )

        def update_versions(versions: DataFrame) -> DataFrame:
            return union_by_name(
                close_versions(versions, source, key, updated_at, deleted_at),
                new_versions,
            )

        return change.rewrite(history_table, [OPEN_VERSIONS], update_versions)
