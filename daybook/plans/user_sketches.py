"""Maintain daily Theta sketches for estimating active users over any period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import theta_union_agg

from daybook.analytics.sketches import SKETCH_BITS, daily_user_sketches
from daybook.operators.columns import union_by_name
from daybook.plans.outcome import Outcome, report
from daybook.warehouse import Field, Table, Warehouse

USER_SKETCHES = Table(
    "analytics.daily_user_sketches",
    (
        Field("activity_date", "date", required=True),
        Field("sketch", "binary", required=True),
    ),
    key=("activity_date",),
)


def add_user_sketches(
    warehouse: Warehouse, channels: DataFrame, timestamps: DataFrame
) -> Outcome:
    """Merge sessions into the stored daily sketches. Reprocessing a session does not affect the estimates."""
    with warehouse.change() as change:
        days_updated = change.upsert(
            USER_SKETCHES, daily_user_sketches(channels, timestamps), _merge_sketches
        )
    return report(USER_SKETCHES.name, days_updated=days_updated)


def _merge_sketches(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    return (
        union_by_name(stored, batch)
        .groupBy(*key)
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )
