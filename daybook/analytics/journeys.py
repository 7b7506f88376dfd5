"""User attribution, channel transitions, visit stitching and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    struct,
    when,
)

from daybook.analytics.audience import build_session_activity, distinct_sessions
from daybook.functions.times import day_number, to_epoch_micros
from daybook.operators.columns import not_null, union_by_name
from daybook.operators.components import connected_components
from daybook.operators.ordered import with_neighbours, with_running_aggregates
from daybook.operators.periods import union_periods_agg
from daybook.operators.skew import detect_hot_keys, lookup_join
from daybook.scratch import materialize

IDLE_TIMEOUT_MINUTES = 30


def compute_user_attribution(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return each user's activity range and their first-touch, last-touch and most used channel."""
    identified = not_null(channels, "userid")
    activity = build_session_activity(
        identified,
        timestamps,
        day_number,
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    user_blocks = activity.groupBy("userid", "block").agg(
        union_periods_agg(),
        F.min(struct("first_ts", "sessionid", "channel")).alias("first"),
        F.max(struct("last_ts", "sessionid", "channel")).alias("last"),
    )
    session_counts = activity.groupingSets(
        [["userid", "channel"], ["userid"]], "userid", "channel"
    ).agg(
        distinct_sessions().alias("sessions"),
        (grouping("channel") == 1).alias("is_total"),
    )
    channel_sort_key = when(
        col("channel").isNotNull(), struct(-col("sessions"), "channel")
    )
    by_user = union_by_name(user_blocks, session_counts).groupBy("userid")
    return by_user.agg(
        F.max(when(col("is_total"), col("sessions"))).alias("sessions"),
        F.sum(bit_count("mask")).alias("active_days"),
        F.min("first")["first_ts"].alias("first_ts"),
        F.min("first")["channel"].alias("first_channel"),
        F.max("last")["last_ts"].alias("last_ts"),
        F.max("last")["channel"].alias("last_channel"),
        F.min(channel_sort_key)["channel"].alias("top_channel"),
    )


def transitions(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count transitions and distinct users for each pair of channels in consecutive sessions."""
    valid_channels = not_null(channels, "userid", "sessionid", "channel")
    session_channels = valid_channels.groupBy("userid", "sessionid").agg(
        F.min("channel").alias("channel")
    )
    session_starts = (
        not_null(timestamps, "ts").groupBy("sessionid").agg(F.min("ts").alias("ts"))
    )
    sessions = lookup_join(
        session_channels,
        session_starts,
        ["sessionid"],
        hot=detect_hot_keys(valid_channels, ["sessionid"]),
    )
    with_previous = with_neighbours(
        sessions,
        ["userid"],
        ["ts", "sessionid"],
        hot=detect_hot_keys(valid_channels, ["userid"]),
    )
    session_pairs = not_null(with_previous, "previous")
    by_channel_pair = session_pairs.groupBy(
        col("previous.channel").alias("from_channel"),
        col("channel").alias("to_channel"),
    )
    counts = by_channel_pair.agg(
        count("*").alias("transitions"), count_distinct("userid").alias("users")
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_channel"))
    return counts.withColumn("share", col("transitions") / total_outgoing)


def stitch_visits(
    channels: DataFrame, timestamps: DataFrame, idle_minutes: int = IDLE_TIMEOUT_MINUTES
) -> DataFrame:
    """Return one row per visit, grouping a user's consecutive sessions that start at most `idle_minutes` apart."""
    valid_channels = not_null(channels, "userid", "sessionid")
    order_cols = ["ts", "sessionid"]
    session_channels = valid_channels.groupBy("userid", "sessionid").agg(
        F.min(struct("channel"))["channel"].alias("channel")
    )
    session_starts = (
        not_null(timestamps, "ts").groupBy("sessionid").agg(F.min("ts").alias("ts"))
    )
    sessions = lookup_join(
        session_channels,
        session_starts,
        ["sessionid"],
        hot=detect_hot_keys(valid_channels, ["sessionid"]),
    )
    with_previous = with_neighbours(
        sessions,
        ["userid"],
        order_cols,
        hot=detect_hot_keys(valid_channels, ["userid"]),
    )

    gap_micros = to_epoch_micros(col("ts")) - to_epoch_micros(col("previous.ts"))
    new_visit_flag = (
        when(gap_micros <= idle_minutes * 60 * 10**6, 0).otherwise(1).cast("bigint")
    )
    flagged = materialize(
        with_previous.select(*sessions.columns, new_visit_flag.alias("visit_no"))
    )
    by_visit = with_running_aggregates(
        flagged, ["userid"], order_cols, sums=["visit_no"], maxima=[]
    ).groupBy("userid", "visit_no")
    return by_visit.agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        count("*").alias("sessions"),
        F.min(struct(*order_cols, "channel"))["channel"].alias("entry_channel"),
    )


def group_linked_users(channels: DataFrame) -> DataFrame:
    """Group users into connected components by shared session ids, labelled with the minimum user id.

    Each user is linked only to the session's minimum user id, which avoids generating all pairwise edges.
    """
    user_sessions = not_null(channels, "userid", "sessionid").select(
        "userid", "sessionid"
    )
    user_id_bounds = user_sessions.groupBy("sessionid").agg(
        F.min("userid").alias("smallest"), F.max("userid").alias("largest")
    )
    shared_sessions = lookup_join(
        user_sessions,
        user_id_bounds.filter(col("smallest") < col("largest")),
        ["sessionid"],
    )
    components = connected_components(
        shared_sessions.select("userid", "smallest")
    ).toDF("userid", "group_id")

    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    users = not_null(channels, "userid").select("userid").distinct()
    user_groups = users.join(components, "userid", "left").withColumn(
        "group_id", coalesce("group_id", "userid")
    )
    with_sizes = lookup_join(
        user_groups,
        group_sizes,
        ["group_id"],
        "left",
        detect_hot_keys(components, ["group_id"]),
    )
    return with_sizes.select(
        "userid", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )
