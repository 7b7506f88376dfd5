"""Test the generic operators against plain Python reference results on small datasets."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate
from random import Random
from statistics import median

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from daybook.operators import keyed, skew
from daybook.operators.columns import union_by_name
from daybook.operators.components import connected_components
from daybook.operators.history import close_versions, open_versions
from daybook.operators.intervals import lookup_as_of
from daybook.operators.ordered import (
    median_per_key,
    with_neighbours,
    with_running_aggregates,
)
from daybook.operators.periods import pack_periods, unpack_periods
from daybook.operators.series import map_series
from daybook.operators.trailing import with_trailing_range
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    get_final_plan,
    create_df,
    max_partition_fraction,
    collect_sorted_rows,
)

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
NOTES_SCHEMA = "k string, v int, note string"


def collect_row_counts(df):
    return Counter(collect_sorted_rows(df))


def test_merge_updates_listed_columns_including_nulls_and_preserves_duplicates(spark):
    stored = create_df(
        spark, NOTES_SCHEMA, [("a", 1, "x"), ("b", 2, "y"), ("b", 2, "z")]
    )
    batch = create_df(spark, NOTES_SCHEMA, [("b", None, None), ("c", 3, None)])
    expected = [("a", 1, "x"), ("b", None, "y"), ("b", None, "z"), ("c", 3, None)]
    assert (
        collect_sorted_rows(keyed.merge(stored, batch, ["k"], update=["v"])) == expected
    )
    assert collect_sorted_rows(keyed.delete_insert(stored, batch, ["k"])) == [
        ("a", 1, "x"),
        ("b", None, None),
        ("c", 3, None),
    ]


def test_merge_fails_on_duplicate_batch_keys(spark):
    stored = create_df(spark, NOTES_SCHEMA, [("a", 1, "x")])
    batch = create_df(spark, NOTES_SCHEMA, [("a", 2, "y"), ("a", 3, "z")])
    with pytest.raises(Exception, match="more than once"):
        keyed.merge(stored, batch, ["k"]).collect()


@pytest.mark.parametrize("upsert", [keyed.merge, keyed.delete_insert])
def test_upsert_does_not_match_null_keys(spark, upsert):
    stored = create_df(spark, NOTES_SCHEMA, [(None, 1, "x")])
    batch = create_df(spark, NOTES_SCHEMA, [(None, 2, "y")])
    assert collect_sorted_rows(upsert(stored, batch, ["k"])) == [
        (None, 1, "x"),
        (None, 2, "y"),
    ]


@few_examples
@given(
    stored=st.lists(
        st.tuples(st.integers(0, 5), st.none() | st.integers(0, 3)), min_size=4
    ),
    batch=st.dictionaries(st.integers(0, 8), st.none() | st.integers(0, 3), min_size=2),
)
def test_upsert_is_idempotent(spark, stored, batch):
    stored = create_df(spark, "k int, v int", stored)
    batch = create_df(spark, "k int, v int", batch.items())
    for upsert in (keyed.merge, keyed.delete_insert, keyed.make_latest_merge("v")):
        upserted_df = create_df(
            spark, "k int, v int", collect_sorted_rows(upsert(stored, batch, ["k"]))
        )
        assert_same_rows(upsert(upserted_df, batch, ["k"]), upserted_df)


def day(number):
    return None if number is None else datetime(2024, 1, number)


def snapshot(spark, history, source, deleted_at):
    source_schema = "k string, v string, ts timestamp_ntz"
    history = create_df(
        spark,
        f"{source_schema}, valid_from timestamp_ntz, valid_to timestamp_ntz",
        history,
    )
    source = create_df(spark, source_schema, source)
    updated_history = close_versions(history, source, ["k"], "ts", deleted_at)
    return collect_sorted_rows(
        union_by_name(updated_history, open_versions(history, source, ["k"], "ts"))
    )


def test_snapshot_detects_changes_by_timestamp_and_is_idempotent(spark):
    def make_versions(*rows):
        return [(key, value, *map(day, days)) for key, value, *days in rows]

    history = make_versions(
        ("advanced", "web", 1, 1, None),
        ("back", "web", 1, 1, 5),
        ("gone", "web", 1, 1, None),
        ("older", "web", 2, 2, None),
        ("same time", "web", 1, 1, None),
        ("undated", "web", None, None, None),
    )
    source = [
        ("advanced", 3),
        ("back", 1),
        ("new", 3),
        ("older", 1),
        ("same time", 1),
        ("undated", 4),
    ]
    source = [(key, "ads", day(day_number)) for key, day_number in source]
    expected = make_versions(
        ("advanced", "ads", 3, 3, None),
        ("advanced", "web", 1, 1, 3),
        ("back", "ads", 1, 5, None),
        ("back", "web", 1, 1, 5),
        ("gone", "web", 1, 1, 10),
        ("new", "ads", 3, 3, None),
        ("older", "web", 2, 2, None),
        ("same time", "web", 1, 1, None),
        ("undated", "web", None, None, None),
    )
    assert snapshot(spark, history, source, day(10)) == expected
    assert snapshot(spark, expected, source, day(11)) == expected
    assert history[2] in snapshot(spark, history, source, deleted_at=None)


@pytest.mark.parametrize("few_versions", [0, 1000])
def test_as_of_lookup_matches_brute_force(spark, few_versions):
    rng = Random(5)
    timestamps = [
        datetime(1970, 1, 1) + timedelta(microseconds=n) for n in range(-9, 10)
    ] + [datetime.min, datetime.max]
    history = [
        (n % 3, n, rng.choice([*timestamps, None]), rng.choice([*timestamps, None]))
        for n in range(150)
    ]
    probes = [(key, timestamp) for key in range(4) for timestamp in timestamps]

    def get_expected_row(key, as_of):
        candidates = [
            (start, end, value)
            for k, value, start, end in history
            if k == key and start and start <= as_of
        ]
        active_versions = [
            (start, value)
            for start, end, value in candidates
            if end is None or end > as_of
        ]
        start, value = max(active_versions, default=(None, None))
        return key, as_of, len(active_versions), value, start

    result_df = lookup_as_of(
        create_df(spark, "k int, at timestamp_ntz", probes * 2),
        create_df(
            spark,
            "k int, v int, valid_from timestamp_ntz, valid_to timestamp_ntz",
            history,
        ),
        *("k", "at", ["v"], few_versions),
    )
    assert collect_row_counts(result_df) == Counter(
        get_expected_row(*probe) for probe in probes
    )


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_window_results_are_unchanged_when_groups_are_split(
    spark, configure, monkeypatch, most_broadcast
):
    configure(CLUSTER_LIKE_CONF)
    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", most_broadcast)
    groups = {
        "hot": Random(1).choices(range(99), k=200),
        None: list(range(40)),
        "cold": [3, 1, 2],
        "single": [5],
    }
    df = create_df(
        spark,
        "k string, at int, v bigint",
        [(k, i, v) for k in groups for i, v in enumerate(groups[k])],
    )

    neighbours_df = (
        with_neighbours(df, ["k"], ["at"])
        .select("k", "position", "previous.v", "next.v")
        .toDF(*"abcd")
    )
    assert collect_row_counts(neighbours_df) == Counter(
        (k, i + 1, [None, *values][i], [*values, None][i + 1])
        for k, values in groups.items()
        for i in range(len(values))
    )
    running_df = with_running_aggregates(
        df.withColumn("top", col("v")), ["k"], ["at"], sums=["v"], maxima=["top"]
    )
    assert collect_row_counts(running_df) == Counter(
        (k, i, *aggregates)
        for k, values in groups.items()
        for i, aggregates in enumerate(zip(accumulate(values), accumulate(values, max)))
    )


@pytest.fixture
def skewed(spark, configure):
    """Return 3,000 rows in six partitions, a third with key 0, and disable AQE skew join handling."""
    configure(
        CLUSTER_LIKE_CONF
        | {
            skew.HOT_KEY_ROWS_SETTING: "100",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id"))
    return spark.range(3000, numPartitions=6).select(key.alias("k"))


@pytest.mark.parametrize("big_side_first", [True, False])
def test_skew_join_splits_high_fanout_key_across_partitions(
    spark, skewed, big_side_first
):
    small_df = create_df(
        spark, "k bigint, v int", [(0, v) for v in range(20)] + [(2, 0), (None, 0)]
    )
    left, right = (skewed, small_df) if big_side_first else (small_df, skewed)
    joined_df = skew.skew_join(left, right, ["k"])
    assert_same_rows(joined_df, left.join(right, "k"))
    assert (
        max_partition_fraction(joined_df)
        <= 0.51
        < max_partition_fraction(left.join(right, "k"))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_keeps_hot_key_rows_distributed(skewed, how):
    lookup_df = skewed.filter(col("k") % 5 < 4).groupBy("k").count()
    joined_df = skew.lookup_join(skewed, lookup_df, ["k"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "k", how))
    assert (
        max_partition_fraction(joined_df)
        < 0.15
        < 0.33
        < max_partition_fraction(skewed.join(lookup_df, "k", how))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_hot_keys_when_too_large_to_broadcast(
    skewed, monkeypatch, how
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 0)
    df = skewed.union(skewed.filter("k = 0").select(lit(-1)))
    lookup_df = skewed.filter(col("k") % 5 < 4).groupBy("k").count()
    joined_df = skew.lookup_join(df, lookup_df, ["k"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "k", how))
    assert (
        "_salt" in get_final_plan(joined_df)
        and max_partition_fraction(joined_df) < 0.25
    )


def test_skew_join_splits_any_number_of_hot_keys(spark, configure):
    configure({skew.HOT_KEY_ROWS_SETTING: "100"})
    df = spark.range(1200 * 20).select((col("id") % 1200).alias("k"))
    joined_df = skew.skew_join(df, df, ["k"]).select("k", spark_partition_id())
    row_counts = Counter(collect_sorted_rows(joined_df))
    partitions_per_key = Counter(key for key, _ in row_counts)
    assert (
        row_counts.total() == 1200 * 400
        and len(partitions_per_key) == 1200
        and min(partitions_per_key.values()) > 1
    )


def test_detects_hot_keys_when_sampling_would_miss_the_smaller_side(spark):
    large_df, small_df = (
        spark.range(20 * rows_per_key).select((col("id") % 20).alias("k"))
        for rows_per_key in (30_000, 5)
    )
    assert skew.detect_hot_join_keys(large_df, small_df, ["k"]).pieces.count() == 20


def test_except_all_handles_duplicates_and_nulls(spark):
    left = spark.range(25_003).select(when(col("id") < 3, col("id")).alias("k"))
    right = create_df(spark, "k bigint", [(None,), (None,), (1,), (2,), (2,), (9,)])
    assert collect_row_counts(keyed.except_all(left, right)) == {
        (None,): 24_998,
        (0,): 1,
    }


def test_latest_merge_keeps_latest_values_and_preserves_unmatched_duplicates(spark):
    stored = create_df(
        spark,
        NOTES_SCHEMA,
        [("kept", 1, "x"), ("kept", 2, "y"), ("both", 1, "old"), ("both", 9, "newer")],
    )
    batch = create_df(
        spark,
        NOTES_SCHEMA,
        [("both", 4, "late"), ("both", 5, "new"), ("added", None, "z")],
    )
    assert collect_sorted_rows(keyed.make_latest_merge("v")(stored, batch, ["k"])) == [
        ("added", None, "z"),
        ("both", 5, "new"),
        ("both", 9, "newer"),
        ("kept", 1, "x"),
        ("kept", 2, "y"),
    ]


def test_median_per_key_handles_hot_and_cold_keys(spark, configure):
    configure(CLUSTER_LIKE_CONF)
    groups = {
        "hot": Random(1).choices(range(999), k=200),
        "even": [1, 1, 4, 9],
        "odd": [3, 1, 2],
        "tied": [5, 5],
    }
    df = create_df(
        spark, "k string, v double", [(k, v) for k in groups for v in groups[k]]
    )
    assert collect_sorted_rows(median_per_key(df, ["k"], "v")) == sorted(
        (k, len(values), median(values)) for k, values in groups.items()
    )


def test_hot_key_sort_is_distributed_across_partitions(skewed):
    df = skewed.withColumn("at", monotonically_increasing_id())
    assert (
        max_partition_fraction(
            with_neighbours(df, ["k"], ["at"]).filter(col("position") > 0)
        )
        < 0.2
    )


def test_connected_components_handles_long_chains_and_hubs(spark, configure):
    configure({skew.HOT_KEY_ROWS_SETTING: "50"})
    chain = Random(3).sample(range(1, 301), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(800, 900)),
        (500, 500),
        (-1, 600),
        (600, -1),
    ]
    expected = (
        [(node, 1) for node in range(2, 301)]
        + [(600, -1)]
        + [(node, 800) for node in [*range(801, 900), 999]]
    )
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_pack_and_unpack_periods_round_trip(spark):
    rows = [(n, n) for n in range(-130, 130)] + [
        (1000, n) for n in Random(2).choices(range(-200, 200), k=300)
    ]
    packed_df = pack_periods(create_df(spark, "k int, n int", rows), ["k"], col("n"))
    assert collect_sorted_rows(unpack_periods(packed_df, "n")) == sorted(set(rows))


@pytest.mark.parametrize("days", [1, 7])
def test_trailing_range_matches_brute_force(spark, days):
    rng = Random(4)
    series = {
        date(1969, 12, 1) + timedelta(n): rng.random()
        for n in rng.sample(range(120), 50)
    }
    windows = {
        end_date: [
            v
            for row_date, v in series.items()
            if 0 <= (end_date - row_date).days < days
        ]
        for end_date in series
    }
    df = create_df(
        spark, "k int, on date, v double", [(1, *row) for row in series.items()]
    )
    result_df = with_trailing_range(df, "k", "on", "v", days).select(
        "on", "high", "low"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (end_date, max(values), min(values)) for end_date, values in windows.items()
    )


def test_map_series_keeps_series_intact_across_batches_and_blocks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr("daybook.operators.series.BLOCK_ROWS", 10)

    def compute_running_total(block):
        total = block.values("at").copy()
        for _, row_indices in block.steps():
            total[row_indices] += total[row_indices - 1]
        return block.with_row_values(["k", "at"], total=total)

    rows = [
        (k, i)
        for k, length in enumerate([1, 2, 7, 14, 55, 3, 1, 9])
        for i in range(length)
    ]
    result_df = map_series(
        create_df(spark, "k int, at int", rows[::-1]),
        "k",
        "at",
        compute_running_total,
        "k int, at int, total int",
    )
    assert collect_sorted_rows(result_df) == [(k, i, i * (i + 1) // 2) for k, i in rows]
