"""Test approximate aggregates and iterative models against exact counts, brute force or holdout data."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, length, lit, when

from daybook.analytics import sketches
from daybook.analytics.peers import cluster_by_returns
from daybook.forecasting.channels import forecast_sessions
from daybook.forecasting.robust import fit_robust_lines
from daybook.forecasting.shared import fit_shared_model, predict_held_out
from daybook.operators.kmeans import cluster_vectors
from daybook.plans.user_sketches import USER_SKETCHES, add_user_sketches
from daybook.queries import audience, forecasts, operations, prices
from daybook.queries.audience_sql import VISITS_CTE
from daybook.queries.shared_sql import ADJUSTED_CTE, TRAINING_CTE
from daybook.sources.inputs import Inputs
from tests.support import assert_same_rows, create_df, collect_sorted_rows, run_sql


def collect_sql_rows(folder, sql):
    return collect_sorted_rows(run_sql(folder, sql))


def group_rows(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


def is_count_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_active_users_are_within_tolerance(spark, folder):
    exact_sql = f"""
        WITH {VISITS_CTE}
        SELECT grain, coalesce(start, min(day)), count(DISTINCT day), count(DISTINCT userid) FROM (
            SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
                unnest([day, week_start, month_start, NULL]) AS start FROM known)
        GROUP BY grain, start"""
    actual = collect_sorted_rows(audience.approx_active_users(spark, folder))
    expected = collect_sql_rows(folder, exact_sql)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        is_count_within_tolerance(estimate[3], exact[3])
        for estimate, exact in zip(actual, expected)
    )


def test_user_sketches_are_bounded_and_idempotent_at_high_cardinality(spark, warehouse):
    ids_df = spark.range(200_000).select(
        col("id").alias("userid"), col("id").cast("string").alias("sessionid")
    )
    channels_df = ids_df.withColumn("channel", lit("web"))
    timestamps_df = ids_df.withColumn(
        "ts", expr("make_timestamp_ntz(2025, 1, 1 + userid % 2, 0, 0, 0)")
    )
    add_user_sketches(warehouse, channels_df, timestamps_df)
    initial_estimates = collect_sorted_rows(
        sketches.estimate_users(warehouse.read(USER_SKETCHES))
    )
    add_user_sketches(
        warehouse, channels_df.filter("userid < 70000").repartition(3), timestamps_df
    )
    assert (
        collect_sorted_rows(sketches.estimate_users(warehouse.read(USER_SKETCHES)))
        == initial_estimates
    )
    assert all(
        is_count_within_tolerance(users, 100_000 * days)
        for _, _, days, users in initial_estimates
    )
    assert warehouse.read(USER_SKETCHES).filter(length("sketch") > 140_000).isEmpty()


def test_approx_column_profile_is_within_tolerance(spark, folder):
    profile = collect_sorted_rows(operations.approx_column_profile(spark, folder))
    assert len({row[:2] for row in profile}) == len(profile) == 24
    for table, column, row_count, missing_count, distinct_count in profile:
        value_sql = f"if(typeof({column}) = 'DOUBLE' AND {column}::VARCHAR LIKE '%nan', NULL, {column})"
        [exact] = collect_sql_rows(
            folder,
            f"SELECT count(*), count(*) - count({value_sql}), count(DISTINCT {value_sql}) FROM {table}",
        )
        assert (row_count, missing_count) == exact[:2]
        assert is_count_within_tolerance(distinct_count, exact[2]) and (
            distinct_count == 0
        ) == (exact[2] == 0)


def test_approx_heavy_keys_reports_skewed_join_keys(spark, folder):
    heavy_hitters = group_rows(
        collect_sorted_rows(operations.approx_heavy_keys(spark, folder))
    )
    for table, column in operations.JOIN_KEYS:
        exact_sql = f"SELECT {column}::VARCHAR AS k, count(*) FROM {table} WHERE k NOTNULL GROUP BY k"
        counts = dict(collect_sql_rows(folder, exact_sql))
        total, reported = sum(counts.values()), heavy_hitters[f"{table}.{column}"]
        assert {key for key in counts if counts[key] >= 0.01 * total} <= {
            key for key, _, _ in reported
        }
        for key, total_rows, estimate in reported:
            assert total_rows == total and counts[key] >= 0.005 * total >= abs(
                estimate - counts[key]
            )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    value = (
        when(col("id") % 100 == 0, -1)
        .when(col("id") % 250 == 1, -2)
        .otherwise(col("id"))
    )
    df = spark.range(500_000).select(value.alias("value"))
    [(_, key, total, estimate)] = collect_sorted_rows(
        sketches.find_heavy_hitters(df, "value", "label")
    )
    assert (key, total) == ("-1", 500_000) and abs(estimate - 5000) < 500
    assert is_count_within_tolerance(
        collect_sorted_rows(sketches.profile_columns({"t": df}))[0][-1], 493_002
    )


def test_approx_return_quantiles_are_within_rank_error(spark, folder):
    exact_sql = f"WITH {ADJUSTED_CTE} SELECT date_trunc('month', trade_date)::DATE, ratio - 1 FROM adjusted WHERE ratio NOTNULL"
    returns_by_month = group_rows(collect_sql_rows(folder, exact_sql))
    actual = collect_sorted_rows(prices.approx_return_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (month, len(returns)) for month, returns in returns_by_month.items()
    ]
    for month, count, *estimates in actual:
        returns = np.ravel(returns_by_month[month])
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            assert (returns < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (returns <= estimate).sum() >= max(1, (quantile - 0.001) * count - 1)


def assert_kmeans_converged(vectors, labels, distances, num_clusters):
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [
            vectors[np.equal(labels, cluster)].mean(axis=0)
            for cluster in range(num_clusters)
        ]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert centroid_distances[np.arange(len(labels)), labels] == pytest.approx(
        distances, abs=1e-9
    )
    assert (
        np.mean(centroid_distances.min(axis=1) > np.subtract(distances, 1e-6)) >= 0.99
    )


def test_return_clusters_converge_and_are_deterministic(spark, folder):
    returns_sql = f"WITH {ADJUSTED_CTE} SELECT symbol, trade_date, ln(ratio) FROM adjusted WHERE bar_no > 1"
    returns = group_rows(collect_sql_rows(folder, returns_sql))
    series = {
        symbol: dict(rows)
        for symbol, rows in returns.items()
        if len(rows) >= 30 and any(dict(rows).values())
    }
    result_df = prices.symbol_return_clusters(spark, folder)
    actual = collect_sorted_rows(result_df)
    assert [row[:2] for row in actual] == [
        (symbol, len(log_returns)) for symbol, log_returns in series.items()
    ]
    if actual:
        days = sorted(set().union(*series.values()))
        vectors = np.array(
            [
                [log_returns.get(day, 0) for day in days]
                for log_returns in series.values()
            ]
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        assert_kmeans_converged(
            vectors, [row[2] for row in actual], [row[3] for row in actual], 8
        )
        assert_same_rows(
            cluster_by_returns(
                Inputs(spark, folder).read("stock_prices").repartition(5)
            ),
            result_df,
        )


@pytest.mark.parametrize(("distinct", "clusters"), [(1, 1), (3, 3), (40, 4)])
def test_no_cluster_is_empty_with_poor_initial_centroids(
    spark, monkeypatch, distinct, clusters
):
    monkeypatch.setattr(
        "daybook.operators.kmeans._seeds",
        lambda vectors, axes, k: np.full((k, len(axes)), 9.0),
    )
    vectors = np.tile(np.random.default_rng(1).normal(size=(distinct, 2)), (3, 1))
    rows = [
        (vector_id, [5, 9], values) for vector_id, values in enumerate(vectors.tolist())
    ]
    actual = collect_sorted_rows(
        cluster_vectors(
            create_df(spark, "id int, axes array<int>, values array<double>", rows), 4
        )
    )
    assert_kmeans_converged(
        vectors, [row[1] for row in actual], [row[2] for row in actual], clusters
    )


def assert_minimizes_absolute_error(fits, series):
    assert [row[:3] for row in fits] == [
        (s, len(rows), rows[-1][0]) for s, rows in series.items() if len(rows) > 1
    ]
    for symbol, _, last_date, slope, last_fitted, error in fits:
        x, y = np.array(
            [((day - last_date).days, close) for day, close in series[symbol]]
        ).T
        assert np.abs(y - last_fitted - slope * x).sum() == pytest.approx(
            error, rel=1e-9, abs=1e-7
        )
        # At least one line that minimizes absolute error passes through two data points.
        i, j = np.array(list(combinations(range(len(x)), 2))).T[:, :, None]
        min_error = (
            np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i]))
            .sum(axis=1)
            .min()
        )
        assert error <= min_error * 1.00001 + 1e-6


def test_robust_regression_matches_brute_force_optimum(spark, folder):
    series = group_rows(
        collect_sql_rows(
            folder,
            f"WITH {TRAINING_CTE} SELECT symbol, trade_date, close FROM training",
        )
    )
    assert_minimizes_absolute_error(
        collect_sorted_rows(forecasts.forecast_robust_trend(spark, folder)), series
    )


def test_robust_regression_handles_short_series_with_ties_and_outliers(spark):
    rng = Random(7)
    rows = [
        (
            f"S{i:03}",
            date(2025, 1, 1) + timedelta(day),
            float(rng.choice([1, 1, 2, day, -1e6])),
        )
        for i in range(300)
        for day in sorted(rng.sample(range(12), rng.randint(1, 9)))
    ]
    fits_df = fit_robust_lines(
        create_df(spark, "symbol string, trade_date date, close double", rows)
    )
    assert_minimizes_absolute_error(collect_sorted_rows(fits_df), group_rows(rows))


def test_shared_model_accuracy_on_holdout(spark, folder):
    expected_sql = """
        WITH closes AS (FROM stock_prices WHERE isfinite(close) AND close > 0),
        eligible AS (
            SELECT symbol, DATE '2025-09-10' + unnest(range(14))::INT AS trade_date,
                arg_max(close, closes.trade_date) AS v
            FROM closes WHERE closes.trade_date <= DATE '2025-09-09' GROUP BY symbol
            HAVING count(*) >= 30 AND max(closes.trade_date) >= DATE '2025-09-01')
        SELECT symbol, trade_date, v, close FROM eligible LEFT JOIN closes USING (symbol, trade_date)"""
    predictions = collect_sorted_rows(forecasts.forecast_shared_model(spark, folder))
    assert [row[:4] for row in predictions] == collect_sql_rows(folder, expected_sql)
    assert all(0 < row[4] < math.inf for row in predictions)
    if eval_rows := [row[2:] for row in predictions if row[3]]:
        assert any(
            not math.isclose(predicted, last_close)
            for last_close, _, predicted in eval_rows
        )
        baseline_error = median(
            abs(last_close / actual - 1) for last_close, actual, _ in eval_rows
        )
        assert (
            median(abs(predicted / actual - 1) for _, actual, predicted in eval_rows)
            <= 1.25 * baseline_error
        )


def test_shared_model_learns_common_drift_without_data_leakage(spark):
    rng, cutoff_date = Random(9), date(2025, 9, 9)
    rows = [
        (
            f"S{i}",
            cutoff_date + timedelta(day),
            (i + 1) * math.exp(0.004 * day + rng.gauss(0, 0.002)),
        )
        for i in range(30)
        for day in range(-200, 15)
    ]
    closes_df = create_df(spark, "symbol string, trade_date date, close double", rows)
    training_df = closes_df.filter(col("trade_date") <= lit(cutoff_date)).repartition(3)
    weights = fit_shared_model(closes_df, cutoff_date)
    assert fit_shared_model(training_df, cutoff_date) == weights

    with_holdout, without_holdout = (
        collect_sorted_rows(predict_held_out(df, weights, cutoff_date, cutoff_date, 14))
        for df in (closes_df, training_df)
    )
    assert [row[4] for row in with_holdout] == [row[4] for row in without_holdout]
    assert sum(abs(row[4] - row[3]) for row in with_holdout) < 0.3 * sum(
        abs(row[2] - row[3]) for row in with_holdout
    )


def test_channel_forecast_accuracy_on_holdout(spark, folder):
    daily_sessions_sql = f"""
        WITH {VISITS_CTE} SELECT channel, day, count(DISTINCT sessionid) FROM visits WHERE channel NOTNULL GROUP BY ALL"""
    cutoff_date = forecasts.SESSIONS_TRAINED_THROUGH
    expected = [
        (
            channel,
            day,
            dict(counts).get(day, 0),
            dict(counts).get(day - timedelta(7 if step <= 7 else 14), 0),
        )
        for channel, counts in group_rows(
            collect_sql_rows(folder, daily_sessions_sql)
        ).items()
        if sum(day <= cutoff_date for day, _ in counts) >= 2
        for step, day in (
            (step, cutoff_date + timedelta(step)) for step in range(1, 15)
        )
    ]
    predictions = collect_sorted_rows(
        forecasts.forecast_channel_sessions(spark, folder)
    )
    assert [row[:4] for row in predictions] == expected
    assert all(0 <= row[4] < math.inf for row in predictions)
    if sum(row[2] for row in predictions) >= 300:
        assert sum(abs(row[4] - row[2]) for row in predictions) <= sum(
            abs(row[3] - row[2]) for row in predictions
        )


def test_channel_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    cutoff_date = date(2025, 9, 16)

    def get_expected_sessions(day):
        return 1000 if day.weekday() < 5 else 300

    days = [cutoff_date + timedelta(offset) for offset in range(-69, 15)]
    rows = [
        ("web", day, get_expected_sessions(day) if day <= cutoff_date else 99_999)
        for day in days
    ]
    predictions = collect_sorted_rows(
        forecast_sessions(
            create_df(spark, "channel string, day date, sessions bigint", rows),
            cutoff_date,
        )
    )
    assert [row[4] for row in predictions] == pytest.approx(
        [get_expected_sessions(row[1]) for row in predictions], rel=0.01
    )
