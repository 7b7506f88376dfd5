"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

from dataclasses import replace
from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybook.operators.skew import HOT_KEY_ROWS_SETTING
from daybook.plans.session_import import file_report, read_loaded_records
from daybook.queries import streams_sql
from daybook.queries.steps.checks_sql import CHECK_NOT_NULL, CHECK_PAYLOAD
from daybook.queries.steps.reading_sql import CSV_STRICT_LOAD
from daybook.queries.trial import create_trial_day
from daybook.sources.inputs import Inputs
from daybook.sources.landing import small_file_settings
from daybook.sources.session_files import CHANNEL_FILE, land_files
from daybook.streaming import prices, sessions
from daybook.streaming.sink import STATE_SETTINGS, StreamJob
from daybook.streaming.standard import STREAMS
from daybook.tables import FORECASTS
from daybook.warehouse import Change, Field, Table, Warehouse
from tests.support import (
    assert_same_rows,
    create_df,
    local_path,
    collect_sorted_rows,
    run_sql,
    count_started_tasks,
)

EXPECTED_OUTPUTS = {
    "bars": [(prices.LIVE_BARS, streams_sql.STREAM_BARS_UPSERT)],
    "payloads": [
        (prices.ACCUMULATED_PRICES, streams_sql.STREAM_PAYLOAD_INGEST),
        (
            prices.DEAD_LETTERS,
            f"SELECT payload_id, status AS reason FROM ({CHECK_PAYLOAD})",
        ),
    ],
    "alerts": [(prices.ALERTS, streams_sql.STREAM_FORECAST_ALERTS)],
    "trends": [(prices.LIVE_TRENDS, streams_sql.STREAM_TREND_UPDATE)],
    "files": [(file_report, streams_sql.STREAM_CSV_LOAD_ONCE)],
    "dedup": [
        (sessions.DISTINCT_CHANNELS, streams_sql.STREAM_SESSION_DEDUP),
        (
            sessions.CHANNELS_WITHOUT_ID,
            f"SELECT * EXCLUDE (sessionid) FROM ({CHECK_NOT_NULL})",
        ),
    ],
    "join": [(sessions.LIVE_SUMMARY, streams_sql.STREAM_SESSION_JOIN)],
    "hourly": [(sessions.HOURLY_COUNTS, streams_sql.STREAM_HOURLY_SESSIONS)],
    "history": [(sessions.TIMESTAMP_HISTORY, streams_sql.STREAM_SESSION_HISTORY)],
}


class ShuffledInputs:
    """Inputs wrapper that streams each table's rows in random order across three micro-batches."""

    def __init__(self, inputs, folder):
        self.read = inputs.read
        self._inputs = inputs
        self._folder = folder

    def stream(self, name):
        stream_dir = self._folder / f"{name}.parquet"
        if not stream_dir.exists():
            stream_dir.mkdir()
            table = pq.read_table(self._inputs.path(name))
            shuffled_indices = Random(name).sample(
                range(table.num_rows), table.num_rows
            )
            for batch_id in range(3):
                pq.write_table(
                    table.take(shuffled_indices[batch_id::3]),
                    stream_dir / f"{batch_id}.parquet",
                )
        return Inputs(self._inputs.spark, str(self._folder), files_per_batch=1).stream(
            name
        )


class CrashAfterPublish(StreamJob):
    """Stream job that fails after publishing batch 1, before Spark commits it to the checkpoint."""

    def process_batch(self, batch_df, batch_id):
        super().process_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")


def stops_before_publishing(job):
    def apply_then_fail(change, batch_df):
        job.apply(change, batch_df)
        raise RuntimeError("stopped")

    return replace(job, apply=apply_then_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_records_exactly_once_across_two_crashes(
    spark, awkward_folder, tmp_path, name
):
    daily_run = create_trial_day(spark, awkward_folder)
    daily_run = replace(daily_run, inputs=ShuffledInputs(daily_run.inputs, tmp_path))

    def create_job():
        return STREAMS[name](
            replace(
                daily_run,
                warehouse=Warehouse(spark, daily_run.warehouse.folder.location),
            )
        )

    for inject_failure in (
        lambda job: CrashAfterPublish(**vars(job)),
        stops_before_publishing,
    ):
        with pytest.raises(StreamingQueryException, match="stopped"):
            inject_failure(create_job()).catch_up()
    create_job().catch_up()

    assert daily_run.warehouse.mark(f"streams/{create_job().name}") == 2
    for table, sql in EXPECTED_OUTPUTS[name]:
        expected = run_sql(awkward_folder, sql)
        actual_df = (
            table(daily_run.warehouse)
            if callable(table)
            else daily_run.warehouse.read(table)
        )
        assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_landing_stream_loads_arriving_files_exactly_once(
    spark, warehouse, awkward_folder, tmp_path
):
    files_df = Inputs(spark, awkward_folder).read("session_files")
    landing = tmp_path / "landing"
    for delivery_name, delivery_df in {
        "early": files_df.filter("drop_id < 20"),
        "late": files_df,
    }.items():
        land_files(delivery_df, str(landing / delivery_name))
        sessions.load_landed_files(warehouse, str(landing)).catch_up()
    assert_same_rows(
        read_loaded_records(warehouse), run_sql(awkward_folder, CSV_STRICT_LOAD)
    )


def test_landing_stream_shares_tasks_across_folders_without_changing_spark_conf(
    spark, warehouse, tmp_path
):
    landing = tmp_path / "landing"
    num_drops = 50 * spark.sparkContext.defaultParallelism
    for drop_id in range(num_drops):
        (landing / f"drop_id={drop_id}").mkdir(parents=True)
        # Synthetic session record.
        (landing / f"drop_id={drop_id}" / CHANNEL_FILE).write_text("header\n1,a,web")
    tasks_before = count_started_tasks(spark)
    for _ in range(2):
        sessions.load_landed_files(warehouse, str(landing)).catch_up()
    assert count_started_tasks(spark) - tasks_before < num_drops
    assert read_loaded_records(warehouse).count() == num_drops
    assert all(spark.conf.get(key, None) is None for key in small_file_settings(spark))


def test_state_store_is_disk_backed_without_changing_spark_conf(spark, awkward_folder):
    daily_run = create_trial_day(spark, awkward_folder)
    STREAMS["dedup"](daily_run).catch_up()
    assert list(
        local_path(daily_run.warehouse.folder).glob("_streams/*/state/**/*.changelog")
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_batch_with_hot_session_key_cleans_up_scratch_files(
    spark, warehouse, awkward_folder, configure, scratch
):
    configure({HOT_KEY_ROWS_SETTING: "5"})
    sessions.update_timestamp_history(
        warehouse, Inputs(spark, awkward_folder).stream("session_timestamp")
    ).catch_up()
    assert scratch() == []


@pytest.fixture
def partitions_read(monkeypatch):
    """Record the number of partitions scanned by each Change.read call, keyed by table name."""
    partition_counts, original_read = {}, Change.read

    def read_spy(change, table, partitions=None):
        df = original_read(change, table, partitions)
        partition_counts.setdefault(table.name, []).append(
            len({path.split("/")[-2] for path in df.inputFiles()})
        )
        return df

    monkeypatch.setattr(Change, "read", read_spy)
    return partition_counts


def test_small_batch_reads_only_matching_session_bucket(
    spark, warehouse, partitions_read
):
    def create_sessions_df(num_rows, day):
        columns = [
            "id AS userid",
            "string(id) AS sessionid",
            "'web' AS channel",
            f"DATE '{day}' AS loaded_on",
        ]
        return spark.range(num_rows).selectExpr(
            *columns, f"TIMESTAMP_NTZ '{day}' AS ts"
        )

    for batch_id, batch_df in enumerate(
        [create_sessions_df(2000, "2025-01-01"), create_sessions_df(1, "2025-03-01")]
    ):
        for job in (
            sessions.join_sessions(warehouse, batch_df, batch_df),
            sessions.count_hourly_sessions(
                warehouse, create_sessions_df(2000, "2025-01-01"), batch_df
            ),
            sessions.update_timestamp_history(warehouse, batch_df),
        ):
            job.process_batch(job.rows, batch_id)
        if batch_id == 0:
            partitions_read.clear()

    lookup_tables = (
        sessions.JOINED_CHANNELS,
        sessions.JOINED_TIMESTAMPS,
        sessions.HOURLY_CHANNELS,
    )
    assert [partitions_read[table.name] for table in lookup_tables] == [[1]] * 3
    # The history table is read a second time to rewrite the affected bucket.
    assert partitions_read[sessions.TIMESTAMP_HISTORY.name] == [1, 1]
    assert (
        len(warehouse.folders(sessions.TIMESTAMP_HISTORY))
        == sessions.DEFAULT_SESSION_BUCKETS
    )


def test_join_matches_stored_rows_after_bucket_count_changes(
    spark, warehouse, configure
):
    sessions_df = spark.range(50).selectExpr(
        "id AS userid", "string(id) AS sessionid", "'web' AS channel", "NULL AS ts"
    )
    for batch_id, join_inputs in enumerate(
        [(sessions_df, sessions_df.limit(0)), (sessions_df.limit(0), sessions_df)]
    ):
        configure({sessions.SESSION_BUCKETS_SETTING: str(3 + batch_id)})
        job = sessions.join_sessions(warehouse, *join_inputs)
        job.process_batch(job.rows, batch_id)
    assert warehouse.read(sessions.LIVE_SUMMARY).count() == 50


def test_alerts_read_only_forecast_partition_for_bar_month(
    spark, warehouse, partitions_read
):
    forecasts = [
        ("A", date(2025, month, 1), 10.0, "m", datetime(2025, 1, 1), 1, None)
        for month in range(1, 7)
    ]
    with warehouse.change() as change:
        change.append(FORECASTS, create_df(spark, "model_forecasts", forecasts))
    bars_df = create_df(
        spark,
        "symbol_bars",
        [(1, "A", datetime(2025, 3, 2), "2025-03-01", *[20.0] * 5)],
    )
    job = prices.alert_on_forecast_breaches(warehouse, bars_df)
    job.process_batch(job.rows, 0)
    assert (
        partitions_read[FORECASTS.name] == [1]
        and warehouse.read(prices.ALERTS).count() == 1
    )


def test_compaction_bounds_folder_count_without_rewriting_large_folder(
    spark, warehouse
):
    table = Table("raw.numbers", (Field("id", "bigint"),))
    max_folder_count = 0
    job = StreamJob(
        warehouse,
        table.name,
        None,
        lambda change, batch_df: change.append(table, batch_df),
    )
    job.process_batch(spark.range(-100_000, 1), 0)
    large_batch_folders = warehouse.folders(table)
    for batch_id in range(1, 101):
        job.process_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
        max_folder_count = max(max_folder_count, len(warehouse.folders(table)))
    assert (
        max_folder_count <= 16
        and large_batch_folders.items() < warehouse.folders(table).items()
    )
    assert collect_sorted_rows(warehouse.read(table)) == [
        (row_id,) for row_id in range(-100_000, 101)
    ]
