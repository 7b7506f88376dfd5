"""Tests for session file ingestion and summary publishing. All files, including bad records, are synthetic."""

from datetime import date, datetime
from unittest.mock import Mock

import pytest

from daybook.plans import session_history, session_import, session_summary
from daybook.plans.daily_run import INPUT_SCHEMA
from daybook.plans.outcome import SKIPPED
from daybook.queries.trial import create_trial_day
from daybook.scratch import stage
from daybook.sources.landing import read_lines
from daybook.sources.session_files import (
    CHANNEL_FILE,
    TIMESTAMP_FILE,
    explode_file_lines,
    land_files,
)
from daybook.sources.session_records import parse_contents, parse_landed
from daybook.streaming.sessions import load_landed_files
from daybook.streaming.sink import StreamJob
from daybook.tables import SESSION_CHANNELS, SESSION_SNAPSHOT, SESSION_TIMESTAMPS
from tests.support import (
    assert_same_rows,
    create_df,
    max_partition_fraction,
    local_path,
    collect_sorted_rows,
    count_started_tasks,
)

NOON = datetime(2025, 1, 1, 12)
FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (1, 2, 3))


def write_session_files(landing, drop_id, channels=None, timestamps=None):
    drop_dir = landing / f"drop_id={drop_id}"
    drop_dir.mkdir(parents=True, exist_ok=True)
    for file_name, records in ((CHANNEL_FILE, channels), (TIMESTAMP_FILE, timestamps)):
        if records is not None:
            (drop_dir / file_name).write_bytes(
                "\r\n".join(["header", *records]).encode()
            )


def files(spark, *contents):
    return create_df(
        spark,
        "session_files",
        [(drop_id, file_name, NOON, text) for drop_id, file_name, text in contents],
    )


def read_session_channels(warehouse):
    return collect_sorted_rows(
        warehouse.read(SESSION_CHANNELS).select(
            "drop_id", "userid", "sessionid", "channel"
        )
    )


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing zone"


def test_drop_import_is_atomic_and_idempotent(warehouse, landing):
    write_session_files(landing, 1, ['1,"a,b","x""y"', "2,b,"], [f"b,{NOON}"])
    write_session_files(landing, 2, ["3,c,web", "zz,c,web"], [f"c,{NOON}"])
    write_session_files(landing, 3, ["4,d,web"])
    outcome = session_import.import_drops(warehouse, str(landing))
    first_drop_rows = [(1, 1, "a,b", 'x"y'), (1, 2, "b", None)]
    assert read_session_channels(warehouse) == first_drop_rows
    assert outcome.counts == {"user_session_channel": 2, "session_timestamp": 1}
    assert "[3, 2]" in outcome.findings[0]
    assert collect_sorted_rows(warehouse.read(session_import.BAD_RECORDS)) == [
        (2, CHANNEL_FILE, 3, "userid", "zz,c,web")
    ]

    write_session_files(landing, 2, ["3,c,web"])
    write_session_files(landing, 3, timestamps=[])
    for _ in range(2):
        assert session_import.import_drops(warehouse, str(landing)).findings == []
        assert read_session_channels(warehouse) == [
            *first_drop_rows,
            (2, 3, "c", "web"),
            (3, 4, "d", "web"),
        ]
    assert warehouse.read(SESSION_TIMESTAMPS).count() == 2
    assert warehouse.read(session_import.BAD_RECORDS).isEmpty()


def test_import_interrupted_between_writes_leaves_both_tables_unchanged(
    warehouse, landing, scratch, monkeypatch
):
    write_session_files(landing, 1, ["1,a,web"], [f"a,{NOON}"])
    original_good_records = session_import.good_records

    def interrupt_on_timestamp_file(parsed_df, file_name):
        if file_name == TIMESTAMP_FILE:
            raise KeyboardInterrupt
        return original_good_records(parsed_df, file_name)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(session_import, "good_records", interrupt_on_timestamp_file)
        session_import.import_drops(warehouse, str(landing))
    assert (read_session_channels(warehouse), scratch()) == ([], [])
    session_import.import_drops(warehouse, str(landing))
    assert session_import.read_loaded_records(warehouse).count() == 2


def test_large_file_is_split_across_tasks_and_preserves_line_numbers(
    spark, warehouse, landing, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    write_session_files(landing, 1, [f"{n},s{n},web" for n in range(2000)], [])
    write_session_files(
        landing,
        2,
        [
            "" if n % 7 == 0 else "bad" if n % 500 == 1 else f"{n},s,web"
            for n in range(2, 2000)
        ],
        [],
    )
    assert read_lines(spark, str(landing)).select("split").distinct().count() > 20
    session_import.import_drops(warehouse, str(landing))
    assert [row[1] for row in read_session_channels(warehouse)] == list(range(2000))
    assert collect_sorted_rows(
        warehouse.read(session_import.BAD_RECORDS).select("line_no")
    ) == [(501,), (1501,)]


def test_import_reads_only_new_and_modified_drops_across_batches(
    warehouse, landing, monkeypatch
):
    for drop_id, record in enumerate(["1,a,web", "refused", "refused"]):
        write_session_files(landing, drop_id, [record], [])
    session_import.import_drops(warehouse, str(landing))
    for drop_id in range(2, 7):
        write_session_files(landing, drop_id, ["2,b,corrected"], [])

    drop_ids_per_batch = []

    def parse_landed_spy(lines_df):
        drop_ids_per_batch.append(
            {int(row.path.split("drop_id=")[1][0]) for row in lines_df.collect()}
        )
        return parse_landed(lines_df)

    monkeypatch.setattr("daybook.sources.landing.FILES_PER_BATCH", 4)
    monkeypatch.setattr(session_import, "parse_landed", parse_landed_spy)
    assert (
        session_import.import_drops(warehouse, str(landing)).counts[
            "user_session_channel"
        ]
        == 5
    )
    assert len(drop_ids_per_batch) == 3 and sorted(
        drop_id for batch in drop_ids_per_batch for drop_id in batch
    ) == [2, 3, 4, 5, 6]


def test_multi_batch_import_writes_ledger_and_quarantine_once(
    warehouse, landing, monkeypatch
):
    for drop_id in range(8):
        write_session_files(
            landing, drop_id, ["refused" if drop_id % 2 else "1,a,web"], []
        )
    (landing / "notes.txt").write_text("no session file")
    monkeypatch.setattr("daybook.sources.landing.FILES_PER_BATCH", 8)
    assert (
        session_import.import_drops(warehouse, str(landing)).counts[
            "user_session_channel"
        ]
        == 4
    )
    for table, expected_count in (
        (session_import.FILE_LEDGER, 16),
        (session_import.BAD_RECORDS, 4),
    ):
        assert warehouse.read(table).count() == expected_count
        assert (
            len(list(local_path(warehouse.folder).glob(f"raw/{table.short_name}/*")))
            == 1
        )


def test_small_session_files_share_tasks(spark, warehouse, landing, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    num_drops = 50 * spark.sparkContext.defaultParallelism
    for drop_id in range(num_drops):
        write_session_files(landing, drop_id, ["1,a,web"], [])
    tasks_before = count_started_tasks(spark)
    assert (
        session_import.import_drops(warehouse, str(landing)).counts[
            "user_session_channel"
        ]
        == num_drops
    )
    assert count_started_tasks(spark) - tasks_before < num_drops


@pytest.fixture(params=["import", "stream"])
def load(request, warehouse, landing):
    """Return a callable that loads the landing folder, parametrized over batch and streaming ingestion."""
    if request.param == "import":
        return lambda: session_import.import_drops(warehouse, str(landing))
    return lambda: load_landed_files(warehouse, str(landing)).catch_up()


def test_small_file_records_are_staged_once_and_bypass_line_reader(
    warehouse, landing, load, monkeypatch
):
    write_session_files(landing, 1, ["1,a,web"], [f"a,{NOON}"])
    stage_spy = Mock(wraps=stage)
    read_lines_spy = Mock(wraps=read_lines)
    monkeypatch.setattr("daybook.scratch.stage", stage_spy)
    monkeypatch.setattr(session_import, "read_lines", read_lines_spy)
    load()
    assert read_session_channels(warehouse) == [(1, 1, "a", "web")]
    assert (
        sum("sessionid" in call.args[0].columns for call in stage_spy.call_args_list)
        == 1
    )
    read_lines_spy.assert_not_called()


def test_mixed_small_and_large_files_load_exactly_once(
    warehouse, landing, load, configure
):
    # binaryFile.maxLength makes Spark fail if it tries to read a large file as a single record.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.sources.binaryFile.maxLength": "1000",
        }
    )
    large_file_records = [f"{n},s{n},web" for n in range(300)]
    write_session_files(landing / "first", 1, large_file_records, [f"a,{NOON}"])
    write_session_files(landing / "second", 1, ["1,copy,web"], [f"copy,{NOON}"] * 300)
    load()
    write_session_files(landing, 2, [*large_file_records, "", "bad"], ["", "bad"])
    load()
    assert read_session_channels(warehouse) == [
        (1, n, f"s{n}", "web") for n in range(300)
    ]
    assert collect_sorted_rows(
        warehouse.read(SESSION_TIMESTAMPS).select("sessionid", "ts")
    ) == [("a", NOON)]
    assert collect_sorted_rows(warehouse.read(session_import.BAD_RECORDS)) == [
        (2, TIMESTAMP_FILE, 3, "field_count", "bad"),
        (2, CHANNEL_FILE, 303, "field_count", "bad"),
    ]


def test_load_succeeds_without_small_session_files(warehouse, landing, load, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    landing.mkdir()
    (landing / "notes.txt").write_text("no session file")
    load()
    write_session_files(landing, 1, ["1,a,web"] * 200, [f"a,{NOON}"] * 200)
    load()
    assert session_import.read_loaded_records(warehouse).count() == 400


def test_file_stream_replaces_text_stream_without_loading_duplicates(
    spark, warehouse, landing
):
    write_session_files(landing, 1, ["1,a,web"], [])
    session_import.import_drops(warehouse, str(landing))
    lines_df = spark.readStream.text(str(landing), recursiveFileLookup=True)
    StreamJob(
        warehouse, "raw.landed_session_files", lines_df, lambda change, batch_df: None
    ).catch_up()
    write_session_files(landing, 2, ["2,b,web"], [])
    load_landed_files(warehouse, str(landing)).catch_up()
    assert read_session_channels(warehouse) == [(1, 1, "a", "web"), (2, 2, "b", "web")]


def test_import_rewrites_only_affected_ledger_and_quarantine_partitions(
    warehouse, landing
):
    tables = (session_import.FILE_LEDGER, session_import.BAD_RECORDS)
    write_session_files(landing, 1, ["refused"], [])
    session_import.import_drops(warehouse, str(landing))
    folders_before = [warehouse.folders(table) for table in tables]
    write_session_files(landing, 5001, ["refused"], [])
    session_import.import_drops(warehouse, str(landing))
    for folders, table in zip(folders_before, tables):
        assert folders and folders.items() < warehouse.folders(table).items()


@pytest.mark.parametrize("source", ["contents", "landed by Spark", "delivered"])
def test_trailing_carriage_return_without_line_feed_is_parsed_as_data(
    spark, landing, source
):
    contents = [
        (1, CHANNEL_FILE, "h\r\n1,a,web\r\n2,b,web\r"),
        (2, TIMESTAMP_FILE, f"h\na,{NOON}\r"),
        (3, CHANNEL_FILE, "\ufeffh\r\n3,c,web\r\n"),
        (4, CHANNEL_FILE, "\ufeffh\r\n\r\n\r"),
        (5, CHANNEL_FILE, "h\r"),
    ]
    if source == "landed by Spark":
        land_files(files(spark, *contents), str(landing))
    for drop_id, file_name, text in contents if source == "delivered" else ():
        landing.mkdir(exist_ok=True)
        (landing / f"drop_id={drop_id}.{file_name}").write_bytes(text.encode())
    files_df = files(spark, *contents)
    parsed_df = (
        parse_landed(read_lines(spark, str(landing)))
        if landing.exists()
        else parse_contents(files_df)
    )
    records_df = parsed_df.filter("line_no > 1 OR reason IS NOT NULL")
    assert collect_sorted_rows(
        records_df.select("drop_id", "line_no", "channel", "reason")
    ) == [
        (1, 2, "web", None),
        (1, 3, "web\r", None),
        (2, 2, None, "ts"),
        (3, 2, "web", None),
        (4, 3, None, "field_count"),
    ]


def test_files_landed_twice_load_once(spark, warehouse, landing):
    for _ in range(2):
        land_files(
            files(spark, (-4, CHANNEL_FILE, "h\n1,é,web"), (-4, TIMESTAMP_FILE, "")),
            str(landing),
        )
    session_import.import_drops(warehouse, str(landing))
    assert read_session_channels(warehouse) == [(-4, 1, "é", "web")]


def test_append_by_header_defaults_only_missing_columns_and_counts_rejected_records(
    spark, warehouse
):
    contents = [
        (1, CHANNEL_FILE, "SESSIONID,userid\na,1\nb,x"),
        (2, CHANNEL_FILE, "channel,other,sessionid\n,?,c\nd"),
    ]
    outcome = session_import.append_by_header(
        warehouse, explode_file_lines(files(spark, *contents))
    )
    assert read_session_channels(warehouse) == [
        (1, 1, "a", "direct"),
        (2, None, "c", None),
    ]
    assert outcome.counts == {"rows_appended": 2, "records_left_out": 2}
    rerun_outcome = session_import.append_by_header(
        warehouse, explode_file_lines(files(spark, *contents))
    )
    assert (
        rerun_outcome.counts["rows_appended"],
        len(read_session_channels(warehouse)),
    ) == (0, 2)


def test_publish_from_files_quarantines_records_with_reasons(spark, warehouse):
    contents = [
        (1, CHANNEL_FILE, "h\n1,a,web\n1,a,web\n2,b,web\n2,b,\nx,c,web"),
        (2, TIMESTAMP_FILE, f"h\na,{NOON}\nb,{NOON}\nc,{NOON}"),
    ]
    outcome = session_summary.publish_from_files(
        warehouse, parse_contents(files(spark, *contents)), "quick"
    )
    assert collect_sorted_rows(warehouse.read(outcome.target)) == [
        (1, "a", "web", NOON)
    ]
    assert collect_sorted_rows(warehouse.read("quick.sessions_held_back")) == [
        ("b", "conflicting")
    ]
    assert collect_sorted_rows(warehouse.read("quick.session_bad_records")) == [
        (1, CHANNEL_FILE, 6, "userid", "x,c,web")
    ]
    assert warehouse.read("quick.user_session_channel").count() == 4


def test_publish_latest_keeps_latest_row_and_records_excluded_rows(spark, warehouse):
    channels = [
        (1, "a", "web", FIRST),
        (None, "a", "ads", SECOND),
        (None, "a", "ads", SECOND),
        (2, None, "web", FIRST),
    ]
    timestamps = [("a", NOON, FIRST), ("b", None, FIRST), ("b", NOON, FIRST)]
    raw_dfs = create_df(spark, "user_session_channel", channels), create_df(
        spark, "session_timestamp", timestamps
    )
    session_summary.publish_latest(warehouse, *raw_dfs)
    assert collect_sorted_rows(warehouse.read(session_summary.LATEST_SUMMARY)) == [
        (None, "a", "ads", NOON, 2)
    ]
    assert collect_sorted_rows(
        warehouse.read(session_summary.EXCLUDED_SESSION_ROWS)
    ) == [
        ("session_timestamp", None, "b", None, None, FIRST, 1, "superseded"),
        ("user_session_channel", None, "a", "ads", None, SECOND, 1, "superseded"),
        ("user_session_channel", 1, "a", "web", None, FIRST, 1, "superseded"),
        ("user_session_channel", 2, None, "web", None, FIRST, 1, "no_sessionid"),
    ]


def test_incremental_load_is_append_only_and_idempotent(spark, warehouse):
    channels_df = create_df(
        spark, "user_session_channel", [(1, "a", "web", FIRST), (2, "b", "web", FIRST)]
    )
    timestamps_df = create_df(
        spark, "session_timestamp", [("a", NOON, FIRST), ("b", NOON, THIRD)]
    )
    table = session_summary.INCREMENTAL_SUMMARY
    session_summary.append_incremental_load(
        warehouse, channels_df, timestamps_df, FIRST
    )
    first_load_folders = warehouse.folders(table)
    session_summary.append_incremental_load(
        warehouse, channels_df, timestamps_df, THIRD
    )
    for rerun_date in (FIRST, THIRD):
        assert (
            session_summary.append_incremental_load(
                warehouse, channels_df, timestamps_df, rerun_date
            ).status
            == SKIPPED
        )
    assert collect_sorted_rows(warehouse.read(table)) == [
        (1, "a", "web", NOON, FIRST, 1),
        (2, "b", "web", NOON, THIRD, 2),
    ]
    assert first_load_folders.items() < warehouse.folders(table).items()


def test_snapshot_reports_failed_model_tests_and_is_idempotent(spark, awkward_folder):
    daily_run = create_trial_day(spark, awkward_folder)
    assert "sessionid='undefined' occurs" in daily_run.snapshot_sessions().findings[0]
    history_before = daily_run.warehouse.read(SESSION_SNAPSHOT).toArrow()
    folders_before = daily_run.warehouse.folders(SESSION_SNAPSHOT)
    session_history.snapshot_sessions(
        daily_run.warehouse, daily_run.run_ts, INPUT_SCHEMA
    )
    assert_same_rows(daily_run.warehouse.read(SESSION_SNAPSHOT), history_before)
    assert [
        partition
        for path, partition in daily_run.warehouse.folders(SESSION_SNAPSHOT).items()
        if path in folders_before
    ] == ["closed"]


def test_snapshot_avoids_join_explosion_on_placeholder_session_id(spark, warehouse):
    sessions_df = spark.range(300_000).selectExpr(
        "id AS userid", "'undefined' AS sessionid"
    )
    with warehouse.change() as change:
        change.append(SESSION_CHANNELS, sessions_df)
        change.append(
            SESSION_TIMESTAMPS,
            sessions_df.selectExpr("sessionid", f"TIMESTAMP_NTZ '{NOON}' AS ts"),
        )
    outcome = session_history.build_validate_and_snapshot(warehouse, NOON)
    assert outcome.findings == [
        f"unique: sessionid='undefined' occurs {300_000**2} times"
    ]
    assert collect_sorted_rows(warehouse.read(SESSION_SNAPSHOT)) == [
        (299_999, "undefined", "direct", NOON, NOON, None)
    ]


def test_same_day_imports_are_each_appended_to_summary_once(warehouse, landing):
    def run_incremental_load(cutoff_date):
        return session_summary.append_incremental_load(
            warehouse,
            *session_history.read_session_tables(warehouse, "raw"),
            cutoff_date,
        )

    for drop_id, (session_id, cutoff_date) in enumerate(
        [("a", FIRST), ("b", SECOND), ("a", SECOND)]
    ):
        write_session_files(
            landing, drop_id, [f"1,{session_id},web"], [f"{session_id},{NOON}"]
        )
        session_import.import_drops(warehouse, str(landing), run_ts=NOON)
        run_incremental_load(cutoff_date)
        assert run_incremental_load(cutoff_date).status == SKIPPED
    summary_df = warehouse.read(session_summary.INCREMENTAL_SUMMARY)
    assert collect_sorted_rows(summary_df.select("sessionid", "load_no")) == [
        ("a", 1),
        ("a", 3),
        ("a", 3),
        ("a", 3),
        ("b", 2),
    ]


@pytest.mark.parametrize("distinct_times", [1, 400])
def test_join_and_view_distribute_skewed_duplicate_rows_across_partitions(
    spark, warehouse, distinct_times
):
    channels_df = spark.range(1200, numPartitions=1).selectExpr(
        "7 AS userid", "'undefined' AS sessionid"
    )
    ts_expr = f"timestamp(id % {distinct_times}) AS ts"
    timestamps_df = spark.range(400, numPartitions=1).selectExpr(
        "'undefined' AS sessionid", ts_expr
    )
    with warehouse.change() as change:
        change.append(SESSION_CHANNELS, channels_df)
        change.append(SESSION_TIMESTAMPS, timestamps_df)
    joined_df = session_summary.session_summary(
        *session_history.read_session_tables(warehouse, "raw")
    )
    for summary_df in (
        joined_df,
        warehouse.read(session_history.build_models(warehouse).target),
    ):
        assert (
            summary_df.count() == 1200 * 400
            and max_partition_fraction(summary_df) <= 0.51
        )


def test_not_null_check_reads_published_model(spark, warehouse):
    with warehouse.change() as change:
        change.append(
            SESSION_CHANNELS,
            create_df(spark, "sessionid string", [(None,), (None,), ("a",)]),
        )
        change.create(SESSION_TIMESTAMPS)
    session_history.build_models(warehouse)
    assert session_history.check_models(warehouse).findings == []
    with warehouse.change() as change:
        change.define_view(
            session_history.SUMMARY_MODEL, f"SELECT * FROM {SESSION_CHANNELS.name}"
        )
    assert session_history.check_models(warehouse).findings == [
        "not_null: sessionid=None occurs 2 times"
    ]
