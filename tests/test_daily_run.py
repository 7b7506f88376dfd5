from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from daybook.folders import Folder
from daybook.plans import daily_run
from daybook.plans.outcome import DONE, REFUSED
from daybook.queries.feeds_sql import RECENT_BARS_MERGE, WIDE_BARS_UPSERT
from daybook.queries.forecasts_sql import FORECAST_DAILY_RUN
from daybook.queries.operations_sql import WAREHOUSE_DAILY_RUN
from daybook.queries.session_history_sql import SESSION_MODELS_SNAPSHOT
from daybook.queries.trial import RUN_DATE, SUMMARY_CUTOFFS
from daybook.sources.inputs import Inputs
from daybook.sources.session_files import FILE_NAMES
from daybook.tables import (
    DAILY_PRICES,
    FINAL_PRICES,
    RECENT_PRICES,
    SESSION_SNAPSHOT,
    STOCK_PRICES,
)
from tests.awkward_data import generate_edge_case_datasets
from tests.support import assert_same_rows, local_path, run_sql, write_inputs


def get_job_statuses(warehouse):
    return [
        (daily_run.last_outcome(warehouse, job) or {}).get("status")
        for job in daily_run.JOB_NAMES
    ]


def test_restart_runs_only_unfinished_jobs_and_produces_same_result(
    spark, warehouse, awkward_folder, monkeypatch
):
    def run():
        return daily_run.run_daily(
            Inputs(spark, awkward_folder),
            warehouse.folder.location,
            RUN_DATE,
            SUMMARY_CUTOFFS,
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(
            daily_run, "upsert_wide_bars", Mock(side_effect=OSError("disk full"))
        )
        run()
    assert get_job_statuses(warehouse) == [
        DONE,
        daily_run.FAILED,
        DONE,
        None,
        DONE,
        REFUSED,
        DONE,
    ]

    for finished_job in (
        "refresh_daily_prices",
        "merge_recent_bars",
        "import_drops",
        "publish_summary",
    ):
        monkeypatch.setattr(
            daily_run, finished_job, Mock(side_effect=AssertionError("ran twice"))
        )
    assert_same_rows(run(), run_sql(awkward_folder, WAREHOUSE_DAILY_RUN))
    assert get_job_statuses(warehouse) == [DONE, DONE, DONE, DONE, DONE, REFUSED, DONE]


def test_session_files_are_staged_in_few_folders_without_sidecar_files(
    spark, warehouse, tmp_path, scratch, monkeypatch
):
    # The session files are synthetic.
    file_rows = [
        (drop_id, name, datetime(2025, 1, 1), f"{drop_id} {name}")
        for drop_id in range(100)
        for name in FILE_NAMES
    ]
    inputs = Inputs(spark, write_inputs(tmp_path, session_files=file_rows * 2))

    def inspect_landing_folder(_warehouse, landing, run_ts):
        folder = local_path(Folder(spark, landing))
        files = [path for path in folder.glob("*/**/*") if path.is_file()]
        return len(list(folder.iterdir())), sorted(
            path.read_bytes().strip() for path in files
        )

    monkeypatch.setattr(daily_run, "import_drops", inspect_landing_folder)
    num_entries, contents = daily_run.Day(warehouse, inputs, RUN_DATE).import_sessions()
    assert num_entries < len(file_rows) / 4
    assert contents == sorted(content.encode() for *_, content in file_rows)
    assert scratch() == []


def test_resuming_earlier_date_skips_completed_jobs(
    spark, warehouse, awkward_folder, monkeypatch
):
    refresh_spy = Mock(wraps=daily_run.refresh_daily_prices)
    monkeypatch.setattr(daily_run, "refresh_daily_prices", refresh_spy)
    for run_date in (RUN_DATE, RUN_DATE + timedelta(days=1), RUN_DATE):
        inputs = Inputs(spark, awkward_folder)
        daily_run.run_daily(
            inputs,
            warehouse.folder.location,
            run_date,
            jobs=["json_series_full_refresh"],
        )
    assert refresh_spy.call_count == 2


def test_job_runs_once_per_date(spark, warehouse, awkward_folder):
    def run_and_list_folders(run_date):
        inputs = Inputs(spark, awkward_folder)
        daily_run.run_daily(
            inputs,
            warehouse.folder.location,
            run_date,
            jobs=["json_series_full_refresh"],
        )
        return warehouse.folders(DAILY_PRICES)

    assert (
        run_and_list_folders(RUN_DATE)
        == run_and_list_folders(RUN_DATE)
        != run_and_list_folders(RUN_DATE + timedelta(1))
    )
    assert get_job_statuses(warehouse) == [DONE] + [None] * 6


def test_daily_run_supports_hadoop_only_file_system(
    spark, awkward_folder, monkeypatch, tmp_path
):
    for name, folder in {"inputs": Path(awkward_folder), "work": tmp_path}.items():
        spark._jsc.hadoopConfiguration().set(
            f"fs.viewfs.mounttable.far.link./{name}", folder.as_uri()
        )
    monkeypatch.setattr(
        "daybook.scratch.shared_folder", lambda spark: "viewfs://far/work/shared"
    )
    counts = daily_run.run_daily(
        Inputs(spark, "viewfs://far/inputs"),
        "viewfs://far/work/w",
        RUN_DATE,
        SUMMARY_CUTOFFS,
    )
    assert_same_rows(counts, run_sql(awkward_folder, WAREHOUSE_DAILY_RUN))


def test_new_feeds_update_partitioned_tables_from_previous_run(
    spark, warehouse, awkward_folder, tmp_path
):
    daily_run.run_daily(
        Inputs(spark, awkward_folder),
        warehouse.folder.location,
        RUN_DATE - timedelta(1),
    )
    folder = write_inputs(tmp_path / "next", **generate_edge_case_datasets(seed=2))
    inputs = Inputs(spark, folder)
    daily_jobs = daily_run.Day(
        daily_run.open_warehouse(inputs, warehouse.folder.location), inputs, RUN_DATE
    )
    for job, table, sql in [
        (daily_jobs.forecast, FINAL_PRICES, FORECAST_DAILY_RUN),
        (daily_jobs.upsert_wide, STOCK_PRICES, WIDE_BARS_UPSERT),
        (daily_jobs.merge_recent, RECENT_PRICES, RECENT_BARS_MERGE),
        (daily_jobs.snapshot_sessions, SESSION_SNAPSHOT, SESSION_MODELS_SNAPSHOT),
    ]:
        # Snapshot the tables before the job runs so the reference SQL starts from the same state.
        for dataset, source_table in daily_run.STARTING_DATA.items():
            pq.write_table(warehouse.read(source_table).toArrow(), inputs.path(dataset))
        job()
        assert_same_rows(warehouse.read(table), run_sql(folder, sql))
