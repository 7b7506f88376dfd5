import json
from datetime import datetime

from daybook.cli import main
from daybook.streaming.prices import LIVE_BARS
from daybook.tables import FORECASTS, SESSION_SNAPSHOT, SESSION_SUMMARY
from tests.support import collect_sorted_rows


def test_builds_summary_and_history_from_landing_files(warehouse, run, tmp_path):
    drop_dir = tmp_path / "landing" / "drop_id=1"
    drop_dir.mkdir(parents=True)
    (drop_dir / "user_session_channel.csv").write_text(
        "userId,sessionId,channel\n1,a,web\n2,a,ads\n"
    )
    (drop_dir / "session_timestamp.csv").write_text("sessionId,ts\na,2025-01-01\n")
    run("import-sessions", "--landing", drop_dir.parent)

    exit_code, output = run("publish-summary")
    assert (exit_code, json.loads(output)["findings"][0]) == (
        1,
        "sessionid='a' occurs 2 times",
    )
    assert warehouse.read(SESSION_SUMMARY).isEmpty()
    assert run("publish-summary", "--latest-wins")[0] == 0
    join_sql = "SELECT u.*, s.ts FROM raw.user_session_channel u JOIN RAW.SESSION_TIMESTAMP s ON u.sessionId = s.sessionId"
    assert json.loads(
        run("publish", "--table", "analytics.pairs", "--sql", join_sql)[1]
    )["counts"] == {"rows_built": 2}

    for command in ("extend-summary", "backfill-history"):
        assert not warehouse.read(json.loads(run(command)[1])["target"]).isEmpty()
    assert (
        json.loads(run("summarize-files", "--landing", drop_dir.parent)[1])["counts"][
            "sessions_held_back"
        ]
        == 1
    )

    assert [run(step)[0] for step in ("build-models", "check-models", "snapshot")] == [
        0,
        0,
        0,
    ]
    assert collect_sorted_rows(warehouse.read(SESSION_SNAPSHOT)) == [
        (2, "a", "ads", *[datetime(2025, 1, 1)] * 2, None)
    ]


def test_price_jobs_apply_cli_options(warehouse, run, awkward_folder, tmp_path):
    input_args = ("--inputs", awkward_folder)
    run("daily", *input_args, "--run-date", "2025-10-01", "--jobs", "wide_bars_upsert")
    run("refresh-series", *input_args, "--table", "other.series")
    run("load-wide", *input_args, "--schema", "other", "--lookback-days", 2, "--reset")
    run("merge-recent", *input_args, "--table", "other.recent", "--bars", 1)
    run(
        "forecast",
        "--symbols",
        "line",
        "--horizon-days",
        3,
        "--method",
        "linear",
        "--run-ts",
        "2025-10-01",
    )
    run("follow", *input_args, "--streams", "bars", "payloads")
    assert set(json.loads(run("compact")[1]).values()) == {0}
    assert warehouse.read(FORECASTS).filter("symbol = 'LINE'").count() == 3
    for table in ("other.series", "other.stock_prices", "other.recent", LIVE_BARS):
        assert not warehouse.read(table).isEmpty()
    assert run("export", "--path", tmp_path / "export")[0] == 0 and list(
        tmp_path.glob("export/folder=*/*.csv")
    )
    assert (
        json.loads(run("status")[1])["jobs"]["wide_bars_upsert"]["run_date"]
        == "2025-10-01"
    )


def test_sql_table_can_be_published_restored_and_queried(run):
    for value in (41, 42):
        run(
            "publish",
            "--table",
            "analytics.answer",
            "--sql",
            f"SELECT {value} AS n",
            "--primary-key",
            "n",
        )
    run("restore", "--table", "analytics.answer")
    assert "41" in run("select", "--sql", "SELECT n FROM analytics.answer")[1]


def test_named_queries_can_be_listed_and_exported(
    spark, awkward_folder, tmp_path, capsys
):
    main(["queries"])
    assert "price_rsi" in json.loads(capsys.readouterr().out)
    main(
        [
            "report",
            "--inputs",
            awkward_folder,
            "--query",
            "price_max_drawdown",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "recovery_date" in spark.read.parquet(str(tmp_path / "out")).columns


def test_daily_run_continues_after_validation_failure_and_exits_nonzero(
    run, awkward_folder
):
    jobs = ("session_summary_publish", "json_series_full_refresh")
    exit_code, output = run("daily", "--inputs", awkward_folder, "--jobs", *jobs)
    outcome = json.loads(output)
    assert (exit_code, outcome["counts"]["session_summary"]) == (1, 0)
    assert outcome["counts"]["daily_prices"] > 0
    assert outcome["findings"][0].startswith(
        "session_summary_publish: sessionid='undefined' occurs"
    )
