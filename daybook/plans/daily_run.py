"""Orchestrate the seven daily jobs from a single resumable entry point."""

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import date, datetime, time

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from daybook import tables
from daybook.operators.columns import union_by_name
from daybook.plans.feed_fetch import LANDED_PAYLOADS
from daybook.plans.forecast_run import ForecastSettings, run_forecast
from daybook.plans.outcome import Outcome, log
from daybook.plans.price_loads import (
    merge_recent_bars,
    refresh_daily_prices,
    upsert_wide_bars,
)
from daybook.plans.session_history import (
    build_validate_and_snapshot,
    read_session_tables,
)
from daybook.plans.session_import import import_drops
from daybook.plans.session_summary import publish_summary
from daybook.scratch import temporary_scratch
from daybook.sources.inputs import Inputs
from daybook.sources.landing import scratch_landing
from daybook.sources.session_files import land_files
from daybook.sources.watchlists import get_watched_symbols
from daybook.warehouse import Table, Warehouse

FAILED = "failed"

# Input datasets that, if present, seed the tables of a new warehouse.
STARTING_DATA = {
    "stock_prices": tables.STOCK_PRICES,
    "recent_prices": tables.RECENT_PRICES,
    "model_forecasts": tables.FORECASTS,
    "session_snapshot": tables.SESSION_SNAPSHOT,
}
# Schema that exposes the input folder's session datasets as read-only tables.
INPUT_SCHEMA = "input"


@dataclass(frozen=True)
class Day:
    """The jobs for one run date, each reading its datasets from the input folder.

    Session files are read from the `landing` folder if it is set. Otherwise they are first written
    out from the input folder's `session_files` dataset.

    The summary is published once per date in `summary_cutoffs`, using the loads up to that date. An
    earlier cutoff publishes the valid part of the history even if later loads fail the key check.
    """

    warehouse: Warehouse
    inputs: Inputs
    run_date: date
    summary_cutoffs: Sequence[date] = (date.max,)
    landing: str | None = None

    @property
    def run_ts(self) -> datetime:
        return datetime.combine(self.run_date, time.min)

    def refresh_series(self) -> Outcome:
        return refresh_daily_prices(
            self.warehouse, series_payloads(self.warehouse, self.inputs)
        )

    def upsert_wide(self) -> Outcome:
        return upsert_wide_bars(self.warehouse, *self.inputs.wide_downloads())

    def merge_recent(self) -> Outcome:
        return merge_recent_bars(self.warehouse, self.inputs.read("symbol_bars"))

    def forecast(self) -> Outcome:
        return run_forecast(
            self.warehouse, self.watched(), ForecastSettings(self.run_ts)
        )

    def import_sessions(self) -> Outcome:
        if self.landing:
            return import_drops(self.warehouse, self.landing, run_ts=self.run_ts)
        with scratch_landing(self.inputs.spark) as landing:
            land_files(self.inputs.read("session_files"), landing)
            return import_drops(self.warehouse, landing, run_ts=self.run_ts)

    def publish_sessions(self) -> Outcome:
        sessions = read_session_tables(self.warehouse, session_schema(self.inputs))
        outcomes = [
            publish_summary(self.warehouse, *sessions, cutoff)
            for cutoff in self.summary_cutoffs
        ]
        return outcomes[-1]

    def snapshot_sessions(self) -> Outcome:
        return build_validate_and_snapshot(
            self.warehouse, self.run_ts, session_schema(self.inputs)
        )

    def watched(self) -> DataFrame:
        return get_watched_symbols(self.inputs.read("watchlists"))


@dataclass(frozen=True)
class Job:
    name: str
    run: Callable[[Day], Outcome]
    targets: tuple[Table, ...]
    after: str | None = None


JOBS = (
    Job("json_series_full_refresh", Day.refresh_series, (tables.DAILY_PRICES,)),
    Job("wide_bars_upsert", Day.upsert_wide, (tables.STOCK_PRICES,)),
    Job("recent_bars_merge", Day.merge_recent, (tables.RECENT_PRICES,)),
    Job(
        "forecast_daily_run",
        Day.forecast,
        (tables.FORECASTS, tables.FINAL_PRICES),
        after="wide_bars_upsert",
    ),
    Job(
        "session_csv_import",
        Day.import_sessions,
        (tables.SESSION_CHANNELS, tables.SESSION_TIMESTAMPS),
    ),
    Job(
        "session_summary_publish",
        Day.publish_sessions,
        (tables.SESSION_SUMMARY,),
        after="session_csv_import",
    ),
    Job(
        "session_models_snapshot",
        Day.snapshot_sessions,
        (tables.SESSION_SNAPSHOT,),
        after="session_csv_import",
    ),
)
JOB_NAMES = tuple(job.name for job in JOBS)


def series_payloads(warehouse: Warehouse, inputs: Inputs | None) -> DataFrame:
    """Read the JSON responses from the input folder, falling back to those stored by `fetch_series`."""
    name = LANDED_PAYLOADS.short_name
    return (
        inputs.read(name)
        if inputs and inputs.has(name)
        else warehouse.read(LANDED_PAYLOADS)
    )


def session_schema(inputs: Inputs | None) -> str:
    """Return the source schema for summaries and snapshots: `input` if the inputs have session data, else `raw`."""
    return (
        INPUT_SCHEMA
        if inputs and inputs.has(tables.SESSION_CHANNELS.short_name)
        else "raw"
    )


def open_warehouse(inputs: Inputs, location: str) -> Warehouse:
    """Open the warehouse at `location`, creating any missing core tables."""
    warehouse = Warehouse(inputs.spark, location)
    with warehouse.change() as change:
        for dataset, table in STARTING_DATA.items():
            if inputs.has(dataset):
                change.create(table, start_from=inputs.path(dataset))
        for job in JOBS:
            for table in job.targets:
                change.create(table)
        if session_schema(inputs) == INPUT_SCHEMA:
            for table in (tables.SESSION_CHANNELS, tables.SESSION_TIMESTAMPS):
                change.reset(
                    table.in_schema(INPUT_SCHEMA),
                    start_from=inputs.path(table.short_name),
                )
    return warehouse


def run_daily(
    inputs: Inputs,
    location: str,
    run_date: date,
    summary_cutoffs: Sequence[date] = (date.max,),
    jobs: Collection[str] = JOB_NAMES,
    landing: str | None = None,
) -> DataFrame:
    """Run the `jobs` still pending for `run_date` and return the row count of every target table.

    Independent jobs run concurrently. A job that is skipped or rejects its input counts as finished.
    A job that raises blocks only its downstream jobs; the error is re-raised once the other jobs
    complete, and the next call retries it.
    """
    if unknown := set(jobs) - set(JOB_NAMES):
        raise ValueError(f"unknown jobs: {sorted(unknown)}")
    day = Day(
        open_warehouse(inputs, location), inputs, run_date, summary_cutoffs, landing
    )

    def run_job(job: Job, upstream: Future | None) -> None:
        if upstream:
            upstream.result()
        _run_job_if_pending(day, job)

    def get_upstream(job: Job) -> Future | None:
        reads_inputs_directly = (
            job.after == "session_csv_import" and session_schema(inputs) == INPUT_SCHEMA
        )
        return None if reads_inputs_directly else futures.get(job.after)

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(JOBS)) as pool:
        for job in JOBS:
            if job.name in jobs:
                futures[job.name] = pool.submit(
                    inheritable_thread_target(inputs.spark)(run_job),
                    job,
                    get_upstream(job),
                )
    for future in futures.values():
        future.result()
    return target_counts(day.warehouse)


def last_outcome(warehouse: Warehouse, job_name: str) -> dict | None:
    """Return the `run_date`, `status`, counts and findings recorded by the job's latest run."""
    return warehouse.mark(f"daily/{job_name}")


def target_counts(warehouse: Warehouse) -> DataFrame:
    def count_rows(job: Job, table: Table) -> DataFrame:
        labels = lit(job.name).alias("job"), lit(table.short_name).alias("target")
        return warehouse.read(table).select(*labels, count("*").alias("row_count"))

    return union_by_name(
        *(count_rows(job, table) for job in JOBS for table in job.targets)
    )


def _run_job_if_pending(day: Day, job: Job) -> None:
    if day.run_date.isoformat() in day.warehouse.mark(f"daily/{job.name}/finished", []):
        log.info("%s has already run for %s", job.name, day.run_date)
        return
    try:
        with temporary_scratch():
            outcome = asdict(job.run(day))
    except Exception as error:
        _record_outcome(day, job, {"status": FAILED, "findings": [repr(error)]})
        raise
    # A crash just before this line causes a rerun, which is safe because every job is idempotent.
    _record_outcome(day, job, outcome)


def _record_outcome(day: Day, job: Job, outcome: dict) -> None:
    run_date = day.run_date.isoformat()
    finished_key = f"daily/{job.name}/finished"
    with day.warehouse.change() as change:
        change.mark(f"daily/{job.name}", {"run_date": run_date, **outcome})
        if outcome["status"] != FAILED:
            change.mark(finished_key, [*day.warehouse.mark(finished_key, []), run_date])
