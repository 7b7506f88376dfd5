"""Registry of streaming jobs by name, each configured with its source datasets in the input directory."""

from collections.abc import Callable

from daybook.forecasting.trend import get_training_start
from daybook.plans.daily_run import Day
from daybook.streaming import prices, sessions
from daybook.streaming.sink import StreamJob


def _build_session_files_job(day: Day) -> StreamJob:
    if day.landing:
        return sessions.load_landed_files(day.warehouse, day.landing)
    return sessions.load_listed_files(day.warehouse, day.inputs.stream("session_files"))


STREAMS: dict[str, Callable[[Day], StreamJob]] = {
    "bars": lambda day: prices.upsert_bars(
        day.warehouse, day.inputs.stream("symbol_bars")
    ),
    "payloads": lambda day: prices.ingest_payloads(
        day.warehouse, day.inputs.stream("series_payloads")
    ),
    "alerts": lambda day: prices.alert_on_forecast_breaches(
        day.warehouse, day.inputs.stream("symbol_bars")
    ),
    "trends": lambda day: prices.update_trends(
        day.warehouse,
        day.inputs.stream("stock_prices"),
        day.watched(),
        get_training_start(day.run_date),
    ),
    "files": _build_session_files_job,
    "dedup": lambda day: sessions.deduplicate_channels(
        day.warehouse, day.inputs.stream("user_session_channel")
    ),
    "join": lambda day: sessions.join_sessions(
        day.warehouse,
        day.inputs.stream("user_session_channel"),
        day.inputs.stream("session_timestamp"),
    ),
    "hourly": lambda day: sessions.count_hourly_sessions(
        day.warehouse,
        day.inputs.read("user_session_channel"),
        day.inputs.stream("session_timestamp"),
    ),
    "history": lambda day: sessions.update_timestamp_history(
        day.warehouse, day.inputs.stream("session_timestamp")
    ),
}
