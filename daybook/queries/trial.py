"""Shared query setup: a fixed run date and a temporary warehouse."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from daybook.forecasting.trend import training_rows, get_training_start
from daybook.plans.daily_run import Day, open_warehouse
from daybook.scratch import create_scratch_folder
from daybook.sources.inputs import Inputs
from daybook.sources.watchlists import get_watched_symbols

RUN_DATE = date(2025, 10, 1)
RUN_TS = datetime.combine(RUN_DATE, time.min)
TRAINING_START = get_training_start(RUN_DATE)

# The summary is published twice: through the first half of the year, then for all dates.
HALF_YEAR_END = date(2025, 6, 30)
SUMMARY_CUTOFFS = (HALF_YEAR_END, date.max)


def create_trial_day(spark: SparkSession, folder: str) -> Day:
    """Set up the jobs for `RUN_DATE` on a new warehouse seeded with the stored tables in `folder`."""
    inputs = Inputs(spark, folder)
    return Day(
        open_warehouse(inputs, create_scratch_folder(spark).location),
        inputs,
        RUN_DATE,
        SUMMARY_CUTOFFS,
    )


def watched(inputs: Inputs) -> DataFrame:
    return get_watched_symbols(inputs.read("watchlists"))


def get_training_closes(inputs: Inputs) -> DataFrame:
    """Return the closing prices used to train the forecast models."""
    return training_rows(inputs.read("stock_prices"), watched(inputs), TRAINING_START)
