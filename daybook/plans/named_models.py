"""Fit forecast models on any table, save them by name, and reuse them to predict any horizon."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daybook.forecasting import trend
from daybook.forecasting.general import fit_series
from daybook.plans.forecast_run import model_table_name
from daybook.plans.outcome import Outcome, report
from daybook.warehouse import Table, Warehouse


def fit_model(
    warehouse: Warehouse,
    model_name: str,
    df: DataFrame,
    series_col: str,
    time_col: str,
    target_col: str,
) -> Outcome:
    """Fit and save a model, replacing any of the same name. Series with too few points are marked as skipped."""
    models = fit_series(df, series_col, time_col, target_col)
    table = Table.shaped_like(model_table_name(model_name), models)
    with warehouse.change() as change:
        series_count = change.replace(table, models)
    skipped_count = warehouse.read(table).filter(col("status") == trend.SKIPPED).count()
    return report(
        table.name,
        series_fitted=series_count - skipped_count,
        series_skipped=skipped_count,
    )


def predict_from_stored_model(
    warehouse: Warehouse, model_name: str, horizon_days: int = trend.HORIZON_DAYS
) -> DataFrame:
    """Forecast the days after each series' last observation using only the stored model.

    Also works with the daily price model.
    """
    models = warehouse.read(model_table_name(model_name)).withColumnRenamed(
        "symbol", "series"
    )
    return trend.explode_forecast_dates(
        models.filter(col("status") == trend.FITTED), horizon_days
    ).select(
        lit(model_name).alias("model_name"),
        lit(horizon_days).alias("horizon_d"),
        "series",
        "ts",
        *(column for column in ("points", "last_value") if column in models.columns),
        trend.predict_from_model(col("ts")).alias("predicted"),
    )
