"""Next year's monthly trips per mode from the ridership history.

Model: a damped linear trend on each mode's annual totals over its most
recent complete years (all twelve months reported) - the last complete
year's total moved ``damping`` of the way along the fitted slope - times a
seasonal index (each month's average share of its year over recent
complete years).  Held-out years chose the defaults: a two-year trend
halved beats both the flat last year and the full linear trend around the
pandemic years.  Everything is built from aggregates, so the fit is as
distributed as the totals it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.labels import MONTH_NAMES
from transitlens.sources.typed import service_modes_only


def monthly_history(trips: DataFrame) -> DataFrame:
    """Trips per service mode, year and month number (1-12)."""
    return (
        service_modes_only(trips)
        .where(F.col("year").isNotNull() & F.col("month_num").isNotNull())
        .groupBy("travel_mode", "year", "month_num")
        .agg(F.sum("trips").alias("trips"))
    )


def ridership_forecast(
    trips: DataFrame,
    trend_years: int = 2,
    target_year: int | None = None,
    damping: float = 0.5,
    season_years: int = 3,
) -> DataFrame:
    """Forecast of each month's trips per service mode for the year after
    the last year of the history (or ``target_year``).

    Columns: travel_mode, year, month, month_num, forecast_trips,
    annual_forecast, seasonal_index, history_years (complete years in the
    trend fit)."""
    history = monthly_history(trips)
    annual = history.groupBy("travel_mode", "year").agg(
        F.sum("trips").alias("annual"), F.count(F.lit(1)).alias("months")
    )
    recent = Window.partitionBy("travel_mode").orderBy(F.col("year").desc())
    ranked = (
        annual.where((F.col("months") == 12) & (F.col("annual") > 0))
        .withColumn("_rank", F.row_number().over(recent))
        .drop("months")
    )
    trend = (
        ranked.where(F.col("_rank") <= trend_years)
        .groupBy("travel_mode")
        .agg(
            F.regr_slope("annual", "year").alias("_slope"),
            F.max("year").alias("_last_year"),
            F.max_by("annual", "year").alias("_last_annual"),
            F.count(F.lit(1)).alias("history_years"),
        )
    )
    season_rows = ranked.where(F.col("_rank") <= season_years).drop("_rank")
    seasonal = (
        history.join(season_rows, on=["travel_mode", "year"], how="inner")
        .groupBy("travel_mode", "month_num")
        .agg(F.avg(F.col("trips") / F.col("annual")).alias("seasonal_index"))
    )
    if target_year is None:
        target = history.agg(F.max("year") + 1).scalar()
    else:
        target = F.lit(target_year)
    # A single complete year has no slope: the forecast stays at its level.
    level = F.col("_last_annual") + F.lit(damping) * F.coalesce(F.col("_slope"), F.lit(0.0)) * (
        F.col("year") - F.col("_last_year")
    )
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return (
        seasonal.join(trend, on="travel_mode", how="inner")
        .withColumn("year", target)
        .withColumn("annual_forecast", F.greatest(level, F.lit(0.0)))
        .select(
            "travel_mode",
            F.col("year").cast("int").alias("year"),
            F.element_at(names, F.col("month_num")).alias("month"),
            "month_num",
            (F.col("annual_forecast") * F.col("seasonal_index")).alias("forecast_trips"),
            "annual_forecast",
            "seasonal_index",
            "history_years",
        )
    )


def forecast_backtest(trips: DataFrame, holdout_year: int, **model) -> DataFrame:
    """Held-out accuracy: forecast ``holdout_year`` from the years before
    it and set the forecast beside the months actually recorded.

    Columns: travel_mode, month_num, forecast_trips, actual_trips,
    abs_pct_error (100 × |forecast − actual| / actual, NULL for an actual
    of 0)."""
    before = trips.where(F.col("year") < holdout_year)
    predicted = ridership_forecast(before, target_year=holdout_year, **model)
    actual = (
        monthly_history(trips)
        .where(F.col("year") == holdout_year)
        .select("travel_mode", "month_num", F.col("trips").alias("actual_trips"))
    )
    return predicted.join(actual, on=["travel_mode", "month_num"], how="inner").select(
        "travel_mode",
        "month_num",
        "forecast_trips",
        "actual_trips",
        (F.abs(F.col("forecast_trips") - F.col("actual_trips")) * 100
         / F.when(F.col("actual_trips") != 0, F.col("actual_trips"))).alias("abs_pct_error"),
    )
