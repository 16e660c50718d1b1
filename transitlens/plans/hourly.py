"""Time-of-day reports over accepted hourly passenger counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.numeric import percent_of
from transitlens.operators.ranking import earliest_argmax
from transitlens.operators.sketches import approx_quantiles

DAY = ["year", "month", "travel_mode"]


def hourly_totals(accepted: DataFrame) -> DataFrame:
    """Passengers per year, month, mode and hour over all stations."""
    return accepted.groupBy(*DAY, "hour").agg(F.sum("passenger_count").alias("passengers"))


def hourly_peak_profile(accepted: DataFrame) -> DataFrame:
    """Passengers per hour and each hour's share of its mode's day."""
    totals = hourly_totals(accepted)
    day_total = F.sum("passengers").over(Window.partitionBy(*DAY))
    return totals.select(
        *DAY, "hour", "passengers", percent_of(F.col("passengers"), day_total, 2).alias("share_pct")
    )


def peak_hour_by_mode(accepted: DataFrame) -> DataFrame:
    """The busiest hour (earliest on ties) per year, month and mode."""
    peak = earliest_argmax("passengers", "hour")
    return (
        hourly_totals(accepted)
        .groupBy(*DAY)
        .agg(peak.alias("_peak"), F.sum("passengers").alias("day_passengers"))
        .select(
            *DAY,
            F.col("_peak.position").cast("int").alias("peak_hour"),
            F.col("_peak.value").alias("peak_passengers"),
            "day_passengers",
        )
    )


def approx_hourly_quantiles(accepted: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of per-station hourly counts
    per mode and hour, with the exact row count."""
    return accepted.groupBy("travel_mode", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        approx_quantiles("passenger_count", [0.5, 0.9]).alias("_q"),
    ).select(
        "travel_mode",
        "hour",
        "rows",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
    )


def unpivot_hourly_grid(grid: DataFrame, modes: tuple[str, ...]) -> DataFrame:
    """Long rows (year, month, hour, travel_mode, passenger_count) from an
    hour-by-mode grid with one column per mode; empty cells are skipped."""
    from transitlens.operators.reshape import unpivot_columns

    return unpivot_columns(
        grid, ["year", "month", "hour"], {m: m for m in modes}, "travel_mode", "passenger_count"
    ).select("year", "month", "hour", "travel_mode", F.col("passenger_count").cast("long"))


def station_share_of_mode(accepted: DataFrame) -> DataFrame:
    """Passengers per counting station, year and mode, and the station's
    share of its year and mode's passengers (2 places): shows how much of
    a mode's hourly picture rests on one station."""
    per_station = accepted.groupBy("year", "travel_mode", "station_code").agg(
        F.sum("passenger_count").alias("passengers")
    )
    total = F.sum("passengers").over(Window.partitionBy("year", "travel_mode"))
    return per_station.withColumn("share_pct", percent_of(F.col("passengers"), total, 2))
