"""Public-holiday counts, alone and beside monthly ridership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions import bands
from transitlens.functions.labels import MONTH_NAMES, month_number
from transitlens.plans.ridership import monthly_seasonality


def holidays_per_month(holidays: DataFrame) -> DataFrame:
    """Named holidays per calendar month number across all years; a NULL
    month collects rows whose date does not parse."""
    return holidays.groupBy(F.month("holiday_date").alias("month")).agg(
        F.count("holiday_name").alias("holidays")
    )


def holidays_per_year(holidays: DataFrame) -> DataFrame:
    """Rows, named holidays and distinct dates per calendar year."""
    return holidays.groupBy(F.year("holiday_date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("holiday_name").alias("holidays"),
        F.count_distinct("holiday_date").alias("distinct_dates"),
    )


def holiday_adjusted_seasonality(
    trips: DataFrame, holidays: DataFrame, first: int = 2019, last: int = 2023
) -> DataFrame:
    """Monthly seasonality beside the named holidays of each month within
    the same years.  Both sides have at most one row per month, so the
    holiday side is broadcast."""
    season = monthly_seasonality(trips, first, last).where(F.col("month").isin(list(MONTH_NAMES)))
    per_month = (
        holidays.where(F.year("holiday_date").between(first, last) & F.col("holiday_name").isNotNull())
        .groupBy(F.month("holiday_date").alias("month_num"))
        .agg(F.count(F.lit(1)).alias("holidays"))
    )
    return (
        season.withColumn("month_num", month_number("month"))
        .join(F.broadcast(per_month), on="month_num", how="left")
        .select(
            "month",
            "month_num",
            "avg_trips_millions",
            bands.season("month").alias("season"),
            F.coalesce(F.col("holidays"), F.lit(0).cast("long")).alias("holidays"),
        )
    )
