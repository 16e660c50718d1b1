"""Ridership reports over the typed ridership table.

All functions take the table produced by
:func:`transitlens.sources.typed.trip_counts` (canonical labels, each record
once) and return an un-executed DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import bands
from transitlens.functions.labels import SERVICE_MODES
from transitlens.functions.numeric import millions, safe_ratio
from transitlens.operators import periods, shares
from transitlens.operators.sketches import approx_distinct
from transitlens.sources.typed import service_modes_only


def annual_ridership(
    trips: DataFrame, modes: tuple[str, ...] = tuple(SERVICE_MODES), eras=bands.ERAS
) -> DataFrame:
    """Trips in millions per year and service mode, with the pandemic era."""
    return (
        service_modes_only(trips, modes=modes)
        .groupBy("year", "travel_mode")
        .agg(F.sum("trips").alias("total"))
        .select(
            "year",
            "travel_mode",
            millions(F.col("total"), 1).alias("trips_millions"),
            bands.era("year", eras).alias("era"),
        )
        .orderBy("year", "trips_millions")
    )


def mode_share(trips: DataFrame, year: int = 2023, within_year: bool = False) -> DataFrame:
    """Trips per mode in ``year`` and each mode's share.  By default the
    denominator is every trip in the table, all years; ``within_year``
    divides by the year's own total instead, and reads that year only."""
    if within_year:
        trips = trips.where(F.col("year") == year)
    return (
        shares.share_of_kept(
            trips, ["travel_mode"], "trips", F.col("year") == year, places=2, whole_table=not within_year
        )
        .select(
            "travel_mode",
            millions(F.col("total"), 2).alias("trips_millions"),
            "share_pct",
        )
        .orderBy(F.col("share_pct").desc())
    )


def monthly_ridership(
    trips: DataFrame, first: int = 2019, last: int = 2023, modes: tuple[str, ...] = tuple(SERVICE_MODES)
) -> DataFrame:
    """Total trips per year and month for the service modes over a range."""
    return (
        service_modes_only(trips, modes=modes)
        .where(F.col("year").between(first, last))
        .groupBy("year", "month")
        .agg(F.sum("trips").alias("monthly_trips"))
    )


def monthly_seasonality(
    trips: DataFrame,
    first: int = 2019,
    last: int = 2023,
    modes: tuple[str, ...] = tuple(SERVICE_MODES),
    seasons=bands.SEASONS,
) -> DataFrame:
    """Per month across years: mean (millions), highest and lowest monthly
    total, and the school-term season."""
    scoped = service_modes_only(trips, modes=modes).where(F.col("year").between(first, last))
    return (
        periods.seasonal_profile(scoped, ["year"], ["month"], "trips")
        .select(
            "month",
            F.round(F.col("avg_total") / F.lit(1_000_000), 2).alias("avg_trips_millions"),
            F.col("max_total").alias("max_trips"),
            F.col("min_total").alias("min_trips"),
            bands.season("month", seasons).alias("season"),
        )
        .orderBy(F.col("avg_trips_millions").desc())
    )


def monthly_seasonality_by_mode(trips: DataFrame, first: int = 2019, last: int = 2023) -> DataFrame:
    """Per service mode and month: mean, highest and lowest yearly total of
    the month, and the number of years present."""
    scoped = service_modes_only(trips).where(F.col("year").between(first, last))
    return periods.seasonal_profile(scoped, ["year"], ["travel_mode", "month"], "trips").select(
        "travel_mode",
        "month",
        F.round(F.col("avg_total") / F.lit(1_000_000), 2).alias("avg_trips_millions"),
        F.col("max_total").alias("max_trips"),
        F.col("min_total").alias("min_trips"),
        F.col("cycles").alias("years"),
    )


def ridership_recovery(
    trips: DataFrame, base: int = 2019, first: int = 2019, last: int = 2025, key: str = "travel_mode"
) -> DataFrame:
    """Each year's trips per ``key`` against the base year's, with the gap
    and a recovery label.  Keys absent from the base year drop out."""
    lo, hi = min(first, base), max(last, base)
    totals = periods.period_totals(
        trips.where(F.col("year").between(lo, hi) & F.col(key).isNotNull()),
        ["year", key],
        "trips",
        "annual_trips",
    )
    return (
        periods.baseline_gap(
            totals, [key], "year", "annual_trips", base, base_name="base_trips", gap_name="recovery_gap"
        )
        .where(F.col("year").between(first, last))
        .select(
            "year",
            key,
            "annual_trips",
            "base_trips",
            "recovery_gap",
            bands.recovery("recovery_gap").alias("recovery"),
        )
        .orderBy("year", key)
    )


def card_type_recovery(trips: DataFrame, base: int = 2019, first: int = 2019, last: int = 2025) -> DataFrame:
    """As :func:`ridership_recovery`, per card type, service modes only."""
    return ridership_recovery(service_modes_only(trips), base, first, last, key="card_type")


def ridership_year_over_year(trips: DataFrame) -> DataFrame:
    """Per service mode and year: trips, the previous calendar year's trips
    and the relative change (4 places)."""
    totals = periods.period_totals(
        service_modes_only(trips).where(F.col("year").isNotNull()),
        ["travel_mode", "year"],
        "trips",
        "trips",
    )
    return periods.previous_period(totals, ["travel_mode"], "year", "trips", "prev_trips").select(
        "travel_mode",
        "year",
        "trips",
        "prev_trips",
        F.round(
            safe_ratio(
                F.col("trips").cast("decimal(20,0)") - F.col("prev_trips").cast("decimal(20,0)"),
                F.col("prev_trips").cast("decimal(20,0)"),
            ),
            4,
        )
        .cast("double")
        .alias("change_ratio"),
    )


def ridership_by_era(
    trips: DataFrame, modes: tuple[str, ...] = tuple(SERVICE_MODES), eras=bands.ERAS
) -> DataFrame:
    """Trips per pandemic era and service mode, with months observed."""
    return (
        service_modes_only(trips, modes=modes)
        .withColumn("era", bands.era("year", eras))
        .groupBy("era", "travel_mode")
        .agg(
            F.sum("trips").alias("total"),
            F.count_distinct(F.struct("year", "month")).alias("months"),
        )
        .select("era", "travel_mode", millions(F.col("total"), 1).alias("trips_millions"), "months")
    )


def reporting_unit_annual_trips(trips: DataFrame) -> DataFrame:
    """Trips per reporting unit, year and mode.  Each record is one row of
    the typed table, so records is a plain count.  Partial aggregation
    absorbs the unit that sends a large share of all rows."""
    return trips.groupBy("reporting_unit", "year", "travel_mode").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("trips").alias("trips"),
    )


def approx_units_per_mode(labelled: DataFrame) -> DataFrame:
    """Approximate distinct reporting units and exact row count per year and
    mode, over every delivered row (repeats included)."""
    return labelled.groupBy("year", "travel_mode").agg(
        approx_distinct("reporting_unit").alias("units"),
        F.count(F.lit(1)).alias("records"),
    )



def seasonally_adjusted_ridership(trips: DataFrame) -> DataFrame:
    """Monthly trips per mode without the usual seasonal swing.

    The trend is a centred mean over a year, with half of the months at either
    end; a calendar month's factor is its mean ratio to the trend, scaled so
    that a mode's twelve factors average 1."""
    month = F.col("year") * 12 + F.col("month_num")
    monthly = service_modes_only(trips).where(month.isNotNull()).groupBy("travel_mode", "year", "month_num")
    monthly = monthly.agg(F.sum(F.coalesce("trips", F.lit(0.0))).alias("trips"))
    in_order = Window.partitionBy("travel_mode").orderBy(month)
    near, wide = in_order.rangeBetween(-5, 5), in_order.rangeBetween(-6, 6)
    # Each month inside is in both sums, those at the ends in one.
    trend = F.when(F.count("*").over(wide) == 13, (F.sum("trips").over(near) + F.sum("trips").over(wide)) / 24)
    ratio = F.when(F.col("trend") > 0, F.col("trips") / F.col("trend"))
    trended = monthly.withColumn("trend", trend)
    swings = trended.groupBy("travel_mode", "month_num").agg(F.avg(ratio).alias("swing"))
    of_mode = Window.partitionBy("travel_mode")
    whole_year = F.when(F.count("swing").over(of_mode) == 12, F.avg("swing").over(of_mode))
    factors = swings.select("travel_mode", "month_num", safe_ratio(F.col("swing"), whole_year).alias("seasonal_factor"))
    return trended.join(factors, ["travel_mode", "month_num"]).select(
        "travel_mode",
        "year",
        "month_num",
        "trips",
        "trend",
        "seasonal_factor",
        safe_ratio(F.col("trips"), F.col("seasonal_factor")).alias("adjusted_trips"),
    )
