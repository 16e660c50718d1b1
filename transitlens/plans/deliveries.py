"""What reporting units delivered late, left out or got wrong.

All functions take the typed ridership table (canonical labels, each record
once).  A unit's month of one mode is a cell: records are summed to cells
first, so a unit that sends a tenth of all records weighs no more than any
other in what follows.  Months are counted from year 0, which makes
neighbouring months differ by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import labels as L
from transitlens.functions.numeric import safe_ratio
from transitlens.sources.typed import service_modes_only

UNIT_AND_MODE = ("reporting_unit", "travel_mode")


def month_index() -> Column:
    """Months since year 0; NULL without a year or a known month."""
    return F.col("year") * 12 + F.col("month_num") - 1


def _year(index: Column) -> Column:
    return F.floor(index / 12).cast("int")


def _month(index: Column) -> Column:
    return (F.pmod(index, F.lit(12)) + 1).cast("int")


def _first_day(index: Column) -> Column:
    return F.make_date(_year(index), _month(index), F.lit(1))


def dated_service_trips(trips: DataFrame) -> DataFrame:
    """Records of the service modes with a year and a known month, with their ``month_index``."""
    return service_modes_only(trips).withColumn("month_index", month_index()).where("month_index is not null")


def reporting_gaps(trips: DataFrame) -> DataFrame:
    """Runs of months in which a unit sent nothing for a mode it serves.

    A unit is expected to report a mode from its first month with a record to
    the latest month that any unit reported.  Only the months that were
    reported are looked at, each beside the next one, so no list of expected
    months is made."""
    reported = dated_service_trips(trips).select(*UNIT_AND_MODE, "month_index").distinct()
    following = F.lead("month_index").over(Window.partitionBy(*UNIT_AND_MODE).orderBy("month_index"))
    spans = reported.withColumn("_next", following).withColumn(
        "_end", F.coalesce("_next", reported.agg(F.max("month_index") + 1).scalar())
    )
    missing = F.col("_end") - F.col("month_index") - 1
    return spans.where(missing > 0).select(
        *UNIT_AND_MODE,
        _first_day(F.col("month_index") + 1).alias("gap_from"),
        _first_day(F.col("_end") - 1).alias("gap_to"),
        missing.cast("int").alias("months_missing"),
        F.col("_next").isNull().alias("still_silent"),
    )


#: Days after its end on which a month is first published.
PUBLICATION_DELAY = 45


def ridership_revisions(trips: DataFrame, delay: int = PUBLICATION_DELAY) -> DataFrame:
    """Each month's trips at its first publication beside its trips today.

    A month is published ``delay`` days after the first day of the next month,
    at midnight UTC whatever the session's time zone, from the records loaded
    before that moment.  Both totals come from one pass."""
    next_month = F.unix_date(_first_day(F.col("month_index") + 1))
    published = (next_month + delay).cast("long") * 86_400_000_000
    late = F.unix_micros("loaded_at") >= published
    counted = F.coalesce("trips", F.lit(0.0))
    totals = (
        dated_service_trips(trips)
        .groupBy("year", "month_num", "travel_mode")
        .agg(
            F.sum(F.when(late, 0.0).otherwise(counted)).alias("first_trips"),
            F.sum(counted).alias("final_trips"),
            F.count_if(late).alias("late_records"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    revision = F.col("final_trips") - F.col("first_trips")
    return totals.select(
        "year",
        "month_num",
        "travel_mode",
        "first_trips",
        "final_trips",
        "late_records",
        revision.alias("revision"),
        safe_ratio(revision, F.col("first_trips")).alias("revision_ratio"),
        "last_loaded_at",
    )


def expected_cells(trips: DataFrame) -> DataFrame:
    """Trips per unit, mode and expected month, reported or estimated.

    A missing month is estimated as the mode's mean trips per reporting unit in
    that month, times the unit's usual size relative to that mean.  It stays
    NULL where no unit reported the mode.  A unit's months are held as one map,
    whose size is bounded by the calendar."""
    cells = (
        dated_service_trips(trips)
        .groupBy(*UNIT_AND_MODE, "month_index")
        .agg(F.sum(F.coalesce("trips", F.lit(0.0))).alias("trips"))
    )
    levels = F.broadcast(cells.groupBy("travel_mode", "month_index").agg(F.avg("trips").alias("level")))
    months = F.collect_list(F.struct("month_index", "trips"))
    history = (
        cells.join(levels, ["travel_mode", "month_index"])
        .groupBy(*UNIT_AND_MODE)
        .agg(
            F.coalesce(safe_ratio(F.sum("trips"), F.sum("level")), F.lit(0.0)).alias("size"),
            F.min("month_index").alias("first_month"),
            F.map_from_entries(months).alias("reported"),
        )
    )
    latest = cells.agg(F.max("month_index")).scalar()
    expected = history.select(
        *UNIT_AND_MODE, "size", "reported", F.explode(F.sequence("first_month", latest)).alias("month_index")
    ).withColumn("sent", F.try_element_at("reported", F.col("month_index")))
    return expected.join(levels, ["travel_mode", "month_index"], "left").select(
        "reporting_unit",
        "travel_mode",
        _year(F.col("month_index")).alias("year"),
        _month(F.col("month_index")).alias("month_num"),
        F.coalesce("sent", F.col("level") * F.col("size")).alias("trips"),
        F.col("sent").isNull().alias("estimated"),
    )


def completed_ridership(cells: DataFrame) -> DataFrame:
    """Monthly totals per mode with the estimates of :func:`expected_cells` kept apart."""
    missing = F.count_if("estimated")
    reporting = F.count_if(~F.col("estimated"))
    estimates = F.coalesce(F.sum(F.when(F.col("estimated"), F.col("trips"))), F.lit(0.0))
    totals = cells.groupBy("year", "month_num", "travel_mode").agg(
        reporting.alias("reporting_units"),
        missing.alias("missing_units"),
        F.coalesce(F.sum(F.when(~F.col("estimated"), F.col("trips"))), F.lit(0.0)).alias("reported_trips"),
        F.when(reporting > 0, estimates).alias("estimated_trips"),
    )
    return totals.withColumn("completed_trips", F.col("reported_trips") + F.col("estimated_trips"))


#: Robust standard deviations beyond which a month is out of line.
MOST_DEVIATIONS = 3.5
#: Fewest months of a unit and mode that make a history.
LEAST_HISTORY = 12
#: The median absolute deviation of a normal distribution, in standard deviations.
NORMAL_DEVIATION = 0.6745


def ridership_anomalies(trips: DataFrame, most: float = MOST_DEVIATIONS, history: int = LEAST_HISTORY) -> DataFrame:
    """Months in which a unit's trips are far out of line with its own history.

    Trips are set against the mode's median unit in the same month, so seasons
    and lockdowns, which hit all units alike, don't count as anomalies.  The
    medians are exact.  One of them is held for each mode and month, over one
    number per reporting unit; the others run over a unit's own months."""
    cells = (
        dated_service_trips(trips)
        .groupBy(*UNIT_AND_MODE, "year", "month_num")
        .agg(F.sum("trips").alias("trips"))
        .where("trips > 0")
    )
    typical = F.broadcast(cells.groupBy("travel_mode", "year", "month_num").agg(F.median("trips").alias("typical")))
    own = Window.partitionBy(*UNIT_AND_MODE)
    scored = (
        cells.join(typical, ["travel_mode", "year", "month_num"])
        .withColumn("x", F.log(F.col("trips") / F.col("typical")))
        .withColumns({"centre": F.median("x").over(own), "months": F.count("x").over(own)})
        .withColumn("off", F.col("x") - F.col("centre"))
        .withColumn("spread", F.median(F.abs("off")).over(own))
        .where((F.col("months") >= history) & (F.col("spread") > 0))
        .withColumn("score", NORMAL_DEVIATION * F.col("off") / F.col("spread"))
    )
    return scored.where(F.abs("score") > most).select(
        *UNIT_AND_MODE,
        "year",
        "month_num",
        "trips",
        (F.col("typical") * F.exp("centre")).alias("expected_trips"),
        "score",
    )


def reconcile_ridership_sources(trips: DataFrame, hourly: DataFrame) -> DataFrame:
    """Monthly ridership beside the hourly station counts of the same month and mode.

    Both sources are summed, stacked and summed again, so a month that only one
    of them has stays, and each column adds up to its source's own total."""
    key = ["year", "month_num", "travel_mode"]
    from_trips = dated_service_trips(trips).groupBy(*key).agg(F.sum("trips").alias("trips"))
    dated = service_modes_only(hourly.withColumn("month_num", L.month_number("month"))).dropna(subset=key)
    from_hours = dated.groupBy(*key).agg(F.sum("passenger_count").alias("passengers"))
    stacked = from_trips.withColumn("source", F.lit("ridership only")).unionByName(
        from_hours.withColumn("source", F.lit("hourly only")), allowMissingColumns=True
    )
    both = F.when(F.min("source") != F.max("source"), "both").otherwise(F.min("source"))
    merged = stacked.groupBy(*key).agg(
        F.max("trips").alias("trips"), F.max("passengers").alias("passengers"), both.alias("found_in")
    )
    return merged.select(
        *key,
        "trips",
        "passengers",
        safe_ratio(F.col("passengers").cast("double"), F.col("trips")).alias("ratio"),
        "found_in",
    )
