"""Reports that place reporting units and counting stations in their areas.

The site register says in which local area a site lies.  A site that moved has
several entries, of which the newest counts; network-wide sites have no area
and form a group of their own, with sites that aren't registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.labels import SURVEY_TRANSIT, strip
from transitlens.functions.numeric import safe_ratio
from transitlens.sources.typed import service_modes_only

DAY_HOURS = 24


def current_areas(register: DataFrame) -> DataFrame:
    """``site_code`` and the ``lga_id`` of its newest entry, NULL if that entry has none."""
    newest = F.max(F.struct("entry_id", "lga_id"))
    return register.groupBy("site_code").agg(newest["lga_id"].alias("lga_id"))


def area_names(survey: DataFrame) -> DataFrame:
    """One of the survey's names for each area."""
    return survey.groupBy("lga_id").agg(F.min("lga_name").alias("lga_name"))


def ridership_by_area(trips: DataFrame, register: DataFrame, survey: DataFrame) -> DataFrame:
    """Recorded trips per area and year beside those of the household survey.

    Trips are summed by unit before units are placed, so the network-wide unit
    with a tenth of all records is a few rows when it meets the register."""
    by_unit = service_modes_only(trips).where("year is not null").groupBy("reporting_unit", "year").agg(F.sum("trips").alias("trips"))
    placed = by_unit.join(current_areas(register), F.col("reporting_unit") == F.col("site_code"), "left")
    recorded = placed.groupBy("lga_id", "year").agg(F.sum("trips").alias("recorded_trips"))
    surveyed = survey.where(F.col("travel_mode") == SURVEY_TRANSIT).groupBy("lga_id", "year")
    surveyed = surveyed.agg(F.avg("trips_by_mode").alias("surveyed_trips"))
    # Stacked and grouped rather than joined: areas without an id stay together.
    both = recorded.unionByName(surveyed, allowMissingColumns=True).groupBy("lga_id", "year")
    both = both.agg(F.max("recorded_trips").alias("recorded_trips"), F.max("surveyed_trips").alias("surveyed_trips"))
    return both.join(area_names(survey), "lga_id", "left").select(
        "lga_id",
        "year",
        "lga_name",
        "recorded_trips",
        "surveyed_trips",
        safe_ratio(F.col("recorded_trips"), F.col("surveyed_trips")).alias("ratio"),
    )


def area_peak_hours(hourly: DataFrame, register: DataFrame, survey: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each area's busiest hour of day and its share of the area's passengers.

    ``hourly`` holds accepted counts and ``profiles`` the area profile as
    delivered.  A station's day is one row of hourly sums, so stations are
    counted and placed once, however many counts they have."""
    hours = [f"h{h}" for h in range(DAY_HOURS)]
    sums = [F.sum(F.when(F.col("hour") == h, F.col("passenger_count"))).alias(c) for h, c in enumerate(hours)]
    stations = hourly.groupBy("station_code").agg(*sums)
    placed = stations.join(current_areas(register), F.col("station_code") == F.col("site_code"), "left")
    days = placed.groupBy("lga_id").agg(F.count("*").alias("stations"), *(F.sum(c).alias(c) for c in hours))
    days = days.select("lga_id", "stations", F.array(*hours).alias("day"))
    most = F.array_max("day")
    passengers = F.aggregate("day", F.lit(0).cast("long"), lambda total, n: total + F.coalesce(n, F.lit(0)))

    # A profile row has a name but no area id; an area may go by several names.
    by_name = profiles.groupBy(strip("lga_name").alias("lga_name")).agg(
        F.sum("cbd_distance").alias("km"), F.count("cbd_distance").alias("rows")
    )
    distances = survey.select("lga_id", "lga_name").distinct().join(by_name, "lga_name", "left").groupBy("lga_id")
    distances = distances.agg(F.min("lga_name").alias("lga_name"), safe_ratio(F.sum("km"), F.sum("rows")).alias("cbd_distance"))
    return days.join(distances, "lga_id", "left").select(
        "lga_id",
        "lga_name",
        "stations",
        passengers.alias("passengers"),
        (F.array_position("day", most) - 1).cast("int").alias("peak_hour"),
        safe_ratio(most.cast("double"), passengers).alias("peak_share"),
        "cbd_distance",
    )


CUBE = ("year", "travel_mode", "card_type", "lga_id")


def ridership_cube(trips: DataFrame, register: DataFrame) -> DataFrame:
    """Records, trips and reporting units for every combination of year, mode, card and area.

    ``level`` names the dimensions a row is broken down by.  Records are summed
    per unit first: the cube multiplies rows by sixteen, and these are far
    fewer than the records."""
    sums = trips.groupBy("reporting_unit", *CUBE[:3]).agg(F.count("*").alias("records"), F.sum("trips").alias("trips"))
    placed = sums.join(current_areas(register), F.col("reporting_unit") == F.col("site_code"), "left")
    used = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE]
    figures = placed.cube(*CUBE).agg(
        F.concat_ws(",", *used).alias("level"),
        F.sum("records").alias("records"),
        F.sum("trips").alias("trips"),
        F.count_distinct("reporting_unit").alias("reporting_units"),
    )
    level = F.when(F.col("level") == "", "total").otherwise(F.col("level"))
    return figures.select(level.alias("level"), *CUBE, "records", "trips", "reporting_units")
