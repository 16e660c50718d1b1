"""The building blocks on their own: one job per operator, each applying it
to a whole typed table to answer a small question.  They double as usage
examples of the operators the reports are made of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import jobs
from transitlens.functions import bands, dates
from transitlens.functions.labels import NAMED_CARDS, SERVICE_MODES, SURVEY_CAR, SURVEY_TRANSIT
from transitlens.functions.numeric import exact_mean, safe_ratio
from transitlens.operators import fares as fare_ops
from transitlens.operators import periods, pivot, quality, reshape, shares, spread
from transitlens.sources import raw as R
from transitlens.sources import sinks, typed


# Sources and sinks ---------------------------------------------------------

def split_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey scores failing a value rule (score between 0 and 1, a known
    driver, a year) with the rule they fail."""
    scores = jobs.scores(spark, source_dir)
    _, bad = quality.split_rejects(
        scores,
        [
            ("no_year", F.col("year").isNotNull()),
            ("no_driver", F.col("service_driver").isNotNull()),
            ("score_out_of_range", F.col("score").between(0, 1)),
        ],
    )
    return bad.select("row_id", "year", "travel_mode", "service_driver", "score", "reason")


def deflate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily caps in 2021 prices."""
    fares = jobs.fare_rows(spark, source_dir)
    return fare_ops.deflate(fares, "weekday_cap", "cpi", "year", 2021, name="real_weekday_cap").select(
        "row_id", "year", "weekday_cap", "cpi", "real_weekday_cap"
    )


def save_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Types the fare schedule, writes it partitioned by year, registers it
    and reads it back by name."""
    path = f"{sinks.run_folder(spark, 'save_tables')}/fare_schedule"
    sinks.save_and_register(spark, jobs.fare_rows(spark, source_dir), path, "fare_schedule", ("year",))
    return spark.table("fare_schedule")


# Projections and filters ---------------------------------------------------

def project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fares with computed and renamed columns, one with a quoted name."""
    fares = jobs.fare_rows(spark, source_dir)
    return fares.select(
        "row_id",
        F.col("travel_mode").alias("mode"),
        F.col("fare_nominal").alias("fare (nominal)"),
        (F.col("weekday_cap") - F.col("fare_nominal")).alias("cap_headroom"),
    )


def filter_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fares from 2023 above 3 dollars on modes other than Ferry."""
    fares = jobs.fare_rows(spark, source_dir)
    return fares.where(
        (F.col("year") >= 2023) & (F.col("fare_nominal") > 3) & (F.col("travel_mode") != "Ferry")
    ).select("row_id", "year", "travel_mode", "fare_nominal")


def filter_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ridership records of the service modes and named cards."""
    trips = jobs.trips(spark, source_dir, ("year", "travel_mode", "card_type", "trips"))
    return trips.where(F.col("travel_mode").isin(list(SERVICE_MODES)) & F.col("card_type").isin(list(NAMED_CARDS)))


def filter_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ridership records of 2019 to 2023, both included."""
    return jobs.trips(spark, source_dir, ("year", "travel_mode", "trips")).where(F.col("year").between(2019, 2023))


# Joins ---------------------------------------------------------------------

def join_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area: survey trips of 2024 beside the area's 2021 transit use;
    areas missing from either side drop out."""
    survey = jobs.survey(spark, source_dir).where(F.col("year") == 2024)
    areas = jobs.areas(spark, source_dir).where(F.col("year") == 2021)
    left = survey.groupBy("lga_name").agg(F.sum("trips_by_mode").alias("survey_trips"))
    right = areas.groupBy("lga_name").agg(F.max("usage_share").alias("usage_share"))
    return left.join(right, "lga_name", "inner")


def join_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fare beside its year's highest daily cap (one summary row per
    year, broadcast)."""
    fares = jobs.fare_rows(spark, source_dir)
    summary = fares.groupBy("year").agg(F.max("weekday_cap").alias("year_daily_cap"))
    return fares.join(F.broadcast(summary), "year").select("row_id", "year", "fare_nominal", "year_daily_cap")


def attach_scalar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per mode beside the grand total of the table."""
    trips = jobs.trips(spark, source_dir, ("travel_mode", "trips"))
    grouped = trips.groupBy("travel_mode").agg(F.sum("trips").alias("trips"))
    return shares.attach_total(grouped, shares.grand_total(trips, "trips"))


# Aggregations --------------------------------------------------------------

def group_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per year."""
    return jobs.trips(spark, source_dir, ("year", "trips")).groupBy("year").agg(F.sum("trips").alias("trips"))


def group_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean survey score per mode, NULLs skipped."""
    return jobs.scores(spark, source_dir).groupBy("travel_mode").agg(F.avg("score").alias("avg_score"))


def group_min_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mode: cheapest and dearest fare and the smallest band text."""
    return jobs.fare_rows(spark, source_dir).groupBy("travel_mode").agg(
        F.min("fare_nominal").alias("min_fare"),
        F.max("fare_nominal").alias("max_fare"),
        F.min("distance_band").alias("min_band"),
    )


def group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mode: survey rows and rows with a score."""
    return jobs.scores(spark, source_dir).groupBy("travel_mode").agg(
        F.count(F.lit(1)).alias("rows"), F.count("score").alias("scored")
    )


def group_by_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday rows per month number of the parsed date."""
    return jobs.holiday_rows(spark, source_dir).groupBy(F.month("holiday_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def conditional_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: contactless trips (0 when none) and all trips."""
    trips = jobs.trips(spark, source_dir, ("year", "card_type", "trips"))
    return trips.groupBy("year").agg(
        shares.conditional_sum(F.col("card_type") == "CTP", "trips").alias("contactless_trips"),
        F.sum("trips").alias("trips"),
    )


def pivot_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area and year: transit and car mode share side by side."""
    return pivot.side_by_side(
        jobs.survey(spark, source_dir),
        ["year", "lga_name"],
        "travel_mode",
        {"pt": SURVEY_TRANSIT, "car": SURVEY_CAR},
        {"share": "mode_share"},
    )


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct canonical card types of the ridership feed, NULL included."""
    return jobs.trips(spark, source_dir, ("card_type",)).select("card_type").distinct()


# Sorting and scalar functions ----------------------------------------------

def sort_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fares by mode ascending, then fare descending."""
    return jobs.fare_rows(spark, source_dir).select("row_id", "travel_mode", "fare_nominal").orderBy(
        F.col("travel_mode"), F.col("fare_nominal").desc()
    )


def case_when(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each survey score's performance label."""
    return jobs.scores(spark, source_dir).select("row_id", "score", bands.performance("score").alias("performance"))


def round_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey minutes per kilometre and the distance in metres, rounded."""
    survey = jobs.survey(spark, source_dir)
    return survey.select(
        "record_id",
        F.round(safe_ratio(F.col("trip_avg_time"), F.col("trip_avg_distance")), 2).cast("double").alias("mins_per_km"),
        F.round(F.col("trip_avg_distance") * 1000, 0).cast("long").alias("metres"),
    )


def safe_divide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per kilometre of each survey row; NULL for zero distance."""
    survey = jobs.survey(spark, source_dir)
    return survey.select(
        "record_id", safe_ratio(F.col("trips_by_mode"), F.col("distance_by_mode")).alias("trips_per_km")
    )


def floor_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole dollars of each daily cap."""
    return jobs.fare_rows(spark, source_dir).select("row_id", F.floor("weekday_cap").cast("long").alias("cap_dollars"))


def parse_day_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each holiday text with its parsed date."""
    raw = R.read_feed(spark, source_dir, R.HOLIDAY_CALENDAR)
    return raw.select("day_text", dates.parse_day_first("day_text").alias("holiday_date"))


def month_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each holiday's month number."""
    return jobs.holiday_rows(spark, source_dir).select("day_text", F.month("holiday_date").alias("month"))


# Analytic operators --------------------------------------------------------

def share_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reporting unit's share of all trips (2 places)."""
    trips = jobs.trips(spark, source_dir, ("reporting_unit", "trips"))
    return shares.share_of_total(trips, ["reporting_unit"], "trips", total_name="trips", places=2)


def subset_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mode: fares above 4 dollars against all fares."""
    fares = jobs.fare_rows(spark, source_dir).withColumn("one", F.lit(1))
    return shares.subset_ratio(
        fares, ["travel_mode"], "one", F.col("fare_nominal") > 4,
        part_name="dear_fares", total_name="fares", ratio_name="dear_ratio",
    )


def seasonal_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hour of day: mean, highest and lowest daily total over the
    months counted, all service modes."""
    accepted = jobs.hourly_split(spark, source_dir)[0]
    return periods.seasonal_profile(accepted, ["year", "month"], ["hour"], "passenger_count")


def baseline_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and card type: the mean fare against the same card's in 2021."""
    fares = jobs.fare_rows(spark, source_dir)
    totals = fares.groupBy("year", "card_type").agg(exact_mean("fare_nominal").alias("mean_fare"))
    return periods.baseline_gap(totals, ["card_type"], "year", "mean_fare", 2021, base_name="base_fare")


def period_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mode: mean satisfaction in 2016 and 2024 and its relative change, modes with both."""
    means = periods.two_period_aggregates(
        jobs.scores(spark, source_dir), ["travel_mode"], "year", 2016, 2024, {"score": ("avg", F.col("score"))}
    )
    return means.withColumn("change_ratio", periods.relative_change(F.col("score_before"), F.col("score_after")))


def score_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per survey year: mean, best and worst question score."""
    return spread.score_spread(jobs.scores(spark, source_dir), ["year"], "score")


def threshold_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each area's usage band."""
    return jobs.areas(spark, source_dir).select("record_id", "usage_share", bands.usage_band("usage_share").alias("usage_band"))


def calendar_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ridership year and month with its era and season."""
    trips = jobs.trips(spark, source_dir, ("year", "month"))
    return trips.select("year", "month").distinct().select(
        "year", "month", bands.era("year").alias("era"), bands.season("month").alias("season")
    )


def compare_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area and year: walking against cycling minutes and their gap."""
    wide = pivot.side_by_side(
        jobs.survey(spark, source_dir), ["year", "lga_name"], "travel_mode",
        {"walk": "walk only", "bike": "bicycle"}, {"mins": "trip_avg_time"},
    )
    return wide.withColumn("mins_gap", F.col("walk_mins") - F.col("bike_mins"))


def units_within_cap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole trips within the weekly cap for every fare."""
    fares = jobs.fare_rows(spark, source_dir)
    return fares.select("row_id", fare_ops.units_within_cap(F.col("weekly_cap"), F.col("fare_nominal")).alias("trips_per_week"))


def unpivot_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transit and car share columns of :func:`pivot_measures` back as
    rows, one per area, year and side that has a value."""
    wide = pivot_measures(spark, source_dir)
    return reshape.unpivot_columns(
        wide, ["year", "lga_name"], {"pt_share": SURVEY_TRANSIT, "car_share": SURVEY_CAR}, "travel_mode", "mode_share"
    )


def named_subquery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years whose service-mode trips exceed the mean year, built from a
    named intermediate frame used twice."""
    yearly = typed.service_modes_only(jobs.trips(spark, source_dir, ("year", "travel_mode", "trips"))).groupBy("year").agg(
        F.sum("trips").alias("trips")
    )
    mean = yearly.agg(F.avg("trips").alias("mean_trips"))
    return shares.attach_total(yearly, mean).where(F.col("trips") > F.col("mean_trips"))
