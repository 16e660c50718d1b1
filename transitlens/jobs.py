"""One callable per report: ``job(spark, source_dir) -> DataFrame``.

Each reads the raw feeds under ``source_dir``, types them and runs the
report with its default parameters.  Loading jobs also write their typed
table (and register it by name) inside the session's shared folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.plans import deliveries
from transitlens.plans import fares as fare_plans
from transitlens.plans import (
    forecast,
    holidays,
    hourly,
    links,
    patterns,
    payments,
    quality,
    regions,
    ridership,
    satisfaction,
    sites,
    star,
)
from transitlens.sources import raw as R
from transitlens.sources import sinks, typed


# Typed inputs --------------------------------------------------------------

# Columns each ridership report reads: the record dedup shuffles only these.
BY_MODE = ("year", "travel_mode", "trips")
BY_MONTH = ("year", "month", "travel_mode", "trips")
BY_CARD = ("year", "travel_mode", "card_type", "trips")
BY_MONTH_NUMBER = ("year", "month_num", "travel_mode", "trips")
BY_UNIT = ("reporting_unit", "year", "travel_mode", "trips")


def trips(spark: SparkSession, source_dir: str, columns: tuple[str, ...] = ()) -> DataFrame:
    return typed.trip_counts(R.read_feed(spark, source_dir, R.TRIP_COUNTS), columns)


def trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered ridership row with canonical labels (repeats kept)."""
    return typed.label_trip_counts(R.read_feed(spark, source_dir, R.TRIP_COUNTS))


def scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed.satisfaction_scores(R.read_feed(spark, source_dir, R.SATISFACTION_SCORES))


def survey(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed.area_mode_survey(R.read_feed(spark, source_dir, R.AREA_MODE_SURVEY))


def areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed.area_profile(R.read_feed(spark, source_dir, R.AREA_PROFILE))


def fare_rows(spark: SparkSession, source_dir: str, canonical_labels: bool = True) -> DataFrame:
    return typed.fare_schedule(R.read_feed(spark, source_dir, R.FARE_SCHEDULE), canonical_labels)


def hourly_split(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return typed.hourly_counts(R.read_feed(spark, source_dir, R.HOURLY_COUNTS))


def holiday_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed.holiday_calendar(R.read_feed(spark, source_dir, R.HOLIDAY_CALENDAR))


def register(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.read_feed(spark, source_dir, R.SITE_REGISTER)


def raw_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """The area profile as delivered, with distances unrounded."""
    return R.read_feed(spark, source_dir, R.AREA_PROFILE)


def _stable_folder(spark: SparkSession, source_dir: str, job: str) -> str:
    """The folder of a job's tables for one source: a rerun replaces them."""
    source = re.sub(r"\W+", "_", source_dir).strip("_")
    return f"{sinks.shared_folder(spark)}/transitlens/{job}/{source}"


# Loading jobs --------------------------------------------------------------

def _load(spark, df, name, partition_by=("year",)):
    path = f"{sinks.run_folder(spark, name)}/{name}"
    return sinks.save_and_register(spark, df, path, name, partition_by)


def load_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, trips(spark, source_dir), "trip_counts")


def load_satisfaction_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, scores(spark, source_dir), "satisfaction_scores")


def load_area_mode_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, survey(spark, source_dir), "area_mode_survey")


def load_area_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, areas(spark, source_dir), "area_profile", ())


def load_fare_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, fare_rows(spark, source_dir), "fare_schedule")


def load_holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, holiday_rows(spark, source_dir), "holiday_calendar", ())


def load_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the accepted rows and the quarantine, each with its own filter
    on the feed, so every row is stored once."""
    folder = sinks.run_folder(spark, "hourly_counts")
    checked = typed.hourly_checked(R.read_feed(spark, source_dir, R.HOURLY_COUNTS))
    sinks.save_and_register(
        spark, typed.hourly_rejected(checked), f"{folder}/quarantine", "hourly_quarantine"
    )
    return sinks.save_and_register(
        spark, typed.hourly_accepted(checked), f"{folder}/accepted", "hourly_counts"
    )


def quarantine_hourly_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_split(spark, source_dir)[1]


def canonical_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.canonical_labels(R.read_feed(spark, source_dir, R.TRIP_COUNTS))


# Ridership -----------------------------------------------------------------

def annual_ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.annual_ridership(trips(spark, source_dir, BY_MODE))


def mode_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.mode_share(trips(spark, source_dir, BY_MODE))


def mode_share_within_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.mode_share(trips(spark, source_dir, BY_MODE), within_year=True)


def monthly_ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.monthly_ridership(trips(spark, source_dir, BY_MONTH))


def monthly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.monthly_seasonality(trips(spark, source_dir, BY_MONTH))


def monthly_seasonality_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.monthly_seasonality_by_mode(trips(spark, source_dir, BY_MONTH))


def ridership_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.ridership_recovery(trips(spark, source_dir, BY_MODE))


def card_type_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.card_type_recovery(trips(spark, source_dir, BY_CARD))


def ridership_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.ridership_year_over_year(trips(spark, source_dir, BY_MODE))


def ridership_by_era(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.ridership_by_era(trips(spark, source_dir, BY_MONTH))


def reporting_unit_annual_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.reporting_unit_annual_trips(trips(spark, source_dir, BY_UNIT))


def approx_units_per_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.approx_units_per_mode(trip_rows(spark, source_dir))


def ridership_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.ridership_forecast(trips(spark, source_dir, BY_MONTH_NUMBER))


# Payments ------------------------------------------------------------------

def card_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.card_type_share(trips(spark, source_dir, BY_CARD))


def card_type_share_in_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.card_type_share(trips(spark, source_dir, BY_CARD), year=2023, within_scope=True)


def card_type_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.card_type_trend(trips(spark, source_dir, BY_CARD))


def card_share_within_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.card_share_within_mode(trips(spark, source_dir, BY_CARD))


def contactless_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.contactless_adoption(trips(spark, source_dir, BY_CARD))


def contactless_adoption_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.contactless_adoption_by_year(trips(spark, source_dir, BY_CARD))


# Satisfaction --------------------------------------------------------------

def satisfaction_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.satisfaction_scorecard(scores(spark, source_dir))


def service_driver_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.service_driver_spread(scores(spark, source_dir))


def mode_score_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.mode_score_spread(scores(spark, source_dir))


def weak_satisfaction_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.weak_satisfaction_questions(scores(spark, source_dir))


def duplicate_satisfaction_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.duplicate_satisfaction_questions(scores(spark, source_dir))


def satisfaction_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.satisfaction_trend(scores(spark, source_dir))


def satisfaction_vs_ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.satisfaction_vs_ridership(scores(spark, source_dir), trips(spark, source_dir, BY_MODE))


# Regions -------------------------------------------------------------------

def area_usage_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return regions.area_usage_bands(areas(spark, source_dir))


def area_share_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return regions.area_share_change(survey(spark, source_dir))


def area_mode_share_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return regions.area_mode_share_change(survey(spark, source_dir))


def surveyed_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    return regions.surveyed_modes(survey(spark, source_dir))


def transit_vs_car(spark: SparkSession, source_dir: str) -> DataFrame:
    return regions.transit_vs_car(survey(spark, source_dir))


def transit_vs_car_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return regions.transit_vs_car_by_year(survey(spark, source_dir))


def area_transit_speed_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return regions.area_transit_speed_trend(survey(spark, source_dir))


def commute_time_and_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return regions.commute_time_and_cost(survey(spark, source_dir), fare_rows(spark, source_dir))


def area_usage_by_distance_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return regions.area_usage_by_distance_band(areas(spark, source_dir))


def area_usage_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return regions.area_usage_change(areas(spark, source_dir))


def area_mode_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return regions.area_mode_totals(survey(spark, source_dir))


def area_commute_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return regions.area_commute_profile(survey(spark, source_dir), areas(spark, source_dir))


# Fares ---------------------------------------------------------------------

def trips_to_fare_cap(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_plans.trips_to_fare_cap(fare_rows(spark, source_dir, canonical_labels=False))


def fare_cap_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_plans.fare_cap_reach(fare_rows(spark, source_dir))


def short_trip_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_plans.short_trip_value(fare_rows(spark, source_dir))


def short_trip_value_whole_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_plans.short_trip_value(fare_rows(spark, source_dir), whole_trips=True)


def short_trip_value_cheapest_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_plans.short_trip_value(fare_rows(spark, source_dir), band_of_cheapest=True)


def deflate_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_plans.deflate_fares(fare_rows(spark, source_dir, canonical_labels=False))


def real_fare_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_plans.real_fare_trend(fare_rows(spark, source_dir))


def fare_cap_by_card_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_plans.fare_cap_by_card_type(fare_rows(spark, source_dir))


# Hourly and holidays -------------------------------------------------------

def hourly_peak_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly.hourly_peak_profile(hourly_split(spark, source_dir)[0])


def peak_hour_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly.peak_hour_by_mode(hourly_split(spark, source_dir)[0])


def approx_hourly_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly.approx_hourly_quantiles(hourly_split(spark, source_dir)[0])


def holidays_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return holidays.holidays_per_month(holiday_rows(spark, source_dir))


def holidays_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return holidays.holidays_per_year(holiday_rows(spark, source_dir))


def holiday_adjusted_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return holidays.holiday_adjusted_seasonality(trips(spark, source_dir, BY_MONTH), holiday_rows(spark, source_dir))



def run_report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The suite's reports for ``source_dir``, in one stable folder: a rerun replaces them."""
    from transitlens.plans import suite

    return suite.run_report_suite(spark, source_dir, _stable_folder(spark, source_dir, "report_suite"))


def station_share_of_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly.station_share_of_mode(hourly_split(spark, source_dir)[0])


def delivery_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.delivery_lateness(trip_rows(spark, source_dir))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast accuracy on the last complete year of the history."""
    t = trips(spark, source_dir, BY_MONTH_NUMBER)
    months = t.where(F.col("trips").isNotNull()).groupBy("year").agg(F.countDistinct("month_num").alias("months"))
    last = months.where("months = 12").agg(F.max("year")).first()[0]
    return forecast.forecast_backtest(t, last)


# Deliveries ----------------------------------------------------------------

def reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies of a record report the same month, so the feed is read as delivered."""
    return deliveries.reporting_gaps(trip_rows(spark, source_dir))


def ridership_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.ridership_revisions(trips(spark, source_dir, (*BY_MONTH_NUMBER, "loaded_at")))


def complete_ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes trips per unit, mode and expected month, and returns the monthly totals."""
    cells = deliveries.expected_cells(trips(spark, source_dir, (*BY_MONTH_NUMBER, "reporting_unit")))
    path = f"{_stable_folder(spark, source_dir, 'complete_ridership')}/expected_months"
    sinks.save_table(cells, path)
    return deliveries.completed_ridership(sinks.read_table(spark, path))


def ridership_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.ridership_anomalies(trips(spark, source_dir, (*BY_MONTH_NUMBER, "reporting_unit")))


def reconcile_ridership_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    accepted, _ = hourly_split(spark, source_dir)
    return deliveries.reconcile_ridership_sources(trips(spark, source_dir, BY_MONTH_NUMBER), accepted)


def seasonally_adjusted_ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.seasonally_adjusted_ridership(trips(spark, source_dir, BY_MONTH_NUMBER))


def check_table_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the keys of every link and, apart, those without a match; returns one row per link."""
    keys = links.table_keys(
        trips(spark, source_dir, ("reporting_unit", "year", "travel_mode", "card_type")),
        R.read_feed(spark, source_dir, R.HOURLY_COUNTS),
        register(spark, source_dir),
        survey(spark, source_dir),
        raw_areas(spark, source_dir),
        fare_rows(spark, source_dir),
    )
    folder = _stable_folder(spark, source_dir, "table_links")
    sinks.save_table(keys, f"{folder}/keys")
    stored = sinks.read_table(spark, f"{folder}/keys")
    sinks.save_table(links.unmatched_keys(stored), f"{folder}/unmatched_keys")
    return links.link_summary(stored)


# Sites and areas -----------------------------------------------------------

def ridership_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return sites.ridership_by_area(trips(spark, source_dir, BY_UNIT), register(spark, source_dir), survey(spark, source_dir))


def area_peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    accepted, _ = hourly_split(spark, source_dir)
    return sites.area_peak_hours(
        accepted, register(spark, source_dir), survey(spark, source_dir), raw_areas(spark, source_dir)
    )


def ridership_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the figures for every level of detail and returns the stored table."""
    figures = sites.ridership_cube(trips(spark, source_dir, (*BY_CARD, "reporting_unit")), register(spark, source_dir))
    path = f"{_stable_folder(spark, source_dir, 'ridership_cube')}/figures"
    sinks.save_table(figures, path)
    return sinks.read_table(spark, path)


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    accepted, _ = hourly_split(spark, source_dir)
    labelled = trips(spark, source_dir, ("year", "month_num", "travel_mode", "card_type", "trips"))
    output = _stable_folder(spark, source_dir, "star_schema")
    return star.build_star_schema(spark, labelled, accepted, survey(spark, source_dir), output)


def transit_choice_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.transit_choice_drivers(survey(spark, source_dir), raw_areas(spark, source_dir))


def area_travel_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes each area's travel habits, which every step of the clustering reads."""
    path = f"{sinks.run_folder(spark, 'area_travel_segments')}/habits"
    sinks.save_table(patterns.travel_habits(survey(spark, source_dir)), path)
    return patterns.area_travel_segments(sinks.read_table(spark, path))


def area_usage_against_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.area_usage_against_peers(areas(spark, source_dir))


def area_commute_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_plans.area_commute_cost(survey(spark, source_dir), fare_rows(spark, source_dir))


def fare_revenue_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_plans.fare_revenue_range(trips(spark, source_dir, BY_CARD), fare_rows(spark, source_dir))


def satisfaction_key_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.satisfaction_key_drivers(scores(spark, source_dir))


def same_question_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.same_question_by_mode(scores(spark, source_dir))
