"""The full report suite: type every feed once, then write each report.

The typed tables are written first and every report reads the written
copies, so each feed is scanned and cleaned once and the report plans start
from pruned, year-partitioned Parquet.  Each report is written to its own
folder with overwrite, so a rerun replaces it and a failed write publishes
no data files.  The returned frame counts the rows each written report
holds.

The tables, and then the reports, are independent jobs; a few driver
threads submit them together, so the short final stages of one job overlap
the scans of the next instead of leaving executors idle between jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.plans import fares, holidays, payments, regions, ridership, satisfaction
from transitlens.sources import raw as R
from transitlens.sources import sinks, typed

REPORTS = (
    "annual_ridership",
    "mode_share",
    "monthly_ridership",
    "monthly_seasonality",
    "holidays_per_month",
    "ridership_recovery",
    "satisfaction_scorecard",
    "service_driver_spread",
    "card_type_share",
    "card_type_trend",
    "contactless_adoption",
    "area_usage_bands",
    "area_share_change",
    "surveyed_modes",
    "transit_vs_car",
    "commute_time_and_cost",
    "trips_to_fare_cap",
    "short_trip_value",
)


def _concurrently(jobs: dict[str, Callable[[], object]], threads: int) -> dict[str, object]:
    """Runs independent Spark actions from ``threads`` driver threads and
    returns their results by name; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}


def load_tables(spark: SparkSession, source_dir: str, output: str, threads: int = 4) -> dict[str, DataFrame]:
    """Types every feed and writes it under ``output/tables``."""
    root = f"{output}/tables"

    def load(name, df, partition_by=("year",)):
        return lambda: sinks.save_and_register(spark, df, f"{root}/{name}", name, partition_by)

    def feed(name):
        return R.read_feed(spark, source_dir, name)

    return _concurrently(
        {
            "trips": load("trip_counts", typed.trip_counts(feed(R.TRIP_COUNTS))),
            "scores": load("satisfaction_scores", typed.satisfaction_scores(feed(R.SATISFACTION_SCORES))),
            "survey": load("area_mode_survey", typed.area_mode_survey(feed(R.AREA_MODE_SURVEY))),
            "areas": load("area_profile", typed.area_profile(feed(R.AREA_PROFILE)), ()),
            "fares": load("fare_schedule", typed.fare_schedule(feed(R.FARE_SCHEDULE))),
            "fare_labels": load(
                "fare_schedule_trimmed", typed.fare_schedule(feed(R.FARE_SCHEDULE), canonical_labels=False)
            ),
            "holidays": load("holiday_calendar", typed.holiday_calendar(feed(R.HOLIDAY_CALENDAR)), ()),
        },
        threads,
    )


def build_reports(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "annual_ridership": ridership.annual_ridership(t["trips"]),
        "mode_share": ridership.mode_share(t["trips"]),
        "monthly_ridership": ridership.monthly_ridership(t["trips"]),
        "monthly_seasonality": ridership.monthly_seasonality(t["trips"]),
        "holidays_per_month": holidays.holidays_per_month(t["holidays"]),
        "ridership_recovery": ridership.ridership_recovery(t["trips"]),
        "satisfaction_scorecard": satisfaction.satisfaction_scorecard(t["scores"]),
        "service_driver_spread": satisfaction.service_driver_spread(t["scores"]),
        "card_type_share": payments.card_type_share(t["trips"]),
        "card_type_trend": payments.card_type_trend(t["trips"]),
        "contactless_adoption": payments.contactless_adoption(t["trips"]),
        "area_usage_bands": regions.area_usage_bands(t["areas"]),
        "area_share_change": regions.area_share_change(t["survey"]),
        "surveyed_modes": regions.surveyed_modes(t["survey"]),
        "transit_vs_car": regions.transit_vs_car(t["survey"]),
        "commute_time_and_cost": regions.commute_time_and_cost(t["survey"], t["fares"]),
        "trips_to_fare_cap": fares.trips_to_fare_cap(t["fare_labels"]),
        "short_trip_value": fares.short_trip_value(t["fares"]),
    }


def run_report_suite(spark: SparkSession, source_dir: str, output: str, threads: int = 4) -> DataFrame:
    """Loads the feeds, writes the eighteen reports under
    ``output/reports/<name>`` (``threads`` jobs at a time) and returns
    (report, rows) per report."""
    reports = build_reports(load_tables(spark, source_dir, output, threads))

    def write(name):
        return lambda: sinks.save_table(reports[name], f"{output}/reports/{name}")

    _concurrently({name: write(name) for name in REPORTS}, threads)
    counts = [
        sinks.read_table(spark, f"{output}/reports/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "rows")
        for name in REPORTS
    ]
    return reduce(DataFrame.unionByName, counts)
