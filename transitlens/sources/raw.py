"""Reading the raw feeds.

Each feed is one table under a source folder (``<dir>/<name>.parquet``).
Feeds that arrive as headed CSV text go through :func:`read_csv_text`, which
reads every column as text so that typing and cleaning happen in one place,
in the typed loaders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_COUNTS = "trip_counts"
SATISFACTION_SCORES = "satisfaction_scores"
AREA_MODE_SURVEY = "area_mode_survey"
AREA_PROFILE = "area_profile"
FARE_SCHEDULE = "fare_schedule"
HOURLY_COUNTS = "hourly_counts"
HOLIDAY_CALENDAR = "holiday_calendar"
SITE_REGISTER = "site_register"

FEEDS = (
    TRIP_COUNTS,
    SATISFACTION_SCORES,
    AREA_MODE_SURVEY,
    AREA_PROFILE,
    FARE_SCHEDULE,
    HOURLY_COUNTS,
    HOLIDAY_CALENDAR,
    SITE_REGISTER,
)


# The columns and types each feed is delivered with.  Reading with a
# declared schema fails fast on a feed whose types drift, instead of letting
# a changed type flow into the reports.
FEED_SCHEMAS = {
    TRIP_COUNTS: (
        "record_id bigint, year int, month string, travel_mode string, card_type string, "
        "trips double, reporting_unit string, loaded_at timestamp"
    ),
    SATISFACTION_SCORES: (
        "row_id bigint, year int, travel_mode string, service_driver string, "
        "service_attribute string, metric string, score double"
    ),
    AREA_MODE_SURVEY: (
        "record_id bigint, year int, lga_id bigint, lga_name string, travel_mode string, "
        "trips_by_mode bigint, pct_of_total_trips decimal(5,2), mode_share decimal(5,2), "
        "distance_by_mode bigint, pct_of_total_distance decimal(5,2), "
        "trip_avg_distance decimal(6,2), trip_avg_time decimal(6,2)"
    ),
    AREA_PROFILE: "record_id bigint, year int, lga_name string, cbd_distance double, usage_share double",
    FARE_SCHEDULE: (
        "row_id bigint, year int, card_type string, travel_mode string, distance_band string, "
        "fare_nominal double, cpi double, fare_real double, weekday_cap double, weekly_cap double"
    ),
    HOURLY_COUNTS: (
        "row_id bigint, travel_time string, mode string, trips string, year int, month string, "
        "station_code string"
    ),
    HOLIDAY_CALENDAR: "day_text string, holiday_name string",
    SITE_REGISTER: "entry_id bigint, site_code string, lga_id bigint",
}


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The raw feed ``name`` from ``source_dir``, as delivered, read with
    the feed's declared schema.  A feed that lacks a declared column is an
    error: Parquet would fill it with NULLs."""
    path = feed_path(source_dir, name)
    if name not in FEED_SCHEMAS:
        return spark.read.parquet(path)
    # One look at a file's footer tells all of the feed's columns.
    delivered = set(spark.read.parquet(path).columns)
    missing = [c for c in T.StructType.fromDDL(FEED_SCHEMAS[name]).names if c not in delivered]
    if missing:
        raise ValueError(f"feed {name} at {path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(path)


def read_csv_text(
    spark: SparkSession, path: str, columns: dict[str, str], line_breaks: bool = False
) -> DataFrame:
    """A headed CSV file, folder or glob with quoted commas and CRLF line
    ends.  ``columns`` maps header text to column name; an empty key stands
    for the column without a header, such as an index.  Headers match in any
    order, case and padding.  Every column is read as a string and renamed,
    and unlisted columns drop.  A header that is not there is an error.

    Large files are split between tasks.  Only ask for ``line_breaks`` inside
    quoted cells where they occur: each file is then read by one task."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    found = {c.strip().lower(): c.replace("`", "``") for c in raw.columns}
    # Spark names a column without a header after its position.
    found |= {"": c for i, c in enumerate(raw.columns) if c == f"_c{i}"}
    missing = [h or "(no header)" for h in columns if h.lower() not in found]
    if missing:
        raise ValueError(f"CSV at {path} lacks the columns {', '.join(missing)}")
    return raw.select([F.col(f"`{found[h.lower()]}`").cast(T.StringType()).alias(n) for h, n in columns.items()])
