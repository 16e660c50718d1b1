"""Typed tables built from the raw feeds.

Every loader is a DataFrame -> DataFrame transform: it canonicalises labels,
fixes types and precision, and never drops a row for a NULL.  The only rows
removed are exact repeats of a ridership record (``record_id``) and hourly
rows that fail their checks, which go to a quarantine table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions import checks, dates
from transitlens.functions import labels as L
from transitlens.functions.numeric import to_decimal

TRIP_COLUMNS = (
    "record_id", "year", "month", "month_num", "travel_mode", "card_type",
    "trips", "reporting_unit", "loaded_at",
)


def label_trip_counts(raw: DataFrame) -> DataFrame:
    """Ridership records with canonical mode, card and month labels and the
    month number; one output row per input row."""
    return raw.select(
        F.col("record_id").cast("long").alias("record_id"),
        F.col("year").cast("int").alias("year"),
        L.month("month").alias("month"),
        L.month_number("month").alias("month_num"),
        L.mode("travel_mode").alias("travel_mode"),
        L.card("card_type").alias("card_type"),
        F.col("trips").cast("double").alias("trips"),
        F.col("reporting_unit"),
        F.col("loaded_at"),
    )


def once_per_record(df: DataFrame, columns: tuple[str, ...] = (), key: str = "record_id") -> DataFrame:
    """One row per ``key``, keeping ``key`` and ``columns`` (all columns
    when empty).  Copies of a record are identical in every column, so a
    DISTINCT over the kept columns is exact; it runs as a hash aggregate
    (``dropDuplicates`` would keep the other columns through ``first()``,
    which forces a sort-based aggregate on strings), and projecting first
    keeps the shuffle to the columns a report reads."""
    if columns:
        df = df.select(key, *[c for c in columns if c != key])
    return df.distinct()


def trip_counts(raw: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """The typed ridership table: canonical labels, each record once.
    ``columns`` limits the output to what a report needs."""
    return once_per_record(label_trip_counts(raw), columns)


def satisfaction_scores(raw: DataFrame) -> DataFrame:
    """Survey scores with canonical mode and driver; repeated questions kept."""
    return raw.select(
        F.col("row_id").cast("long"),
        F.col("year").cast("int"),
        L.canonical("travel_mode", L.SERVICE_MODES).alias("travel_mode"),
        L.driver("service_driver").alias("service_driver"),
        L.strip("service_attribute").alias("service_attribute"),
        L.strip("metric").alias("metric"),
        F.col("score").cast("double"),
    )


def area_mode_survey(raw: DataFrame) -> DataFrame:
    """Area survey: names trimmed, modes folded with stars kept, measures as
    delivered; repeated cells kept."""
    return raw.select(
        F.col("record_id").cast("long"),
        F.col("year").cast("int"),
        F.col("lga_id").cast("long"),
        L.strip("lga_name").alias("lga_name"),
        L.folded("travel_mode").alias("travel_mode"),
        F.col("trips_by_mode").cast("long"),
        F.col("pct_of_total_trips").cast("decimal(5,2)"),
        F.col("mode_share").cast("decimal(5,2)"),
        F.col("distance_by_mode").cast("long"),
        F.col("pct_of_total_distance").cast("decimal(5,2)"),
        F.col("trip_avg_distance").cast("decimal(6,2)"),
        F.col("trip_avg_time").cast("decimal(6,2)"),
    )


def area_profile(raw: DataFrame) -> DataFrame:
    """Area distance and transit use, stored to two places like the source
    table (rounding moves 0.1496 into the 0.15 band)."""
    return raw.select(
        F.col("record_id").cast("long"),
        F.col("year").cast("int"),
        L.strip("lga_name").alias("lga_name"),
        to_decimal("cbd_distance", 6, 2).alias("cbd_distance"),
        to_decimal("usage_share", 6, 2).alias("usage_share"),
    )


def fare_schedule(raw: DataFrame, canonical_labels: bool = True) -> DataFrame:
    """Fares with money in cents (decimal); repeated keys at another price
    are kept.  Card and mode take their list spelling when
    ``canonical_labels``, else they are only trimmed."""
    card_type = L.canonical("card_type", L.NAMED_CARDS) if canonical_labels else L.strip("card_type")
    travel_mode = L.canonical("travel_mode", L.SERVICE_MODES) if canonical_labels else L.strip("travel_mode")
    return raw.select(
        F.col("row_id").cast("long"),
        F.col("year").cast("int"),
        card_type.alias("card_type"),
        travel_mode.alias("travel_mode"),
        L.strip("distance_band").alias("distance_band"),
        to_decimal("fare_nominal", 5, 2).alias("fare_nominal"),
        to_decimal("cpi", 6, 2).alias("cpi"),
        to_decimal("fare_real", 5, 2).alias("fare_real"),
        to_decimal("weekday_cap", 5, 2).alias("weekday_cap"),
        to_decimal("weekly_cap", 5, 2).alias("weekly_cap"),
    )


def holiday_calendar(raw: DataFrame) -> DataFrame:
    """Holidays: raw text kept, day-first date parsed, names cleaned."""
    return raw.select(
        F.col("day_text"),
        dates.parse_day_first("day_text").alias("holiday_date"),
        dates.clean_name("holiday_name").alias("holiday_name"),
    )


HOURLY_RAW = ("row_id", "travel_time", "mode", "trips", "year", "month", "station_code")


def hourly_checked(raw: DataFrame) -> DataFrame:
    """Raw hourly rows with a ``reason`` column (NULL when valid)."""
    return raw.withColumn("reason", checks.hourly_reason())


def hourly_accepted(checked: DataFrame) -> DataFrame:
    """Typed rows of an :func:`hourly_checked` frame that pass every check."""
    return checked.where(F.col("reason").isNull()).select(
        F.col("row_id").cast("long"),
        F.col("year").cast("int"),
        L.strip("month").alias("month"),
        checks.service_mode("mode").alias("travel_mode"),
        checks.second_of_day("travel_time").alias("second_of_day"),
        checks.hour_of("travel_time").alias("hour"),
        checks.whole_count("trips").alias("passenger_count"),
        F.col("station_code"),
    )


def hourly_rejected(checked: DataFrame) -> DataFrame:
    """Raw rows of an :func:`hourly_checked` frame that fail, with reason."""
    return checked.where(F.col("reason").isNotNull()).select(*HOURLY_RAW, "reason")


def hourly_counts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): together they partition the input by row_id."""
    checked = hourly_checked(raw)
    return hourly_accepted(checked), hourly_rejected(checked)


def service_modes_only(
    df: DataFrame, column: str = "travel_mode", modes: tuple[str, ...] = tuple(L.SERVICE_MODES)
) -> DataFrame:
    return df.where(F.col(column).isin(list(modes)))


def named_cards_only(df: DataFrame, column: str = "card_type") -> DataFrame:
    return df.where(F.col(column).isin(list(L.NAMED_CARDS)))

