"""Data-quality reports on the raw ridership feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions import labels as L
from transitlens.operators.reshape import unpivot_columns

LABEL_COLUMNS = {
    "travel_mode": L.RIDERSHIP_MODES,
    "card_type": L.ALL_CARDS,
    "month": L.MONTH_NAMES,
}


def canonical_labels(raw: DataFrame) -> DataFrame:
    """Every raw spelling of mode, card and month with its canonical label,
    whether it is a known label, and how many rows carry it.  Rows are
    counted before mapping (a partial aggregate per raw value), then each
    distinct spelling is mapped once."""
    long = unpivot_columns(
        raw, [], {c: c for c in LABEL_COLUMNS}, "column_name", "raw_value", keep_nulls=True
    )
    counted = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    canonical = None
    known = None
    for column, vocabulary in LABEL_COLUMNS.items():
        hit = F.col("column_name") == column
        c = L.canonical("raw_value", vocabulary)
        k = L.is_known("raw_value", vocabulary)
        canonical = F.when(hit, c) if canonical is None else canonical.when(hit, c)
        known = F.when(hit, k) if known is None else known.when(hit, k)
    return counted.select(
        "column_name", "raw_value", canonical.alias("canonical"), known.alias("known"), "rows"
    )


# A record counts as late when it arrives more than this many days after
# the end of its month.
LATE_AFTER_DAYS = 45


def delivery_lateness(labelled: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per reporting unit and year: distinct records, records delivered more
    than ``late_after_days`` after their month ended, and the largest delay
    in days.  Records without a year or a known month have no delay.  Sizes
    the lateness a streaming pipeline must absorb, per source."""
    month_end = F.last_day(F.make_date(F.col("year"), F.col("month_num"), F.lit(1)))
    delay = F.datediff(F.to_date("loaded_at"), month_end)
    records = labelled.select("record_id", "reporting_unit", "year", "month_num", "loaded_at").distinct()
    return records.withColumn("_delay", delay).groupBy("reporting_unit", "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_delay") > late_after_days, F.lit(1))).alias("late_records"),
        F.max("_delay").alias("max_days_late"),
    )
