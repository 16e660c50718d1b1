"""Feeds delivered as headed CSV text, typed like the Parquet feeds.

Cells that don't fit their column's type never stop a read: their rows are
returned apart, as delivered, with the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.functions.checks import CLOCK_TIME
from transitlens.operators.quality import split_rejects
from transitlens.sources import raw as R
from transitlens.sources import sinks

# Published headers and the feed columns they hold.  Most files have an index
# column without a header.
HEADERS = {
    R.SATISFACTION_SCORES: {
        "": "row_id",
        "Year": "year",
        "Travel Mode": "travel_mode",
        "Service Driver": "service_driver",
        "Service Attribute": "service_attribute",
        "Metrics": "metric",
        "Customer Satisfaction Index": "score",
    },
    R.AREA_PROFILE: {
        "": "record_id",
        "Year": "year",
        "LGAs": "lga_name",
        "Distance from Sydney CBD (km)": "cbd_distance",
        "Public transport use (%)": "usage_share",
    },
    R.HOURLY_COUNTS: {
        "": "row_id",
        "Travel Time": "travel_time",
        "Mode": "mode",
        "Trips": "trips",
        "Year": "year",
        "Month": "month",
    },
    R.FARE_SCHEDULE: {
        "": "row_id",
        "Year_Month": "year",
        "Card Type": "card_type",
        "Travel Mode": "travel_mode",
        "Distance Band": "distance_band",
        "Fare_nominal (Peak time)": "fare_nominal",
        "CPI": "cpi",
        "Fare_real (Peaktime)": "fare_real",
        "weekday-cap": "weekday_cap",
        "weekly-cap": "weekly_cap",
    },
    R.HOLIDAY_CALENDAR: {"DAY": "day_text", "SIGNIFICANCE": "holiday_name"},
}


#: A whole number, which spreadsheets may have written with a decimal point.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
#: Columns that the feeds hold as text, but whose cells must be whole numbers or times of day.
TEXT_CHECKS = {
    R.HOURLY_COUNTS: {
        "travel_time": ("a time", lambda cell: cell.rlike(CLOCK_TIME)),
        "trips": ("a whole number", lambda cell: cell.rlike(WHOLE_NUMBER)),
    }
}


def _typed(cell: Column, kind: T.DataType) -> Column:
    """The cell as ``kind``, NULL if it can't be read as one."""
    if isinstance(kind, T.IntegralType):
        return F.when(cell.rlike(WHOLE_NUMBER), F.regexp_replace(cell, r"\..*", "").try_cast(kind))
    return cell.try_cast(kind)


def read_csv_feed(
    spark: SparkSession, path: str, name: str, line_breaks: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the feed ``name`` delivered as CSV at ``path``.

    Rows have the feed's declared columns and types; columns the CSV layout
    lacks, and empty cells, are NULL.  Text keeps its length and padding.
    Rejects are all text, with the first column that failed in ``reason``."""
    text = R.read_csv_text(spark, path, HEADERS[name], line_breaks)
    declared = T.StructType.fromDDL(R.FEED_SCHEMAS[name]).fields
    checked = TEXT_CHECKS.get(name, {})
    rules, columns = [], []
    for f in declared:
        if f.name not in text.columns:
            columns.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        cell = F.nullif(F.trim(f.name), F.lit(""))
        if f.dataType != T.StringType():
            value = _typed(cell, f.dataType)
            rules.append((f"{f.name} is not {f.dataType.simpleString()}", cell.isNull() | value.isNotNull()))
        else:
            value = F.nullif(F.col(f.name), F.lit(""))
            if f.name in checked:
                wanted, holds = checked[f.name]
                rules.append((f"{f.name} is not {wanted}", cell.isNull() | holds(cell)))
        columns.append(value.alias(f.name))
    good, bad = split_rejects(text, rules)
    return good.select(columns), bad


def import_source_files(spark: SparkSession, files: dict[str, str], output: str) -> DataFrame:
    """Write each CSV feed of ``files`` (feed name to path) as a typed table, and its unreadable records apart.

    Tables go to ``<output>/<feed>`` and records with a cell of the wrong type,
    as delivered and with the reason, to ``<output>/<feed>_rejects``; a rerun
    replaces both.  Headers are checked before anything is written.  Returns
    how many records of each feed were read, accepted and rejected."""
    feeds = {name: read_csv_feed(spark, path, name, line_breaks=True) for name, path in files.items()}
    counts = []
    for name, parts in feeds.items():
        sizes = []
        for part, path in zip(parts, (f"{output}/{name}", f"{output}/{name}_rejects"), strict=True):
            sinks.save_table(part, path)
            sizes.append(sinks.read_table(spark, path).agg(F.count("*")).scalar())
        accepted, rejected = sizes
        counts.append(
            spark.range(1).select(
                F.lit(name).alias("feed"), (accepted + rejected).alias("rows_read"), accepted.alias("accepted"), rejected.alias("rejected")
            )
        )
    return reduce(DataFrame.unionByName, counts)
