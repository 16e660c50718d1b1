"""The star schema behind the dashboards on ridership, hourly counts and the area survey.

Four dimensions (month, mode, card, area) and three facts are written as
versioned tables.  Facts hold the dimensions' surrogate keys.  A rerun replaces
every table, and a value that a dimension already has keeps its key, so
bookmarks and extracts that store keys stay valid.  Key 0 of each dimension is
its 'unknown' row; facts without a value refer to it, so no trip is lost in a
join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.functions import labels as L
from transitlens.sources import sinks
from transitlens.streaming import versions

UNKNOWN = 0
#: New values are numbered within this many groups, in as many tasks at most.
NUMBERING_GROUPS = 64

#: Key and value columns of each dimension.
DIMENSIONS = {
    "dim_month": ("month_key", ("year", "month_num")),
    "dim_mode": ("mode_key", ("travel_mode",)),
    "dim_card": ("card_key", ("card_type",)),
    "dim_area": ("area_key", ("lga_id",)),
}
#: The dimensions each fact refers to.
FACTS = {
    "fact_ridership": ("dim_month", "dim_mode", "dim_card"),
    "fact_hourly": ("dim_month", "dim_mode"),
    "fact_area_survey": ("dim_area",),
}


def extended(known: DataFrame | None, values: DataFrame, key: str) -> DataFrame:
    """A dimension of ``key`` and the columns of ``values``, plus the unknown row.

    Values of ``known``, an earlier state of the dimension, keep their keys.
    New ones are numbered group by group after the highest key of their group,
    so that no task sorts them all."""
    columns = values.columns
    values = values.dropna().distinct()
    group = F.pmod(F.xxhash64(*columns), F.lit(NUMBERING_GROUPS)) + 1
    unknown = values.sparkSession.range(1).select(
        F.lit(UNKNOWN).cast("long").alias(key), *(F.lit(None).cast(values.schema[c].dataType).alias(c) for c in columns)
    )
    kept = unknown if known is None else known.select(key, *columns)
    new = values.join(kept, columns, "left_anti").withColumn("_group", group)
    last = kept.where(F.col(key) != UNKNOWN).groupBy(((F.col(key) - 1) % NUMBERING_GROUPS + 1).alias("_group"))
    last = last.agg(F.max(F.floor((F.col(key) - 1) / NUMBERING_GROUPS)).alias("_last"))
    turn = F.row_number().over(Window.partitionBy("_group").orderBy(*columns))
    place = F.coalesce("_last", F.lit(-1)) + turn
    numbered = new.join(last, "_group", "left").select(
        (place * NUMBERING_GROUPS + F.col("_group")).cast("long").alias(key), *columns
    )
    return kept.unionByName(numbered)


def _with_keys(rows: DataFrame, tables: dict[str, DataFrame], dimensions: tuple[str, ...]) -> DataFrame:
    """Replace the value columns of ``dimensions`` by their keys.

    Rows lacking part of a value get the unknown key.  A value that its
    dimension lacks would get a NULL, which the check then reports."""
    for name in dimensions:
        key, columns = DIMENSIONS[name]
        missing: Column = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in columns))
        found = tables[name].where(F.col(key) != UNKNOWN).withColumnRenamed(key, "_key")
        rows = rows.join(found, list(columns), "left").withColumn(key, F.when(missing, UNKNOWN).otherwise(F.col("_key")))
        rows = rows.drop("_key", *columns)
    return rows


def _summed(rows: DataFrame, value: str, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum(value).alias(value))


def fact_tables(trips: DataFrame, hourly: DataFrame, survey: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three facts.  Trips and passengers are summed by label first, so the joins see few rows."""
    ridership = _summed(trips, "trips", ["year", "month_num", "travel_mode", "card_type"])
    passengers = _summed(hourly, "passenger_count", ["year", "month_num", "travel_mode", "hour"])
    ridership = _with_keys(ridership, tables, FACTS["fact_ridership"])
    passengers = _with_keys(passengers, tables, FACTS["fact_hourly"])
    return {
        # Different incomplete dates share the unknown month, so rows are summed once more.
        "fact_ridership": _summed(ridership, "trips", ["month_key", "mode_key", "card_key"]),
        "fact_hourly": _summed(passengers, "passenger_count", ["month_key", "mode_key", "hour"]),
        "fact_area_survey": _with_keys(survey, tables, FACTS["fact_area_survey"]),
    }


def unmatched_rows(fact: DataFrame, tables: dict[str, DataFrame], dimensions: tuple[str, ...]) -> DataFrame:
    """One row: the fact's ``rows``, and those with a key that its dimension lacks as ``unmatched``."""
    keys = [DIMENSIONS[name][0] for name in dimensions]
    counted = fact.groupBy(*keys).agg(F.count("*").alias("rows"))
    for name, key in zip(dimensions, keys, strict=True):
        counted = counted.join(tables[name].select(key, F.lit(True).alias(f"has_{key}")), key, "left")
    complete = reduce(lambda a, b: a & b, (F.col(f"has_{key}").isNotNull() for key in keys))
    return counted.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(~complete, F.col("rows"))), F.lit(0)).alias("unmatched"),
    )


def build_star_schema(spark: SparkSession, trips: DataFrame, hourly: DataFrame, survey: DataFrame, output: str) -> DataFrame:
    """Write the star schema under ``output`` and return each table's rows and unresolved keys.

    ``trips`` is the typed ridership table, ``hourly`` the accepted counts and
    ``survey`` the typed area survey."""
    hourly = hourly.withColumn("month_num", L.month_number("month"))
    months, modes = ["year", "month_num"], ["travel_mode"]
    values = {
        "dim_month": trips.select(*months).distinct().unionByName(hourly.select(*months).distinct()),
        "dim_mode": trips.select(*modes).distinct().unionByName(hourly.select(*modes).distinct()),
        "dim_card": trips.select("card_type"),
        "dim_area": survey.select("lga_id"),
    }

    def stored(name: str, table: DataFrame) -> DataFrame:
        sinks.save_table(table, f"{output}/{name}")
        return sinks.read_table(spark, f"{output}/{name}")

    tables = {}
    for name, (key, _) in DIMENSIONS.items():
        path = f"{output}/{name}"
        known = versions.latest(spark, path) if versions.committed_versions(spark, path) else None
        tables[name] = stored(name, extended(known, values[name], key))
    facts = {name: stored(name, fact) for name, fact in fact_tables(trips, hourly, survey, tables).items()}
    counts = [
        table.agg(F.count("*").alias("rows"), F.lit(0).cast("long").alias("unmatched")).select(F.lit(n).alias("table_name"), "*")
        for n, table in tables.items()
    ]
    counts += [unmatched_rows(fact, tables, FACTS[n]).select(F.lit(n).alias("table_name"), "*") for n, fact in facts.items()]
    return reduce(DataFrame.unionByName, counts)
