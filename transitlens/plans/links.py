"""Keys that one table refers to and another lacks.

Reports that join the tables lose or misplace the rows behind such keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions import labels as L


#: Reporting units and stations to sites, sites and profiles to surveyed areas, trips to fares.
LINKS = ("unit", "station", "site_area", "profile_area", "fare")


def paid_fare(card: Column) -> Column:
    """The card type whose fare a trip pays: bank cards pay the adult fare."""
    return F.when(card == L.CONTACTLESS_CARD, "Adult").otherwise(card)


def _link(name: str, referring: DataFrame, keys: list[Column], known: DataFrame) -> DataFrame:
    """One row per key of ``referring``: its parts as text, its rows, and whether ``known`` has it.

    ``known`` has as many columns as there are keys.  Rows are counted before
    the join and known keys are distinct, so no row counts twice."""
    names = [f"k{i}" for i in range(len(keys))]
    counted = referring.select(*(k.alias(n) for k, n in zip(keys, names, strict=True))).groupBy(*names)
    held = known.toDF(*names).distinct().withColumn("matched", F.lit(True))
    return counted.agg(F.count("*").alias("rows")).join(held, names, "left").select(
        F.lit(name).alias("link"),
        F.array(*(F.col(n).cast("string") for n in names)).alias("key"),
        "rows",
        F.coalesce("matched", F.lit(False)).alias("matched"),
    )


def table_keys(
    trips: DataFrame, hourly: DataFrame, register: DataFrame, survey: DataFrame, profiles: DataFrame, fares: DataFrame
) -> DataFrame:
    """Every key of each link between the tables: ``link``, ``key``, ``rows`` and ``matched``.

    ``trips`` and ``fares`` have canonical labels; ``hourly`` holds every
    delivered row."""
    sites = register.select("site_code")
    fare = [F.col("year"), F.col("travel_mode"), paid_fare(F.col("card_type"))]
    links = [
        (trips, [F.col("reporting_unit")], sites),
        (hourly, [F.col("station_code")], sites),
        (register, [F.col("lga_id")], survey.select("lga_id")),
        (profiles, [L.strip("lga_name")], survey.select(L.strip("lga_name"))),
        (trips, fare, fares.select("year", "travel_mode", paid_fare(F.col("card_type")))),
    ]
    return reduce(DataFrame.unionByName, (_link(name, *parts) for name, parts in zip(LINKS, links, strict=True)))


def _full() -> Column:
    return ~F.exists("key", lambda part: part.isNull())


def unmatched_keys(keys: DataFrame) -> DataFrame:
    """Every full key that the other table lacks, with its link and number of rows."""
    return keys.where(~F.col("matched") & _full()).select("link", "key", "rows")


def link_summary(keys: DataFrame) -> DataFrame:
    """One row per link: its rows and keys, and those that find no match.

    A link whose referring table is empty has a row of zeros."""

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("rows"))), F.lit(0))

    lacking = _full() & ~F.col("matched")
    every = keys.sparkSession.createDataFrame([(name,) for name in LINKS], "link string")
    return every.join(keys, "link", "left").groupBy("link").agg(
        rows(F.lit(True)).alias("rows"),
        rows(~_full()).alias("null_rows"),
        rows(lacking).alias("unmatched_rows"),
        F.count_if(_full()).alias("keys"),
        F.count_if(lacking).alias("unmatched_keys"),
    )
