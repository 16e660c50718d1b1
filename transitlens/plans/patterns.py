"""Patterns across local areas: what goes with low transit use, and which areas are alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.labels import SURVEY_CAR, SURVEY_TRANSIT, strip
from transitlens.functions.numeric import exact_mean, safe_ratio
from transitlens.operators.clustering import k_means, nearest
from transitlens.operators.regression import least_squares

PREDICTORS = ["time_gap", "distance_gap", "cbd_distance"]


def choice_observations(survey: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per year and area: transit's share, how much slower and longer its trips are than car trips, and remoteness.

    ``profiles`` is the area profile as delivered.  An average time of 0 stands
    for a missing one."""
    minutes = F.when(F.col("trip_avg_time") != 0, F.col("trip_avg_time"))

    def mean(mode, value):
        return exact_mean(F.when(F.col("travel_mode") == mode, value))

    distance = F.col("trip_avg_distance")
    sides = survey.where(F.col("travel_mode").isin(SURVEY_TRANSIT, SURVEY_CAR)).groupBy("year", "lga_name")
    sides = sides.agg(
        mean(SURVEY_TRANSIT, F.col("mode_share")).alias("transit_share"),
        (mean(SURVEY_TRANSIT, minutes) - mean(SURVEY_CAR, minutes)).alias("time_gap"),
        (mean(SURVEY_TRANSIT, distance) - mean(SURVEY_CAR, distance)).alias("distance_gap"),
    )
    centre = profiles.groupBy(strip("lga_name").alias("lga_name")).agg(F.avg("cbd_distance").alias("cbd_distance"))
    return sides.join(centre, "lga_name")


def transit_choice_drivers(survey: DataFrame, profiles: DataFrame) -> DataFrame:
    """How transit's share changes with slower trips, longer trips and distance from the centre.

    One row per term of a linear model fitted over all areas and years."""
    fit = least_squares(choice_observations(survey, profiles), "transit_share", PREDICTORS)
    rows = [(term, *estimate, fit.observations, fit.r_squared) for term, estimate in fit.terms.items()]
    return survey.sparkSession.createDataFrame(
        rows, "term string, coefficient double, std_error double, observations long, r_squared double"
    )


#: Surveyed modes whose shares make up an area's travel habits; transit and driving come first.
HABITS = (SURVEY_TRANSIT, SURVEY_CAR, "vehicle passenger", "walk only", "bicycle")
#: Shares are compared in whole steps of this part of a percent.
SHARE_UNITS = 1_000_000_000


def travel_habits(survey: DataFrame) -> DataFrame:
    """``lga_id`` and ``point``, its mean share of each mode in :data:`HABITS` in whole units."""
    shares = [F.coalesce(exact_mean(F.when(F.col("travel_mode") == m, F.col("mode_share"))), F.lit(0.0)) for m in HABITS]
    units = F.array(*(F.round(share * SHARE_UNITS).cast("long") for share in shares))
    return survey.groupBy("lga_id").agg(units.alias("point"))


def area_travel_segments(habits: DataFrame, k: int = 4) -> DataFrame:
    """Areas in ``k`` segments with similar travel habits, numbered by falling transit share.

    ``habits`` is a stored result of :func:`travel_habits`."""
    centres = sorted(k_means(habits, k), reverse=True)
    if not centres:
        centres = [[0.0] * len(HABITS)]
    centre = F.from_json(F.lit(str(centres)), "array<array<double>>")
    placed = habits.withColumn("near", nearest(F.col("point"), centre))
    shares = F.transform("point", lambda x: x / SHARE_UNITS)
    return placed.select(
        "lga_id",
        F.col("near.segment").cast("int").alias("segment"),
        shares[0].alias("pt_share"),
        shares[1].alias("car_share"),
        (F.sqrt("near.gap") / SHARE_UNITS).alias("distance"),
    )


#: Half the width of the ring, in km, within which areas are equally far from the centre.
PEER_DISTANCE = 5


def area_usage_against_peers(areas: DataFrame, distance: int = PEER_DISTANCE) -> DataFrame:
    """Each area's transit use against that of others about as far from the centre.

    ``areas`` is the typed area profile.  Peers are never paired: usage is
    summed per year and hundredth of a kilometre, and a sliding window over
    these sums, less the area's own, gives every row its peers' total.  The
    number of sums is bounded by the distance column's precision."""
    place = (F.col("cbd_distance") * 100).cast("int")
    rows = areas.withColumn("place", place)
    names = rows.where("place is not null").groupBy("year", "lga_name", "place")
    names = names.agg(F.count("usage_share").alias("n"), F.coalesce(F.sum("usage_share"), F.lit(0)).alias("usage"))
    places = names.groupBy("year", "place").agg(F.sum("n").alias("n"), F.sum("usage").alias("usage"))

    def in_reach(sums: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        ring = Window.partitionBy(*keys).orderBy("place").rangeBetween(-100 * distance, 100 * distance)
        reached = [F.sum(c).over(ring).alias(f"{prefix}_{c}") for c in ("n", "usage")]
        return sums.select(*keys, "place", *reached)

    around = in_reach(places, ["year"], "all")
    own = in_reach(names, ["year", "lga_name"], "own").join(around, ["year", "place"])
    others = own.select(
        "year", "lga_name", "place", (F.col("all_n") - F.col("own_n")).alias("peers"), (F.col("all_usage") - F.col("own_usage")).alias("usage")
    )
    joined = rows.join(others, ["year", "lga_name", "place"], "left")
    peer_usage = safe_ratio(F.col("usage").cast("double"), F.col("peers"))
    return joined.select(
        "record_id",
        "year",
        "lga_name",
        "cbd_distance",
        "usage_share",
        F.coalesce("peers", F.lit(0)).cast("long").alias("peers"),
        peer_usage.alias("peer_usage"),
        safe_ratio(F.col("usage_share").cast("double"), peer_usage).alias("usage_ratio"),
    )
