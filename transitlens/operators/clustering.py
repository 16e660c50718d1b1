"""k-means on whole-number coordinates, with the same result on every run.

Several starts are refined side by side: one aggregation per step moves the
centres of all of them, and only the centres come back to the caller.  A start
is drawn as k-means++ does, each centre with a chance in proportion to its
squared distance from the nearest one so far; the draws are hashes of the
points, so they don't depend on the order or the partitioning of rows.  Sums of
whole numbers don't either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centres = list[list[float]]

STARTS = 24
#: Steps that every start gets before the best one is refined alone.
TRIAL_STEPS = 6
MOST_STEPS = 300
#: Steps end when no centre moves by more than this many units.
LEAST_MOVE = 0.5


def _squared_distance(point: Column, centre: Column) -> Column:
    gaps = F.zip_with(point, centre, lambda a, b: (a - b) * (a - b))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)


def nearest(point: Column, centres: Column) -> Column:
    """Struct of ``gap``, the squared distance to the nearest centre, and ``segment``, its position."""
    gaps = F.transform(
        centres, lambda centre, k: F.struct(_squared_distance(point, centre).alias("gap"), k.alias("segment"))
    )
    return F.array_min(gaps)


def _as_column(values: list[Centres]) -> Column:
    """Nested centres as one constant."""
    return F.from_json(F.lit(str(values)), "array<array<array<double>>>")


def _for_each_start(points: DataFrame, starts: list[Centres]) -> DataFrame:
    """Every point with the centres of every start."""
    return points.select("point", F.posexplode(_as_column(starts)).alias("start", "centres"))


def draw_starts(points: DataFrame, k: int, starts: int) -> list[Centres]:
    """Up to ``k`` different points for each start."""
    chosen: list[Centres] = [[] for _ in range(starts)]
    for turn in range(k):
        chance = F.lit(1.0) if turn == 0 else nearest(F.col("point"), F.col("centres"))["gap"]
        # The smallest of -ln(u) / chance falls on a point with the wanted chance.
        draw = (F.pmod(F.xxhash64("point", "start", F.lit(turn)), F.lit(1 << 40)) + 1) / F.lit(float((1 << 40) + 1))
        drawn = _for_each_start(points, chosen).withColumn("chance", chance).where("chance > 0")
        first = F.min(F.struct((-F.log(draw) / F.col("chance")).alias("wait"), "point"))
        for row in drawn.groupBy("start").agg(first["point"].alias("point")).collect():
            chosen[row.start].append([float(x) for x in row.point])
    return chosen


def _step(points: DataFrame, starts: list[Centres]) -> tuple[list[Centres], list[float]]:
    """The means of all segments, and each start's sum of squared distances to the centres before.

    A segment that lost all its points moves to the point farthest from its centre."""
    dimensions = len(starts[0][0])
    placed = _for_each_start(points, starts).withColumn("near", nearest(F.col("point"), F.col("centres")))
    means = [(F.sum(F.col("point")[d]) / F.count("*")).alias(f"m{d}") for d in range(dimensions)]
    farthest = F.max(F.struct("near.gap", "point")).alias("far")
    found = placed.groupBy("start", "near.segment").agg(*means, F.sum("near.gap").alias("cost"), farthest).collect()
    moved, costs = [], []
    for number, centres in enumerate(starts):
        rows = {r.segment: r for r in found if r.start == number}
        spare = sorted((r.far for r in rows.values() if r.far.gap > 0), reverse=True)
        new = []
        for segment, centre in enumerate(centres):
            if segment in rows:
                new.append([rows[segment][f"m{d}"] for d in range(dimensions)])
            else:
                new.append([float(x) for x in spare.pop(0).point] if spare else centre)
        moved.append(new)
        costs.append(sum(r.cost for r in rows.values()))
    return moved, costs


def k_means(points: DataFrame, k: int, starts: int = STARTS) -> Centres:
    """The centres of at most ``k`` segments of the column ``point``, an array of whole numbers.

    With fewer than ``k`` different points, each is a centre.  An empty table
    has none.  Points should be stored: every step reads them."""
    tried = [c for c in draw_starts(points, k, starts) if c]
    if not tried:
        return []
    for _ in range(TRIAL_STEPS):
        tried, costs = _step(points, tried)
    best = [min(zip(costs, tried, strict=True))[1]]
    for _ in range(MOST_STEPS):
        before, (best, _) = best, _step(points, best)
        if all(abs(a - b) <= LEAST_MOVE for x, y in zip(before[0], best[0], strict=True) for a, b in zip(x, y, strict=True)):
            break
    return best[0]
