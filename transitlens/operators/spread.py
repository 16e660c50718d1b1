"""Score spread: mean, best and worst, and the gap between rounded extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.numeric import mean_of_fractions


def score_spread(df: DataFrame, keys: list[str], value: str, places: int = 2) -> DataFrame:
    """Per ``keys``: avg_score, best_score, worst_score (each rounded half
    away from zero) and score_gap, the difference of the rounded extremes,
    rounded again.  NULL values are skipped."""
    best = F.round(F.max(value), places)
    worst = F.round(F.min(value), places)
    return (
        df.groupBy(*keys)
        .agg(
            F.round(mean_of_fractions(value), places).cast("double").alias("avg_score"),
            best.cast("decimal(20,10)").alias("best_score"),
            worst.cast("decimal(20,10)").alias("worst_score"),
        )
        .withColumn("score_gap", F.round(F.col("best_score") - F.col("worst_score"), places).cast("double"))
        .withColumn("best_score", F.col("best_score").cast("double"))
        .withColumn("worst_score", F.col("worst_score").cast("double"))
    )
