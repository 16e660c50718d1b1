"""Comparisons across time periods: seasonal profiles, base-period gaps,
previous-period changes and two-period changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.numeric import safe_ratio


def period_totals(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Sum of ``value`` per ``keys``; NULL values add nothing, and a group of
    only NULLs sums to NULL."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def seasonal_profile(
    df: DataFrame,
    cycle: list[str],
    season: list[str],
    value: str,
    *,
    total_name: str = "period_total",
) -> DataFrame:
    """Totals per cycle and season, then per season their mean, maximum,
    minimum and the number of cycles present.  Missing cycles are absent,
    not zeros.  Output columns: season keys, avg_total, max_total,
    min_total, cycles."""
    totals = period_totals(df, cycle + season, value, total_name)
    return totals.groupBy(*season).agg(
        F.avg(total_name).alias("avg_total"),
        F.max(total_name).alias("max_total"),
        F.min(total_name).alias("min_total"),
        F.count(F.lit(1)).alias("cycles"),
    )


def baseline_gap(
    totals: DataFrame,
    keys: list[str],
    period: str,
    value: str,
    base,
    *,
    base_name: str = "base_value",
    gap_name: str = "gap",
) -> DataFrame:
    """Each period's ``value`` beside the same keys' value in the base
    period, and their difference.  Keys with no base-period row (or NULL
    keys) drop out, as in an inner join.

    The base value comes from a window over the keys of the (small)
    period totals, so the input is scanned once instead of once more for
    the base slice."""
    w = Window.partitionBy(*keys)
    is_base = F.col(period) == F.lit(base)
    return (
        totals.withColumn("_base_rows", F.count(F.when(is_base, F.lit(1))).over(w))
        .withColumn(base_name, F.max(F.when(is_base, F.col(value))).over(w))
        .where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.col("_base_rows") > 0))
        .drop("_base_rows")
        .withColumn(gap_name, F.col(value) - F.col(base_name))
    )


def previous_period(
    totals: DataFrame, keys: list[str], period: str, value: str, name: str = "previous"
) -> DataFrame:
    """Adds the same keys' ``value`` for period - 1 (NULL when that period
    has no row).  A range frame on the period, not the previous row, so a
    gap year gives NULL instead of an older year's value."""
    w = Window.partitionBy(*keys).orderBy(F.col(period)).rangeBetween(-1, -1)
    return totals.withColumn(name, F.sum(value).over(w))


def two_period_aggregates(
    df: DataFrame,
    keys: list[str],
    period: str,
    before,
    after,
    aggregates: dict[str, tuple[str, Column]],
) -> DataFrame:
    """Per ``keys``, aggregates of each of two periods in one pass, keeping
    keys present in both.  ``aggregates`` maps an output prefix to
    (aggregate name, value column); outputs are ``<prefix>_before`` and
    ``<prefix>_after``.  One scan and one shuffle, instead of a join of two
    separate aggregates."""
    p = F.col(period)
    exprs = [
        F.count(F.when(p == before, F.lit(1))).alias("_rows_before"),
        F.count(F.when(p == after, F.lit(1))).alias("_rows_after"),
    ]
    for prefix, (fn, col) in aggregates.items():
        agg = getattr(F, fn)
        exprs.append(agg(F.when(p == before, col)).alias(f"{prefix}_before"))
        exprs.append(agg(F.when(p == after, col)).alias(f"{prefix}_after"))
    return (
        df.where(p.isin(before, after))
        .groupBy(*keys)
        .agg(*exprs)
        .where((F.col("_rows_before") > 0) & (F.col("_rows_after") > 0))
        .drop("_rows_before", "_rows_after")
    )


def relative_change(before: Column, after: Column) -> Column:
    """(after - before) / before; NULL on a zero or NULL base."""
    return safe_ratio(after - before, before)
