"""Shares of a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.numeric import percent_of, safe_ratio


def grand_total(df: DataFrame, value: str, name: str = "grand_total") -> DataFrame:
    """One row holding the sum of ``value`` over ``df``."""
    return df.agg(F.sum(value).alias(name))


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Adds the columns of a one-row frame (a global aggregate) to every
    row as scalar subqueries: Spark computes the aggregate once, merges the
    columns into one subquery and substitutes the values, so no join or
    shuffle touches ``df``."""
    return df.withColumns({c: total.select(c).scalar() for c in total.columns})


def share_of_total(
    df: DataFrame,
    keys: list[str],
    value: str,
    *,
    total_name: str = "total",
    share_name: str = "share_pct",
    places: int = 2,
    scope: DataFrame | None = None,
    within: list[str] | None = None,
) -> DataFrame:
    """Sum of ``value`` per ``keys`` and its percentage of a denominator.

    The denominator is, in order of precedence: the group's parent total
    when ``within`` names parent keys; the sum over ``scope`` when given
    (e.g. the unfiltered table); otherwise the sum over ``df`` itself.
    Partial aggregation runs before the shuffle, so a hot key costs no more
    than any other."""
    grouped = df.groupBy(*keys).agg(F.sum(value).alias(total_name))
    if within:
        parent = F.sum(total_name).over(Window.partitionBy(*within))
        return grouped.withColumn(share_name, percent_of(F.col(total_name), parent, places))
    base = grand_total(scope if scope is not None else df, value, "_denominator")
    return (
        attach_total(grouped, base)
        .withColumn(share_name, percent_of(F.col(total_name), F.col("_denominator"), places))
        .drop("_denominator")
    )


def conditional_sum(cond: Column, value: str) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 when none do."""
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0.0))


def subset_ratio(
    df: DataFrame,
    keys: list[str],
    value: str,
    cond: Column,
    *,
    part_name: str = "part",
    total_name: str = "total",
    ratio_name: str = "ratio",
    places: int = 3,
) -> DataFrame:
    """Subset total, group total and their ratio in one aggregation pass."""
    return (
        df.groupBy(*keys)
        .agg(conditional_sum(cond, value).alias(part_name), F.sum(value).alias(total_name))
        .withColumn(
            ratio_name,
            F.round(safe_ratio(F.col(part_name), F.col(total_name)), places),
        )
    )


def share_of_kept(
    df: DataFrame,
    keys: list[str],
    value: str,
    keep: Column,
    *,
    total_name: str = "total",
    share_name: str = "share_pct",
    places: int = 2,
    whole_table: bool = True,
) -> DataFrame:
    """Sum of ``value`` over rows where ``keep`` holds, per ``keys`` having
    such rows, and its percentage of either every row's total
    (``whole_table``) or the kept rows' total.

    One scan and one aggregation: each group carries both its kept sum and
    its full sum, and the denominator is a global sum over that small
    grouped result, which the plan computes once and broadcasts as a
    single row."""
    grouped = df.groupBy(*keys).agg(
        F.sum(F.when(keep, F.col(value))).alias(total_name),
        F.count(F.when(keep, F.lit(1))).alias("_kept_rows"),
        F.sum(value).alias("_all_rows"),
    )
    base = grouped.agg(F.sum("_all_rows" if whole_table else total_name).alias("_denominator"))
    return (
        attach_total(grouped.where(F.col("_kept_rows") > 0), base)
        .withColumn(share_name, percent_of(F.col(total_name), F.col("_denominator"), places))
        .drop("_kept_rows", "_all_rows", "_denominator")
    )
