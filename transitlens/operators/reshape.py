"""Reshaping between wide and long layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_columns(
    df: DataFrame,
    ids: list[str],
    columns: dict[str, str],
    name: str,
    value: str,
    keep_nulls: bool = False,
) -> DataFrame:
    """One row per id row and listed column.  ``columns`` maps a wide
    column to the label it becomes in ``name``; NULL cells are dropped
    unless ``keep_nulls``.  A narrow, per-row transform (no shuffle)."""
    long = df.select(
        *ids,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(label).alias(name), F.col(f"`{col}`").alias(value))
                    for col, label in columns.items()
                ]
            )
        ).alias("_cell"),
    ).select(*ids, "_cell.*")
    return long if keep_nulls else long.where(F.col(value).isNotNull())


def pivot_sum(
    df: DataFrame, ids: list[str], on: str, values: list[str], value: str
) -> DataFrame:
    """Wide grid: one row per ``ids`` and one column per listed value of
    ``on`` holding the sum of ``value``; NULL where a value has no rows."""
    return df.groupBy(*ids).agg(
        *[F.sum(F.when(F.col(on) == F.lit(v), F.col(value))).alias(v) for v in values]
    )
