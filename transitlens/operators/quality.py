"""Splitting rows that break type or value rules from rows that pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is not true (a NULL
    condition fails), or NULL when every rule holds."""
    expr = F.lit(None).cast("string") if not rules else None
    for reason, ok in rules:
        bad = ~F.coalesce(ok, F.lit(False))
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr


def split_rejects(df: DataFrame, rules: list[tuple[str, Column]], reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(good, bad): rows passing every rule, and the others with the first
    failed rule's name in ``reason``.  Both come from one labelled frame,
    so together they hold every input row exactly once."""
    checked = df.withColumn(reason, first_failure(rules))
    return checked.where(F.col(reason).isNull()).drop(reason), checked.where(F.col(reason).isNotNull())
