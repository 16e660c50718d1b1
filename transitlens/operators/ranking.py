"""Arg-max per group without a sort or a window over the whole group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def earliest_argmax(value: Column | str, position: Column | str) -> Column:
    """Struct (value, position) of the row with the largest ``value``; on
    ties the smallest ``position``.  An ordinary aggregate, so it combines
    map-side like ``max``."""
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(position) if isinstance(position, str) else position
    best = F.max(F.struct(v.alias("value"), (-p).alias("neg_position")))
    return F.struct(best["value"].alias("value"), (-best["neg_position"]).alias("position"))
