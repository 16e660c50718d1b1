"""Mergeable sketches for approximate distinct counts and quantiles.

Both are partial aggregates: each task builds a small sketch, and only the
sketches cross the shuffle, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HLL with 2^12 registers: about 1.6% relative standard error, so within 5%
# with probability above 0.95.  Small cardinalities are kept as exact
# coupon lists inside the sketch, so counts below a few hundred are exact.
HLL_LG_K = 12

# Rank accuracy of the quantile sketch: rank error at most 1/ACCURACY of
# the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles(c: Column | str, probabilities: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, probabilities, accuracy)
