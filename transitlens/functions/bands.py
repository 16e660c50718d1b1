"""Threshold bands and calendar labels used by the reports.

Each label is an ordered rule list: the first rule that holds wins and a
NULL input falls through to the default.  Values are the labels the reports
publish, with their original wording.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.functions.labels import as_column

# Pandemic eras by year: (first year, last year or None for open-ended, label).
ERAS = ((2019, 2021, "COVID"), (2022, 2023, "Recovery"), (2024, None, "Post-COVID"))
ERA_DEFAULT = "Pre-COVID"

# School-term seasons by month name.
SEASONS = (
    (("December", "January"), "Summer-break"),
    (("March", "April"), "Autumn-peak"),
    (("July",), "Winter-break"),
    (("September", "October"), "Spring-peak"),
)
SEASON_DEFAULT = "no special term"

# Satisfaction performance by mean score: (lower bound inclusive, label).
PERFORMANCE = ((0.90, "STRONG"), (0.75, "ACCEPTABLE"), (0.60, "WEAK"))
PERFORMANCE_DEFAULT = "CRITICAL GAP"

# Transit-use bands by share of residents (a fraction): (lower bound, label).
USAGE_BANDS = ((0.25, "Highly used"), (0.15, "Moderately used"), (0.10, "Lightly used"))
USAGE_DEFAULT = "personal-vehicle-dependent"

# Direction of a relative change in mode share.
DIRECTION_DOUBLING = "doublely increased"
DIRECTION_DIPPING = "dipping"
DIRECTION_FLAT = "no change"
DIRECTION_DEFAULT = "slightly increased"

# Recovery of a period total against its base period.
RECOVERY_FLAT = "Remaining"
RECOVERY_UP = "Recovered"
RECOVERY_DEFAULT = "Loss"

# Transit-against-car verdicts.
VERDICT_PT_FASTER = "pt faster"
VERDICT_STILL_PT = "pt later 10 mins - still choose pt"
VERDICT_CAR = "car prefer"
VERDICT_GAP = "noticeable gap - pt not preferred"
VERDICT_DEFAULT = "unnotice"


def threshold_band(value: Column | str, cuts, default: str) -> Column:
    """Labels ``value`` by the first inclusive lower bound it reaches."""
    v = as_column(value)
    expr = None
    for bound, label in cuts:
        cond = v >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def era(year: Column | str = "year", eras=ERAS, default: str = ERA_DEFAULT) -> Column:
    y = as_column(year)
    expr = None
    for lo, hi, label in eras:
        cond = y >= lo if hi is None else y.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def season(month_name: Column | str = "month", seasons=SEASONS, default: str = SEASON_DEFAULT) -> Column:
    m = as_column(month_name)
    expr = None
    for months, label in seasons:
        cond = m.isin(list(months))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def performance(mean_score: Column | str) -> Column:
    return threshold_band(mean_score, PERFORMANCE, PERFORMANCE_DEFAULT)


def usage_band(share: Column | str) -> Column:
    return threshold_band(share, USAGE_BANDS, USAGE_DEFAULT)


def recovery(gap: Column | str) -> Column:
    g = as_column(gap)
    return F.when(g == 0, RECOVERY_FLAT).when(g > 0, RECOVERY_UP).otherwise(RECOVERY_DEFAULT)


def direction(change: Column | str) -> Column:
    """Label of an unrounded relative change (0.5 means +50%)."""
    c = as_column(change)
    return (
        F.when(c >= 0.5, DIRECTION_DOUBLING)
        .when(c < 0, DIRECTION_DIPPING)
        .when(c == 0, DIRECTION_FLAT)
        .otherwise(DIRECTION_DEFAULT)
    )


def verdict(penalty: Column | str, transit_share: Column | str) -> Column:
    """Transit against car from the unrounded time penalty (minutes) and the
    transit mode share (0-100)."""
    p, s = as_column(penalty), as_column(transit_share)
    return (
        F.when(p < 0, VERDICT_PT_FASTER)
        .when((p >= 10) & (s > 10), VERDICT_STILL_PT)
        .when((p > 15) & (s < 8), VERDICT_CAR)
        .when(p > 10, VERDICT_GAP)
        .otherwise(VERDICT_DEFAULT)
    )
