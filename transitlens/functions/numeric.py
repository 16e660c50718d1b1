"""Exact arithmetic helpers.

Money and shares are compared against thresholds and floored, so binary
floating point is avoided where a result is rounded or floored: amounts are
turned into whole units (cents, hundredths) and divided as integers.
All helpers are plain Column expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.functions.labels import as_column


def round_half_up(c: Column | str, places: int) -> Column:
    """Rounds half away from zero (Spark's ``round``)."""
    return F.round(as_column(c), places)


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Rounds half away from zero to ``scale`` places and stores as decimal."""
    return F.round(as_column(c), scale).cast(f"decimal({precision},{scale})")


def scaled_units(c: Column | str, scale: int = 2) -> Column:
    """Decimal amount as a whole number of 10^-scale units (cents for 2)."""
    return (as_column(c) * F.lit(10**scale)).cast("long")


def div_floor(n: Column, d: Column) -> Column:
    """floor(n / d) for integral ``n`` and ``d``, exact over the 64-bit
    range; NULL when ``d`` is 0 or either side is NULL."""
    num = F.when(d < 0, -n).otherwise(n).cast("long")
    den = F.abs(d).cast("long")
    den = F.when(den > 0, den)
    down = F.when(num % den < 0, F.lit(1)).otherwise(F.lit(0))
    return F.call_function("div", num, den) - down


def div_round_half_up(n: Column, d: Column) -> Column:
    """round(n / d) half away from zero for integral ``n`` and ``d``;
    NULL when ``d`` is 0 or either side is NULL."""
    an, ad = F.abs(n).cast("long"), F.abs(d).cast("long")
    magnitude = div_floor(an * 2 + ad, ad * 2)
    negative = (n < 0) != (d < 0)
    return F.when(negative & (an != 0), -magnitude).otherwise(magnitude)


def ratio_rounded(n: Column, d: Column, places: int, precision: int = 38) -> Column:
    """Exact n / d for integral inputs, rounded half away from zero to
    ``places`` decimals, as decimal(precision, places)."""
    q = div_round_half_up(n * F.lit(10**places), d)
    return (q.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal({precision},{places})")


def safe_ratio(n: Column, d: Column) -> Column:
    """n / d, NULL on a zero or NULL divisor (never an error)."""
    return F.try_divide(n, F.when(d != 0, d))


def millions(total: Column, places: int) -> Column:
    """A sum of whole trips in millions, rounded half away from zero on the
    exact decimal value, as a double."""
    exact = total.cast("decimal(38,0)") / F.lit(1_000_000)
    return F.round(exact, places).cast("double")


def percent_of(part: Column, whole: Column, places: int) -> Column:
    """100 × part / whole rounded half away from zero; NULL when whole is 0
    or NULL.  Computed in decimals, so integral counts round exactly."""
    p = part.cast("decimal(20,0)") * F.lit(100)
    w = whole.cast("decimal(20,0)")
    return F.round(F.try_divide(p, F.when(w != 0, w)), places).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of a decimal column as a double: the exact decimal sum divided
    by the count (``avg`` on decimals stops at the input scale + 4)."""
    col = as_column(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def mean_of_fractions(value: Column | str) -> Column:
    """The mean of fractions with up to 16 decimal places, summed as
    decimals: it doesn't depend on the order of rows, and a mean that equals
    a threshold reaches it."""
    return F.avg(as_column(value).try_cast("decimal(28,16)"))
