"""Properties checked on generated values against exact Python arithmetic."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlens.functions import labels as L
from transitlens.functions.numeric import div_floor, div_round_half_up

PAIRS = st.lists(
    st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
    min_size=1,
    max_size=200,
)


def half_away(q: Fraction) -> int:
    whole = abs(q.numerator) * 2 + q.denominator
    magnitude = whole // (2 * q.denominator)
    return -magnitude if q < 0 else magnitude


@settings(max_examples=15, deadline=None)
@given(PAIRS)
def test_integer_division_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        div_floor(F.col("n"), F.col("d")).alias("f"), div_round_half_up(F.col("n"), F.col("d")).alias("r")
    ).collect()
    for (n, d), row in zip(pairs, got):
        q = Fraction(n, d)
        assert row.f == n // d
        assert row.r == half_away(q)


def spellings(word):
    return st.tuples(
        st.lists(st.booleans(), min_size=len(word), max_size=len(word)),
        st.sampled_from(["", " ", "  ", "\t", "\r"]),
        st.sampled_from(["", " ", "\r", " \r\n"]),
    ).map(lambda t: t[1] + "".join(c.upper() if up else c.lower() for c, up in zip(word, t[0])) + t[2])


VOCABULARIES = (L.RIDERSHIP_MODES, L.ALL_CARDS, L.MONTH_NAMES)


@settings(max_examples=10, deadline=None)
@given(st.sampled_from(VOCABULARIES).flatmap(
    lambda v: st.tuples(st.just(v), st.lists(st.sampled_from(v).flatmap(lambda w: st.tuples(st.just(w), spellings(w))), min_size=1, max_size=40))
))
def test_case_and_padding_never_change_the_label(spark, drawn):
    vocabulary, cases = drawn
    df = spark.createDataFrame([(raw,) for _, raw in cases], "raw string")
    got = [r.c for r in df.select(L.canonical("raw", vocabulary).alias("c")).collect()]
    assert got == [word for word, _ in cases]


CAPS_AND_FARES = st.lists(
    st.tuples(st.integers(0, 10**6), st.integers(0, 10**5)),
    min_size=1,
    max_size=200,
)
