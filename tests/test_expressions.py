"""Column helpers on small hand-made rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from transitlens.functions import bands, checks, dates
from transitlens.functions import labels as L
from transitlens.functions.numeric import div_floor, div_round_half_up, millions, percent_of


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_canonical_labels_ignore_case_and_padding(spark):
    got = one_col(spark, ["  TRAIN ", "light RAIL", "Foo ", None, "\tmetro\r"], lambda c: L.mode(c))
    assert got == ["Train", "Light Rail", "foo", None, "Metro"]


def test_known_and_month_number(spark):
    assert one_col(spark, [" march ", "Smarch", None], lambda c: L.month_number(c)) == [3, None, None]
    assert one_col(spark, ["ctp", "Other", None], lambda c: L.is_known(c, L.NAMED_CARDS)) == [True, False, False]


def test_integer_division_rounding_and_floor(spark):
    df = spark.createDataFrame(
        [(7, 2), (-7, 2), (5, 2), (-5, 2), (1, 3), (9, 0), (None, 2)], "n long, d long"
    )
    rows = df.select(
        div_round_half_up(F.col("n"), F.col("d")).alias("r"), div_floor(F.col("n"), F.col("d")).alias("f")
    ).collect()
    assert [r.r for r in rows] == [4, -4, 3, -3, 0, None, None]
    assert [r.f for r in rows] == [3, -4, 2, -3, 0, None, None]


def test_millions_round_half_away_from_zero_on_exact_value(spark):
    assert one_col(spark, [12_350_000.0, 12_349_999.0, None], lambda c: millions(c, 1), "double") == [12.4, 12.3, None]


def test_percent_of_zero_total_is_null(spark):
    df = spark.createDataFrame([(1.0, 8.0), (1.0, 0.0), (1.0, None)], "p double, w double")
    assert [r[0] for r in df.select(percent_of(F.col("p"), F.col("w"), 2)).collect()] == [12.5, None, None]


def test_day_first_dates(spark):
    got = one_col(spark, ["1/01/2019", " 5/8/2016 ", "31/02/2020", "2021-03-01", "", "1/1/21", None], dates.parse_day_first)
    assert got == [dt.date(2019, 1, 1), dt.date(2016, 8, 5), None, None, None, None, None]


def test_holiday_names_lose_carriage_returns(spark):
    got = one_col(spark, ["Founders' Day\r", "  ", None, " Harvest Monday "], dates.clean_name)
    assert got == ["Founders' Day", None, None, "Harvest Monday"]


def test_hourly_checks_first_failure_wins(spark):
    # Made-up rows shaped like the debris a reshaped spreadsheet leaves.
    rows = [
        ("07:00:00", "Bus", "12300.0"),
        ("07:00:00", "bus ", "12300"),
        ("07:00:00", "Bus", "12.5"),
        ("07:00:00", "Bus", "-3"),
        ("07:00:00", "Bus", None),
        ("07:00:00", "Hour Slot.1", "Bus"),
        ("24:00:00", "0.375", "12.5"),
        ("24:00:00", "Ferry", "100"),
        ("7:00:00", "Ferry", "100"),
        ("07:00:00", None, "100"),
    ]
    df = spark.createDataFrame(rows, "travel_time string, mode string, trips string")
    got = [r[0] for r in df.select(checks.hourly_reason()).collect()]
    assert got == [None, None, "bad_count", "bad_count", "bad_count", "bad_mode", "bad_mode", "bad_time", "bad_time", "bad_mode"]
    counts = [r[0] for r in df.select(checks.whole_count()).collect()][:2]
    assert counts == [12300, 12300]


def test_label_rules(spark):
    assert one_col(spark, [0.896, 0.9, 0.75, 0.6, 0.59, None], bands.performance, "double") == [
        "ACCEPTABLE", "STRONG", "ACCEPTABLE", "WEAK", "CRITICAL GAP", "CRITICAL GAP"]
    assert one_col(spark, [0.5, 0.49, 0.0, -0.1, None], bands.direction, "double") == [
        "doublely increased", "slightly increased", "no change", "dipping", "slightly increased"]
    assert one_col(spark, [2018, 2019, 2022, 2024, None], bands.era, "int") == [
        "Pre-COVID", "COVID", "Recovery", "Post-COVID", "Pre-COVID"]
    df = spark.createDataFrame(
        [(-1.0, 5.0), (10.0, 10.5), (16.0, 7.0), (12.0, 9.0), (10.0, 10.0), (None, 5.0)], "p double, s double"
    )
    assert [r[0] for r in df.select(bands.verdict("p", "s")).collect()] == [
        "pt faster", "pt later 10 mins - still choose pt", "car prefer",
        "noticeable gap - pt not preferred", "unnotice", "unnotice"]
