"""Reports on small hand-made feeds with repeats, NULLs and odd labels,
checked against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from transitlens.plans import payments, ridership
from transitlens.sources import typed

TS = dt.datetime(2024, 1, 1)
TRIP_SCHEMA = (
    "record_id long, year int, month string, travel_mode string, card_type string, "
    "trips double, reporting_unit string, loaded_at timestamp"
)


@pytest.fixture()
def trips(spark):
    # Made-up ridership records: a repeated delivery, a NULL year, NULL
    # trips and labels in odd case and padding.
    rows = [
        (1, 2019, "January", "Bus", "Adult", 1_000_000.0, "U1", TS),
        (1, 2019, "January", "Bus", "Adult", 1_000_000.0, "U1", TS),  # delivered twice
        (2, 2019, " march", "TRAIN", "CTP", 3_000_000.0, "U2", TS),
        (3, 2020, "January", " bus ", "adult", 500_000.0, "U1", TS),
        (4, 2020, "MARCH", "Train", "ctp", None, "U2", TS),
        (5, 2022, "July", "Train", "Other", 2_000_000.0, "U2", TS),
        (6, None, "July", "Bus", "Adult", 250_000.0, "U3", TS),
        (7, 2019, "May", "Unallocated", "Adult", 4_000_000.0, "U3", TS),
        (8, 2020, "June", "Ferry", "Adult", None, "U3", TS),
    ]
    return typed.trip_counts(spark.createDataFrame(rows, TRIP_SCHEMA))


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, tuple) else r[key]: r[value] for r in df.collect()}


def test_records_count_once(trips):
    assert trips.count() == 8


def test_annual_ridership(trips):
    got = as_dict(ridership.annual_ridership(trips), ("year", "travel_mode"), "trips_millions")
    assert got == {
        (2019, "Bus"): 1.0, (2019, "Train"): 3.0, (2020, "Bus"): 0.5, (2020, "Train"): None,
        (2022, "Train"): 2.0, (None, "Bus"): 0.3, (2020, "Ferry"): None,
    }


def test_mode_share_divides_by_whole_table(trips):
    # All trips: 1 + 3 + 0.5 + 2 + 0.25 + 4 = 10.75 million.
    got = as_dict(ridership.mode_share(trips, 2019), "travel_mode", "share_pct")
    assert got == {"Bus": 9.3, "Train": 27.91, "Unallocated": 37.21}
    within = as_dict(ridership.mode_share(trips, 2019, within_year=True), "travel_mode", "share_pct")
    assert within == {"Bus": 12.5, "Train": 37.5, "Unallocated": 50.0}


def test_recovery_base_year_gap_is_zero(trips):
    rows = ridership.ridership_recovery(trips).collect()
    assert all(r.recovery_gap == 0 and r.recovery == "Remaining" for r in rows if r.year == 2019)
    by_key = {(r.year, r.travel_mode): r for r in rows}
    assert by_key[(2020, "Bus")].recovery_gap == -500_000.0 and by_key[(2020, "Bus")].recovery == "Loss"
    assert by_key[(2020, "Train")].recovery_gap is None and by_key[(2020, "Train")].recovery == "Loss"
    assert (2020, "Ferry") not in by_key


def test_year_over_year_needs_the_previous_calendar_year(trips):
    got = {(r.travel_mode, r.year): (r.prev_trips, r.change_ratio) for r in ridership.ridership_year_over_year(trips).collect()}
    assert got[("Bus", 2020)] == (1_000_000.0, -0.5)
    assert got[("Train", 2022)] == (None, None)  # 2021 has no rows


def test_seasonality_skips_missing_years(trips):
    got = {r.month: r for r in ridership.monthly_seasonality(trips).collect()}
    assert got["January"].avg_trips_millions == 0.75 and got["January"].season == "Summer-break"
    assert got["March"].max_trips == 3_000_000.0 and got["March"].min_trips == 3_000_000.0


def test_contactless_share(trips):
    got = {(r.year, r.travel_mode): r for r in payments.contactless_adoption(trips).collect()}
    assert got[(2019, "Train")].contactless_ratio == 1.0
    assert got[(2019, "Bus")].contactless_trips == 0.0 and got[(2019, "Bus")].contactless_ratio == 0.0
    assert (2022, "Train") not in got  # card 'Other' is not a named card


def test_card_shares_within_mode_sum_to_100(trips):
    rows = payments.card_share_within_mode(trips).groupBy("year", "travel_mode").agg(F.sum("share_pct").alias("s")).collect()
    assert all(r.s is None or abs(r.s - 100) < 0.05 for r in rows)


SURVEY_SCHEMA = (
    "record_id long, year int, lga_id long, lga_name string, travel_mode string, trips_by_mode long, "
    "pct_of_total_trips decimal(5,2), mode_share decimal(5,2), distance_by_mode long, "
    "pct_of_total_distance decimal(5,2), trip_avg_distance decimal(6,2), trip_avg_time decimal(6,2)"
)


def _dec(v):
    return None if v is None else Decimal(str(v))


def survey_row(rid, year, name, mode, share, km=None, mins=None, trips=None, dist=None):
    d = _dec
    return (rid, year, 1, name, mode, trips, None, d(share), dist, None, d(km), d(mins))


FARE_SCHEMA = (
    "row_id long, year int, card_type string, travel_mode string, distance_band string, fare_nominal double, "
    "cpi double, fare_real double, weekday_cap double, weekly_cap double"
)
