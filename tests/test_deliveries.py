"""Gaps, revisions, estimates and outliers in ridership, on small records made up for the tests."""

import datetime as dt

import pytest

from transitlens.functions.labels import MONTH_NAMES
from transitlens.plans import deliveries, ridership
from transitlens.sources import typed

SCHEMA = (
    "record_id long, year int, month string, travel_mode string, card_type string, "
    "trips double, reporting_unit string, loaded_at timestamp"
)
SOON = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


def records(spark, rows):
    """Typed records from (unit, mode, year, month, trips[, loaded_at])."""
    full = [(i, y, m, mode, "Adult", n, unit, *(late or [SOON])) for i, (unit, mode, y, m, n, *late) in enumerate(rows)]
    return typed.trip_counts(spark.createDataFrame(full, SCHEMA))


def test_gaps_cross_years_and_reach_the_latest_month(spark):
    rows = [
        ("A", "Bus", 2019, "October", 5.0), ("A", "bus ", 2020, "March", 0.0), ("A", "Bus", 2020, "April", None),
        ("B", "Train", 2020, "june", 1.0), ("B", "Unallocated", 2018, "May", 1.0), ("B", "Train", None, "May", 1.0),
        ("B", "Train", 2021, "Smarch", 1.0),
    ]
    got = {(r.reporting_unit, str(r.gap_from)): (str(r.gap_to), r.months_missing, r.still_silent)
           for r in deliveries.reporting_gaps(records(spark, rows)).collect()}
    assert got == {("A", "2019-11-01"): ("2020-02-01", 4, False), ("A", "2020-05-01"): ("2020-06-01", 2, True)}


def test_first_publication_ends_at_midnight_utc(spark):
    day = dt.datetime(2024, 5, 16, tzinfo=dt.timezone.utc)
    rows = [
        ("A", "Bus", 2024, "March", 10.0, day - dt.timedelta(microseconds=1)), ("A", "Bus", 2024, "March", 5.0, day),
        ("A", "Ferry", 2024, "March", None, day), ("A", "Ferry", 2024, "March", 4.0, day),
    ]
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        got = {r.travel_mode: r for r in deliveries.ridership_revisions(records(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    bus, ferry = got["Bus"], got["Ferry"]
    assert (bus.first_trips, bus.final_trips, bus.late_records, bus.revision_ratio) == (10.0, 15.0, 1, 0.5)
    assert (ferry.first_trips, ferry.final_trips, ferry.late_records, ferry.revision_ratio) == (0.0, 4.0, 2, None)


def test_missing_months_are_estimated_by_size(spark):
    # In January B has a third of A's trips; its February is missing.  Nobody reported March.
    rows = [("A", "Bus", 2020, "January", 30.0), ("B", "Bus", 2020, "January", 10.0), ("A", "Bus", 2020, "February", 60.0),
            ("A", "Bus", 2020, "April", 30.0), ("B", "Bus", 2020, "April", 10.0)]
    got = {r.month_num: tuple(r)[3:] for r in deliveries.completed_ridership(deliveries.expected_cells(records(spark, rows))).collect()}
    assert got[1] == (2, 0, 40.0, 0.0, 40.0)
    assert got[2][:3] == (1, 1, 60.0) and got[2][3] == pytest.approx(60 * 0.5)
    assert got[3] == (0, 2, 0.0, None, None)


def test_one_wrong_month_stands_out_whatever_the_season(spark):
    units = {"A": 100, "B": 200, "C": 400}
    rows = [(u, "Bus", 2020, m, float(size * (k + 1) + (k % 3))) for u, size in units.items() for k, m in enumerate(MONTH_NAMES)]
    rows[3] = (*rows[3][:4], 40_000.0)
    found = deliveries.ridership_anomalies(records(spark, rows)).collect()
    assert [(r.reporting_unit, r.month_num, r.trips) for r in found if r.score > 50] == [("A", 4, 40_000.0)]
    doubled = [(*r[:4], r[4] * 2 if r[3] == "July" else r[4]) for r in rows]
    scores = {(r.reporting_unit, r.month_num): r.score for r in found}
    again = {(r.reporting_unit, r.month_num): r.score for r in deliveries.ridership_anomalies(records(spark, doubled)).collect()}
    assert again == pytest.approx(scores)


def test_months_of_one_source_stay_in_the_reconciliation(spark):
    trips = records(spark, [("A", "Bus", 2020, "May", 10.0), ("A", "Train", 2020, "May", None), ("A", "Ferry", 2020, "May", 0.0)])
    hourly = spark.createDataFrame(
        [(2020, " MAY", "Bus", 15), (2020, "May", "Bus", 5), (2020, "May", "Metro", 7), (2020, "Ferry", "Bus", 9), (2020, "May", "Ferry", 1)],
        "year int, month string, travel_mode string, passenger_count long",
    )
    got = {r.travel_mode: tuple(r)[3:] for r in deliveries.reconcile_ridership_sources(trips, hourly).collect()}
    assert got == {
        "Bus": (10.0, 20, 2.0, "both"), "Train": (None, None, None, "ridership only"),
        "Metro": (None, 7, None, "hourly only"), "Ferry": (0.0, 1, None, "both"),
    }


def test_seasonal_factors_average_one(spark):
    # Level 100 a month, with twice as much every January.
    months = [(y, m) for y in (2019, 2020, 2021) for m in MONTH_NAMES]
    rows = [("A", "Bus", y, m, 200.0 if m == "January" else 100.0) for y, m in months] + [("A", "Ferry", 2020, "May", 5.0)]
    got = ridership.seasonally_adjusted_ridership(records(spark, rows)).collect()
    bus = {(r.year, r.month_num): r for r in got if r.travel_mode == "Bus"}
    assert bus[2019, 6].trend is None and bus[2019, 7].trend == pytest.approx(1300 / 12)
    assert bus[2021, 1].seasonal_factor == pytest.approx(2 * bus[2021, 2].seasonal_factor)
    assert sum(bus[2020, m].seasonal_factor for m in range(1, 13)) == pytest.approx(12)
    assert bus[2020, 1].adjusted_trips == pytest.approx(bus[2020, 5].adjusted_trips)
    assert [r.adjusted_trips for r in got if r.travel_mode == "Ferry"] == [None]
