"""Laws that hold on the real tables: partitioning does not change
results, splits partition their input, shares add up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from transitlens import jobs
from transitlens.operators.periods import period_totals
from transitlens.plans import payments, ridership
from transitlens.sources import raw as R
from transitlens.sources import typed


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = R.read_feed(spark, os.path.join(data_root, "odd"), R.TRIP_COUNTS)
    one = typed.trip_counts(raw.coalesce(1))
    many = typed.trip_counts(raw.repartition(13, "reporting_unit"))
    for report in (ridership.annual_ridership, payments.card_type_trend, ridership.ridership_year_over_year):
        a, b = report(one).collect(), report(many).collect()
        assert sorted(a, key=repr) == sorted(b, key=repr)


def test_typed_trips_hold_each_record_once(spark, data_root):
    source = os.path.join(data_root, "odd")
    t = jobs.trips(spark, source)
    raw = R.read_feed(spark, source, R.TRIP_COUNTS)
    assert t.count() == raw.select("record_id").distinct().count()
    assert t.where(F.col("travel_mode").isNull()).count() == 0


def test_hourly_split_partitions_the_input(spark, data_root):
    source = os.path.join(data_root, "odd")
    accepted, rejected = jobs.hourly_split(spark, source)
    raw = R.read_feed(spark, source, R.HOURLY_COUNTS)
    a = accepted.select("row_id")
    r = rejected.select("row_id")
    assert a.count() + r.count() == raw.count()
    assert a.join(r, "row_id").count() == 0


def test_shares_within_a_year_sum_to_100(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    total = jobs.mode_share_within_year(spark, source).agg(F.sum("share_pct")).first()[0]
    assert abs(total - 100) < 0.05
    total = jobs.card_type_share_in_year(spark, source).agg(F.sum("share_pct")).first()[0]
    assert abs(total - 100) < 0.001
    by_day = jobs.hourly_peak_profile(spark, source).groupBy("year", "month", "travel_mode").agg(F.sum("share_pct").alias("s"))
    assert by_day.where(F.abs(F.col("s") - 100) > 0.15).count() == 0


def test_unit_totals_add_up_to_annual_totals(spark, data_root):
    source = os.path.join(data_root, "odd")
    units = jobs.reporting_unit_annual_trips(spark, source).groupBy("year", "travel_mode").agg(F.sum("trips").alias("t"))
    annual = period_totals(jobs.trips(spark, source), ["year", "travel_mode"], "trips", "t")
    assert sorted(units.collect(), key=repr) == sorted(annual.collect(), key=repr)


def test_base_year_recovery_gap_is_zero(spark, data_root):
    rows = jobs.ridership_recovery(spark, os.path.join(data_root, "sf0.01")).where("year = 2019").collect()
    assert rows and all(r.recovery_gap == 0 for r in rows)


def test_a_record_copied_a_third_of_all_rows_counts_once(spark):
    # Made-up feed: record 0 arrives 1,000 times out of 3,000 rows, and one
    # reporting unit sends every copy of it.
    ts = dt.datetime(2024, 1, 1)
    rows = [(0, 2023, "May", "Bus", "Adult", 5.0, "HOT", ts)] * 1000
    rows += [(i, 2023, "May", "Train" if i % 2 else " bus", "CTP", 1.0, f"U{i % 7}", ts) for i in range(1, 2001)]
    raw = spark.createDataFrame(
        rows,
        "record_id long, year int, month string, travel_mode string, card_type string, "
        "trips double, reporting_unit string, loaded_at timestamp",
    ).repartition(8)
    trips = typed.trip_counts(raw)
    got = {r.travel_mode: r.trips for r in trips.groupBy("travel_mode").agg(F.sum("trips").alias("trips")).collect()}
    # Bus: the copied record once (5) plus 1,000 single-trip records.
    assert got == {"Bus": 1005.0, "Train": 1000.0}
    shares = {r.travel_mode: r.share_pct for r in ridership.mode_share(trips, 2023, within_year=True).collect()}
    assert shares == {"Bus": 50.12, "Train": 49.88}
    units = {
        r.reporting_unit: r.trips
        for r in trips.groupBy("reporting_unit").agg(F.sum("trips").alias("trips")).collect()
    }
    assert units["HOT"] == 5.0 and sum(units.values()) == 2005.0
