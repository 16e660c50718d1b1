"""Physical plans: no Python in the hot path, filters reach the scan, and
the multi-measure comparisons aggregate in a single shuffle."""

import os

from transitlens import jobs
from transitlens.functions import labels
from transitlens.plans import ridership
from transitlens.sources import sinks


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_functions_in_any_report(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    for name in ("annual_ridership", "transit_vs_car", "trips_to_fare_cap", "hourly_peak_profile",
                 "satisfaction_scorecard", "ridership_forecast", "canonical_labels", "area_share_change"):
        text = plan(getattr(jobs, name)(spark, source))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_year_filter_prunes_partitions_of_the_stored_table(spark, data_root, tmp_path):
    trips = jobs.trips(spark, os.path.join(data_root, "sf0.001"))
    stored = sinks.save_and_register(spark, trips, str(tmp_path / "trip_counts"), "trip_counts", ("year",))
    text = plan(ridership.monthly_ridership(stored, 2019, 2020))
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text
    assert "travel_mode" in text and "PushedFilters: [In(travel_mode" in text


def test_side_by_side_comparison_shuffles_once(spark, data_root):
    text = plan(jobs.transit_vs_car(spark, os.path.join(data_root, "sf0.001")))
    # one hash exchange for the aggregate, one range exchange for the sort
    assert text.count("Exchange hashpartitioning") == 1


def test_two_period_change_scans_once(spark, data_root):
    text = plan(jobs.area_share_change(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("FileScan parquet") == 1


def test_aggregates_combine_before_their_shuffle(spark, data_root):
    # Partial aggregation ahead of each hash exchange keeps a hot key (one
    # reporting unit, one mode) from concentrating rows in one task.
    source = os.path.join(data_root, "sf0.001")
    for name in ("reporting_unit_annual_trips", "annual_ridership", "approx_units_per_mode", "approx_hourly_quantiles"):
        df = getattr(jobs, name)(spark, source)
        text = df._jdf.queryExecution().executedPlan().toString()
        lines = [ln.strip(" :+-") for ln in text.splitlines()]
        exchanges = [i for i, ln in enumerate(lines) if ln.startswith("Exchange hashpartitioning")]
        assert exchanges, name
        for i in exchanges:
            below = lines[i + 1]
            assert "partial_" in below or "HashAggregate" in below or "ObjectHashAggregate" in below, (name, below)


REPORTS_READING_FEEDS = (
    "mode_share", "mode_share_within_year", "card_type_share", "card_type_share_in_year", "card_type_trend",
    "deflate_fares", "real_fare_trend", "ridership_forecast", "forecast_backtest", "commute_time_and_cost",
    "holiday_adjusted_seasonality", "area_commute_profile", "satisfaction_vs_ridership",
    "area_transit_speed_trend", "card_type_recovery", "ridership_recovery",
)


def test_no_report_pairs_every_row_with_every_other(spark, data_root):
    # Grand totals and base-year indexes are scalar subqueries, never a
    # cartesian product or a nested-loop join.
    source = os.path.join(data_root, "sf0.001")
    for name in REPORTS_READING_FEEDS:
        text = plan(getattr(jobs, name)(spark, source))
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text, name


def test_partitioned_tables_are_rebalanced_before_writing(spark, data_root, tmp_path):
    trips = jobs.trips(spark, os.path.join(data_root, "sf0.01"))
    sinks.save_table(trips, str(tmp_path / "t"), ("year",))
    years = {p.name for p in (tmp_path / "t/version=0").iterdir() if p.name.startswith("year=")}
    files = list((tmp_path / "t").glob("version=0/year=*/*.parquet"))
    # One file per year at this size, rather than one per upstream task and year.
    assert len(files) <= len(years) + 1


def test_label_lookup_is_one_folded_literal_map(spark):
    df = spark.createDataFrame([(" TRAIN",)], "v string").select(labels.mode("v").alias("m"))
    optimized = df._jdf.queryExecution().optimizedPlan().treeString()
    # The lookup table is folded into a constant once, not built for every row.
    assert "map(keys: [bus,train" in optimized and "CreateMap" not in optimized
    assert df.first().m == "Train"
