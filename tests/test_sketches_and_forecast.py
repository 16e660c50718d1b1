"""Approximate and forecasting queries, checked by brute force and on a
series whose answer is known."""

import os

import numpy as np
from pyspark.sql import functions as F

from transitlens import jobs
from transitlens.plans.forecast import ridership_forecast
from transitlens.plans.hourly import approx_hourly_quantiles
from transitlens.plans.ridership import approx_units_per_mode
from transitlens.sources import typed


def test_units_exact_for_small_groups_and_close_for_large(spark):
    rows = [(i, 2020, "Bus", f"U{i % 50}") for i in range(2000)]
    rows += [(10_000 + i, 2021, "Train", f"U{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "record_id long, year int, travel_mode string, reporting_unit string")
    got = {(r.year, r.travel_mode): r for r in approx_units_per_mode(df).collect()}
    assert got[(2020, "Bus")].units == 50 and got[(2020, "Bus")].records == 2000
    assert abs(got[(2021, "Train")].units - 5000) / 5000 < 0.05


def test_quantile_ranks_within_one_percent(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 100_000, 3000)
    df = spark.createDataFrame([("Bus", 7, int(v)) for v in values], "travel_mode string, hour int, passenger_count long")
    r = approx_hourly_quantiles(df).first()
    ordered = np.sort(values)
    for p, got in ((0.5, r.p50), (0.9, r.p90)):
        lo, hi = np.searchsorted(ordered, got, "left"), np.searchsorted(ordered, got, "right")
        assert lo - 0.01 * len(values) <= p * len(values) <= hi + 0.01 * len(values)


def test_forecast_recovers_a_known_trend_and_season(spark):
    # Made-up history: annual totals 1200, 2400, 3600 for 2021-2023 and a
    # fixed seasonal pattern; the forecast for 2024 must be 4800 × pattern.
    weights = np.arange(1, 13) / 78.0
    rows, rid = [], 0
    for year, annual in ((2021, 1200.0), (2022, 2400.0), (2023, 3600.0)):
        for m in range(12):
            rid += 1
            rows.append((rid, year, ["January", "February", "March", "April", "May", "June", "July", "August",
                                     "September", "October", "November", "December"][m],
                         "Bus", "Adult", float(annual * weights[m]), "U1", None))
    raw = spark.createDataFrame(rows, "record_id long, year int, month string, travel_mode string, card_type string, "
                                      "trips double, reporting_unit string, loaded_at timestamp")
    trips = typed.trip_counts(raw)
    got = {r.month_num: r for r in ridership_forecast(trips, damping=1.0).collect()}
    assert len(got) == 12 and all(r.year == 2024 for r in got.values())
    for m, r in got.items():
        assert abs(r.forecast_trips - 4800.0 * weights[m - 1]) < 1e-6
    # the default damping moves half-way along the trend from 3600
    damped = ridership_forecast(trips).first()
    assert abs(damped.annual_forecast - 4200.0) < 1e-6


def test_forecast_matches_a_brute_force_damped_trend(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    got = jobs.ridership_forecast(spark, source)
    trips = jobs.trips(spark, source)
    monthly = (typed.service_modes_only(trips).where("year is not null and month_num is not null")
               .groupBy("travel_mode", "year", "month_num").agg(F.sum("trips").alias("t")).toPandas())
    target = int(monthly.year.max()) + 1
    for mode, part in monthly.groupby("travel_mode"):
        annual = part.groupby("year").agg(t=("t", "sum"), n=("t", "size"))
        complete = annual[(annual.n == 12) & (annual.t > 0)].sort_index().tail(2)
        if len(complete) < 2:
            continue
        slope, _ = np.polyfit(complete.index.values.astype(float), complete.t.values, 1)
        level = max(complete.t.iloc[-1] + 0.5 * slope * (target - complete.index[-1]), 0.0)
        mine = got.where(F.col("travel_mode") == mode).agg(F.first("annual_forecast")).first()[0]
        assert abs(mine - level) <= 1e-6 * max(1.0, abs(level))


def test_backtest_is_exact_on_a_known_series_and_bounded_on_real_history(spark, data_root):
    from transitlens.plans.forecast import forecast_backtest

    weights = [m / 78.0 for m in range(1, 13)]
    names = ["January", "February", "March", "April", "May", "June", "July", "August",
             "September", "October", "November", "December"]
    # Made-up history growing by 1200 trips a year with a fixed seasonal pattern.
    rows = [(y * 100 + m, y, names[m], "Train", "Adult", float(1200.0 * (y - 2019) * weights[m]), "U1", None)
            for y in range(2020, 2025) for m in range(12)]
    raw = spark.createDataFrame(rows, "record_id long, year int, month string, travel_mode string, card_type string, "
                                      "trips double, reporting_unit string, loaded_at timestamp")
    errors = [r.abs_pct_error for r in forecast_backtest(typed.trip_counts(raw), 2024, damping=1.0).collect()]
    assert len(errors) == 12 and max(errors) < 1e-9
    real = jobs.forecast_backtest(spark, os.path.join(data_root, "sf0.01")).collect()
    assert real and all(r.abs_pct_error is None or r.abs_pct_error >= 0 for r in real)
