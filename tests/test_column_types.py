"""Columns and types of every report, which dashboards and extracts rely on."""

import pytest

from transitlens import jobs

COLUMNS = {
    "annual_ridership": "year int, travel_mode string, trips_millions double, era string",
    "approx_hourly_quantiles": "travel_mode string, hour int, rows bigint, p50 bigint, p90 bigint",
    "approx_units_per_mode": "year int, travel_mode string, units bigint, records bigint",
    "area_commute_cost": "record_id bigint, fare_mode string, year int, lga_id bigint, lga_name string, distance_band string, fare decimal(5,2), weekly_cost decimal(6,2), cost_per_km double",
    "area_commute_profile": "lga_name string, pt_share double, car_share double, pt_mins double, usage_share double, usage_band string",
    "area_mode_share_change": "lga_name string, travel_mode string, share_before double, share_after double, change_ratio double, direction string",
    "area_mode_totals": "year int, travel_mode string, areas bigint, trips bigint, distance bigint, km_per_trip double",
    "area_peak_hours": "lga_id bigint, lga_name string, stations bigint, passengers bigint, peak_hour int, peak_share double, cbd_distance double",
    "area_share_change": "lga_name string, share_before double, share_after double, change_ratio double, direction string",
    "area_travel_segments": "lga_id bigint, segment int, pt_share double, car_share double, distance double",
    "area_usage_against_peers": "record_id bigint, year int, lga_name string, cbd_distance decimal(6,2), usage_share decimal(6,2), peers bigint, peer_usage double, usage_ratio double",
    "area_usage_bands": "record_id bigint, year int, lga_name string, cbd_distance decimal(6,2), usage_share decimal(6,2), usage_band string",
    "area_usage_by_distance_band": "year int, ring_km int, areas bigint, mean_usage double, highly_used bigint",
    "area_usage_change": "lga_name string, usage_before double, usage_after double, usage_change double, band_before string, band_after string",
    "build_star_schema": "table_name string, rows bigint, unmatched bigint",
    "canonical_labels": "column_name string, raw_value string, canonical string, known boolean, rows bigint",
    "card_share_within_mode": "year int, travel_mode string, card_type string, trips double, share_pct double",
    "card_type_recovery": "year int, card_type string, annual_trips double, base_trips double, recovery_gap double, recovery string",
    "card_type_share": "card_type string, total_trips double, share_pct double",
    "card_type_share_in_year": "card_type string, total_trips double, share_pct double",
    "card_type_trend": "year int, card_type string, total_trips double, share_pct double",
    "check_table_links": "link string, rows bigint, null_rows bigint, unmatched_rows bigint, keys bigint, unmatched_keys bigint",
    "commute_time_and_cost": "record_id bigint, lga_name string, travel_mode string, avg_mins decimal(6,2), avg_km decimal(6,2), avg_fare double, daily_cap decimal(5,2)",
    "complete_ridership": "year int, month_num int, travel_mode string, reporting_units bigint, missing_units bigint, reported_trips double, estimated_trips double, completed_trips double",
    "contactless_adoption": "year int, travel_mode string, contactless_trips double, total_trips double, contactless_ratio double",
    "contactless_adoption_by_year": "year int, contactless_trips double, total_trips double, contactless_ratio double",
    "deflate_fares": "row_id bigint, year int, card_type string, travel_mode string, distance_band string, fare_nominal decimal(5,2), cpi decimal(6,2), fare_real_calc decimal(5,2)",
    "duplicate_satisfaction_questions": "year int, travel_mode string, service_driver string, service_attribute string, copies bigint, min_score double, max_score double",
    "fare_cap_by_card_type": "year int, card_type string, cheapest_fare decimal(5,2), daily_cap decimal(5,2), weekly_cap decimal(5,2), trips_per_day bigint, trips_per_week bigint",
    "fare_revenue_range": "year int, travel_mode string, card_type string, trips double, lowest_fare decimal(5,2), highest_fare decimal(5,2), revenue_low double, revenue_high double",
    "holiday_adjusted_seasonality": "month string, month_num int, avg_trips_millions double, season string, holidays bigint",
    "holidays_per_month": "month int, holidays bigint",
    "holidays_per_year": "year int, rows bigint, holidays bigint, distinct_dates bigint",
    "hourly_peak_profile": "year int, month string, travel_mode string, hour int, passengers bigint, share_pct double",
    "load_area_mode_survey": "record_id bigint, year int, lga_id bigint, lga_name string, travel_mode string, trips_by_mode bigint, pct_of_total_trips decimal(5,2), mode_share decimal(5,2), distance_by_mode bigint, pct_of_total_distance decimal(5,2), trip_avg_distance decimal(6,2), trip_avg_time decimal(6,2)",
    "load_area_profiles": "record_id bigint, year int, lga_name string, cbd_distance decimal(6,2), usage_share decimal(6,2)",
    "load_fare_schedule": "row_id bigint, year int, card_type string, travel_mode string, distance_band string, fare_nominal decimal(5,2), cpi decimal(6,2), fare_real decimal(5,2), weekday_cap decimal(5,2), weekly_cap decimal(5,2)",
    "load_holiday_calendar": "day_text string, holiday_date date, holiday_name string",
    "load_hourly_counts": "row_id bigint, year int, month string, travel_mode string, second_of_day int, hour int, passenger_count bigint, station_code string",
    "load_satisfaction_scores": "row_id bigint, year int, travel_mode string, service_driver string, service_attribute string, metric string, score double",
    "load_trip_counts": "record_id bigint, year int, month string, month_num int, travel_mode string, card_type string, trips double, reporting_unit string, loaded_at timestamp",
    "mode_score_spread": "travel_mode string, avg_score double, best_score double, worst_score double, score_gap double",
    "mode_share": "travel_mode string, trips_millions double, share_pct double",
    "mode_share_within_year": "travel_mode string, trips_millions double, share_pct double",
    "monthly_ridership": "year int, month string, monthly_trips double",
    "monthly_seasonality": "month string, avg_trips_millions double, max_trips double, min_trips double, season string",
    "monthly_seasonality_by_mode": "travel_mode string, month string, avg_trips_millions double, max_trips double, min_trips double, years bigint",
    "peak_hour_by_mode": "year int, month string, travel_mode string, peak_hour int, peak_passengers bigint, day_passengers bigint",
    "quarantine_hourly_rows": "row_id bigint, travel_time string, mode string, trips string, year int, month string, station_code string, reason string",
    "real_fare_trend": "year int, travel_mode string, fares bigint, avg_nominal double, avg_real double, cpi decimal(6,2)",
    "reconcile_ridership_sources": "year int, month_num int, travel_mode string, trips double, passengers bigint, ratio double, found_in string",
    "reporting_gaps": "reporting_unit string, travel_mode string, gap_from date, gap_to date, months_missing int, still_silent boolean",
    "reporting_unit_annual_trips": "reporting_unit string, year int, travel_mode string, records bigint, trips double",
    "ridership_anomalies": "reporting_unit string, travel_mode string, year int, month_num int, trips double, expected_trips double, score double",
    "ridership_by_area": "lga_id bigint, year int, lga_name string, recorded_trips double, surveyed_trips double, ratio double",
    "ridership_by_era": "era string, travel_mode string, trips_millions double, months bigint",
    "ridership_cube": "level string, year int, travel_mode string, card_type string, lga_id bigint, records bigint, trips double, reporting_units bigint",
    "ridership_recovery": "year int, travel_mode string, annual_trips double, base_trips double, recovery_gap double, recovery string",
    "ridership_revisions": "year int, month_num int, travel_mode string, first_trips double, final_trips double, late_records bigint, revision double, revision_ratio double, last_loaded_at timestamp",
    "ridership_year_over_year": "travel_mode string, year int, trips double, prev_trips double, change_ratio double",
    "run_report_suite": "report string, rows bigint",
    "same_question_by_mode": "year int, metric string, question string, travel_mode string, score double, modes bigint, best_score double",
    "satisfaction_key_drivers": "service_driver string, performance double, cells bigint, importance double",
    "satisfaction_scorecard": "travel_mode string, service_driver string, avg_score double, questions bigint, performance string",
    "satisfaction_trend": "year int, travel_mode string, questions bigint, avg_score double, performance string",
    "seasonally_adjusted_ridership": "travel_mode string, year int, month_num int, trips double, trend double, seasonal_factor double, adjusted_trips double",
    "service_driver_spread": "service_driver string, avg_score double, best_score double, worst_score double, score_gap double",
    "short_trip_value": "travel_mode string, cheapest_fare decimal(5,2), distance_band string, daily_cap decimal(5,2), trips_before_cap decimal(12,4)",
    "short_trip_value_cheapest_band": "travel_mode string, cheapest_fare decimal(5,2), distance_band string, daily_cap decimal(5,2), trips_before_cap decimal(12,4)",
    "short_trip_value_whole_trips": "travel_mode string, cheapest_fare decimal(5,2), distance_band string, daily_cap decimal(5,2), trips_before_cap bigint",
    "surveyed_modes": "travel_mode string",
    "transit_choice_drivers": "term string, coefficient double, std_error double, observations bigint, r_squared double",
    "transit_vs_car": "lga_name string, pt_avg_km decimal(6,2), pt_avg_mins decimal(6,2), pt_mode_share decimal(5,2), pt_speed_kmh double, car_avg_km decimal(6,2), car_avg_mins decimal(6,2), car_mode_share decimal(5,2), car_speed_kmh double, car_total_km bigint, time_penalty_mins double, dist_diff_km double, verdict string",
    "transit_vs_car_by_year": "year int, lga_name string, pt_avg_mins decimal(6,2), car_avg_mins decimal(6,2), pt_avg_km decimal(6,2), car_avg_km decimal(6,2), time_penalty_mins double",
    "trips_to_fare_cap": "row_id bigint, travel_mode string, card_type string, distance_band string, fare_nominal decimal(5,2), fare_real decimal(5,2), trips_per_day bigint, trips_per_week bigint",
    "weak_satisfaction_questions": "row_id bigint, year int, travel_mode string, service_driver string, service_attribute string, score double",
}


@pytest.mark.parametrize("report", COLUMNS)
def test_columns_and_types(spark, data_root, report):
    found = getattr(jobs, report)(spark, f"{data_root}/sf0.001").dtypes
    assert ", ".join(f"{name} {kind}" for name, kind in found) == COLUMNS[report]


def test_reading_a_feed_starts_one_job_at_most(spark, data_root):
    group = "one feed"
    spark.sparkContext.setJobGroup(group, "reads a feed without running a report")
    jobs.survey(spark, f"{data_root}/sf0.001")
    started = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setJobGroup("", "")
    assert len(started) <= 1
