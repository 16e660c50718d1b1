"""CSV layouts, exact score means, report parameters and the order of reports."""

import re

import pytest

from transitlens import jobs
from transitlens.plans import ridership
from transitlens.sources import csv_feeds, raw

# Made-up rows in the published layouts; one row of each has a bad number.
CSV = {
    raw.SATISFACTION_SCORES: (
        ",Year,Travel Mode,Service Driver,Service Attribute,Metrics,Customer Satisfaction Index\n"
        '0,2016,Ferry,Overall,"Space, ""seats""",% satisfied,0.97\n1,n/a,Ferry,Overall,x,y,0.5\n',
        "year is not int",
    ),
    raw.AREA_PROFILE: (
        ",Year,LGAs,Distance from Sydney CBD (km),Public transport use (%)\n0,2021,Northtown,34.8,0.11\n1,2021,Southtown,far,\n",
        "cbd_distance is not double",
    ),
    raw.HOURLY_COUNTS: (
        ",Travel Time,Mode,Trips,Year,Month\n0,00:00:00,Train,51400.0,2023,November\n1,01:00:00,Train,5.0,year,May\n",
        "year is not int",
    ),
    raw.FARE_SCHEDULE: (
        ",Year_Month ,Card Type ,Travel Mode ,Distance Band,Fare_nominal (Peak time),CPI,Fare_real (Peaktime) ,weekday-cap,weekly-cap\n"
        "0,2021,Adult ,Train,0-10km,3.5,118.5,3.5,16.3,50\n1,2021,Adult,Train,0-10km,free,118.5,,16.3,50\n",
        "fare_nominal is not double",
    ),
}


@pytest.mark.parametrize("name", CSV)
def test_csv_layouts_are_typed_and_bad_cells_set_apart(spark, tmp_path, name):
    text, reason = CSV[name]
    (tmp_path / "feed.csv").write_bytes(text.replace("\n", "\r\n").encode())
    rows, rejects = csv_feeds.read_csv_feed(spark, str(tmp_path / "feed.csv"), name)
    assert rows.schema.simpleString() == spark.createDataFrame([], raw.FEED_SCHEMAS[name]).schema.simpleString()
    assert [r[0] for r in rows.collect()] == [0]
    assert [(r[0], r.reason) for r in rejects.collect()] == [("1", reason)]


def test_csv_holidays_and_missing_headers(spark, tmp_path):
    (tmp_path / "days.csv").write_text("DAY,SIGNIFICANCE\n1/01/2019,New Year's Day\n")
    rows, rejects = csv_feeds.read_csv_feed(spark, str(tmp_path / "days.csv"), raw.HOLIDAY_CALENDAR)
    assert [tuple(r) for r in rows.collect()] == [("1/01/2019", "New Year's Day")] and rejects.isEmpty()
    (tmp_path / "other.csv").write_text("DAY,NAME\n1/01/2019,x\n")
    with pytest.raises(ValueError, match="SIGNIFICANCE"):
        csv_feeds.read_csv_feed(spark, str(tmp_path / "other.csv"), raw.HOLIDAY_CALENDAR)


def test_modes_and_eras_can_be_chosen(spark):
    trips = spark.createDataFrame([(2020, "Tram", 3e6), (2020, "Train", 1e6)], "year int, travel_mode string, trips double")
    got = ridership.annual_ridership(trips, modes=("Tram",), eras=((2020, None, "Now"),)).collect()
    assert [tuple(r) for r in got] == [(2020, "Tram", 3.0, "Now")]


ORDER = {
    "annual_ridership": "year ASC, trips_millions ASC",
    "mode_share": "share_pct DESC",
    "monthly_seasonality": "avg_trips_millions DESC",
    "ridership_recovery": "year ASC, travel_mode ASC",
    "satisfaction_scorecard": "travel_mode ASC, avg_score DESC",
    "service_driver_spread": "avg_score ASC",
    "card_type_share": "share_pct DESC",
    "card_type_trend": "year ASC, share_pct DESC",
    "contactless_adoption": "contactless_ratio DESC",
    "area_usage_bands": "cbd_distance ASC, usage_share ASC",
    "area_share_change": "change_ratio ASC",
    "transit_vs_car": "time_penalty_mins DESC",
    "commute_time_and_cost": "avg_mins DESC",
    "trips_to_fare_cap": "trips_per_day ASC",
    "short_trip_value": "cheapest_fare ASC",
}


@pytest.mark.parametrize("report", ORDER)
def test_reports_are_sorted_as_a_whole(spark, data_root, report):
    frame = getattr(jobs, report)(spark, f"{data_root}/sf0.001")
    top = frame._jdf.queryExecution().analyzed().toString().splitlines()[0]
    found = re.fullmatch(r"Sort \[(.*)\], true.*", top)
    assert found and re.sub(r"#\w+| NULLS \w+", "", found[1]) == ORDER[report]
