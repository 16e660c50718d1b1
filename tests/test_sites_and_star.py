"""Reports that place sites in areas, the star schema and links between tables, on small made-up tables."""

import datetime as dt

from transitlens.plans import links, sites, star
from transitlens.sources import sinks, typed

SOON = dt.datetime(2020, 1, 1)
TRIPS = (
    "record_id long, year int, month string, travel_mode string, card_type string, "
    "trips double, reporting_unit string, loaded_at timestamp"
)


def records(spark, rows):
    full = [(i, y, m, mode, card, n, unit, SOON) for i, (unit, mode, card, y, m, n) in enumerate(rows)]
    return typed.trip_counts(spark.createDataFrame(full, TRIPS))


def register(spark):
    # U1 moved from area 1 to area 2; U2 lost its area.
    rows = [(9, "U1", 2), (3, "U1", 1), (4, "U2", 1), (5, "U2", None), (6, "S1", 1), (7, "S2", 1)]
    return spark.createDataFrame(rows, "entry_id long, site_code string, lga_id long")


def survey(spark, rows):
    return spark.createDataFrame(rows, "lga_id long, year int, lga_name string, travel_mode string, trips_by_mode long")


def test_trips_go_to_the_current_area_or_to_none(spark):
    trips = records(spark, [("U1", "Bus", "Adult", 2020, "May", 6.0), ("U2", "Bus", "Adult", 2020, "May", 1.0),
                            ("U3", "Train", "Adult", 2020, "May", 2.0), ("U1", "Unallocated", "Adult", 2020, "May", 99.0)])
    surveyed = [(2, 2020, "Two", "public transport", 2), (2, 2020, "Two", "public transport", 4), (2, 2020, "Two", "public transport*", 99),
                (1, 2020, "One", "public transport", 0), (1, 2019, "One", "bicycle", 5)]
    got = {(r.lga_id, r.year): tuple(r)[2:] for r in sites.ridership_by_area(trips, register(spark), survey(spark, surveyed)).collect()}
    assert got == {(2, 2020): ("Two", 6.0, 3.0, 2.0), (None, 2020): (None, 3.0, None, None), (1, 2020): ("One", None, 0.0, None)}


def test_peak_hour_is_the_earliest_and_profiles_count_once(spark):
    hourly = spark.createDataFrame(
        [("S1", 8, 5), ("S1", 7, 3), ("S2", 7, 2), ("S2", 9, 0), ("U2", 3, 0)], "station_code string, hour int, passenger_count long"
    )
    surveyed = survey(spark, [(1, 2020, "One", "x", 1), (1, 2021, "One", "x", 1), (1, 2021, "Uno", "x", 1)])
    profiles = spark.createDataFrame([("One ", 10.0), ("Uno", 40.0), ("One", None), ("one", 99.0)], "lga_name string, cbd_distance double")
    got = {r.lga_id: tuple(r)[1:] for r in sites.area_peak_hours(hourly, register(spark), surveyed, profiles).collect()}
    assert got == {1: ("One", 2, 10, 7, 0.5, 25.0), None: (None, 1, 0, 3, None, None)}


def test_every_level_of_the_cube_adds_up(spark):
    trips = records(spark, [("U1", "Bus", "Adult", 2020, "May", 6.0), ("U1", "Bus", "Adult", None, "May", 1.0), ("U3", "Train", "CTP", 2020, "May", None)])
    rows = sites.ridership_cube(trips, register(spark)).collect()
    levels = {}
    for r in rows:
        levels.setdefault(r.level, []).append(r)
    assert len(levels) == 16
    assert all(sum(r.records for r in found) == 3 and sum(r.trips or 0 for r in found) == 7 for found in levels.values())
    assert {(r.year, r.reporting_units) for r in levels["year"]} == {(2020, 2), (None, 1)}
    assert {(r.travel_mode, r.lga_id, r.trips) for r in levels["travel_mode,lga_id"]} == {("Bus", 2, 7.0), ("Train", None, None)}


def test_star_schema_keeps_keys_and_loses_no_trip(spark, tmp_path):
    hourly = spark.createDataFrame([(2021, "May", "Metro", 8, 4)], "year int, month string, travel_mode string, hour int, passenger_count long")
    areas = spark.createDataFrame([(1, 2020, "x"), (None, 2020, "y")], "lga_id long, year int, travel_mode string")
    first = [("U1", "Bus", "Adult", 2020, "May", 6.0), ("U1", "Bus", "Adult", None, "May", 1.0), ("U1", "Bus", "Adult", 2020, "Smarch", 2.0)]
    out = str(tmp_path / "star")

    def build(rows):
        counts = star.build_star_schema(spark, records(spark, rows), hourly, areas, out).collect()
        return {r.table_name: (r.rows, r.unmatched) for r in counts}, {r.travel_mode: r.mode_key for r in sinks.read_table(spark, f"{out}/dim_mode").collect()}

    counts, modes = build(first)
    assert counts == {"dim_month": (3, 0), "dim_mode": (3, 0), "dim_card": (2, 0), "dim_area": (2, 0),
                      "fact_ridership": (2, 0), "fact_hourly": (1, 0), "fact_area_survey": (2, 0)}
    _, later = build([*first, *((u, m, "Adult", 2020, "June", 1.0) for u in "ab" for m in ("Ferry", "Train", "Unallocated"))])
    assert modes.items() <= later.items() and len(set(later.values())) == len(later) == 6
    facts = sinks.read_table(spark, f"{out}/fact_ridership")
    assert facts.agg({"trips": "sum"}).first()[0] == 15.0
    assert facts.where("month_key = 0").first().trips == 3.0
    broken = {"dim_mode": sinks.read_table(spark, f"{out}/dim_mode").where("travel_mode <> 'Bus'")}
    assert star.unmatched_rows(facts, broken, ("dim_mode",)).first().unmatched == 2


def test_unmatched_keys_are_counted_once(spark):
    trips = records(spark, [("U1", "Bus", "CTP", 2020, "May", 1.0), ("u1", "Bus", "Employee", 2020, "May", 1.0), ("u1", "Bus", "CTP", None, "May", 1.0)])
    hourly = spark.createDataFrame([], "station_code string")
    names = spark.createDataFrame([(1, "One"), (1, "One ")], "lga_id long, lga_name string")
    fares = spark.createDataFrame([(2020, "Bus", "Adult"), (2020, "Bus", "Adult")], "year int, travel_mode string, card_type string")
    keys = links.table_keys(trips, hourly, register(spark), names, names.select("lga_name"), fares)
    got = {r.link: tuple(r)[1:] for r in links.link_summary(keys).collect()}
    assert got == {"unit": (3, 0, 2, 2, 1), "station": (0, 0, 0, 0, 0), "site_area": (6, 1, 1, 2, 1), "profile_area": (2, 0, 0, 1, 0), "fare": (3, 1, 1, 2, 1)}
    assert {(r.link, tuple(r.key), r.rows) for r in links.unmatched_keys(keys).collect()} == {
        ("unit", ("u1",), 2), ("site_area", ("2",), 1), ("fare", ("2020", "Bus", "Employee"), 1)}
