"""Streaming ingestion of records that arrive in any order."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq

from transitlens.functions.numeric import div_floor
from transitlens.streaming import ridership, versions

SCHEMA = (
    "record_id long, year int, month string, travel_mode string, card_type string, "
    "trips double, reporting_unit string, loaded_at timestamp"
)


def test_backfills_and_repeats_in_any_order_are_stored_once(spark, tmp_path):
    # Made-up deliveries: the newest load times come first, and each file repeats a record of the one before.
    start = dt.datetime(2024, 3, 1)
    rows = [(i, 2024, "March", "Bus", "Adult", 1.0, "U1", start - dt.timedelta(days=40 * i)) for i in range(12)]
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    schema = spark.createDataFrame([], SCHEMA).schema
    for first in range(0, 12, 4):
        part = rows[max(0, first - 1) : first + 4]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = ridership.read_trip_stream(spark, landing, schema, files_per_batch=1)
        ridership.ingest_trip_counts(stream, table, checkpoint).awaitTermination()
    assert sorted(r.record_id for r in spark.read.parquet(table).collect()) == list(range(12))


def test_integer_division_is_exact_beyond_doubles(spark):
    big = 2**60 + 1
    df = spark.createDataFrame([(big, 3), (-big, 3), (7, 0), (-7, -2)], "n long, d long")
    got = [r.q for r in df.select(div_floor(df.n, df.d).alias("q")).collect()]
    assert got == [big // 3, -big // 3, None, 3]


def test_streams_keep_no_record_in_memory_and_reports_count_copies_once(spark, tmp_path):
    # Made-up deliveries: the second repeats a record of the first and brings one that is a year late.
    start = dt.datetime(2024, 3, 1)
    rows = [(i, 2024, "March", "Bus", ["Adult", "CTP"][i % 2], 1.0, "U1", start + dt.timedelta(days=i)) for i in range(8)]
    late = (8, 2023, "March", "Bus", "Adult", 5.0, "U1", start + dt.timedelta(days=9))
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    schema = spark.createDataFrame([], SCHEMA).schema
    for part in (rows[:5], [*rows[4:], late]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = ridership.run_report(
            ridership.contactless_adoption, ridership.read_trip_stream(spark, landing, schema), out, checkpoint
        )
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    got = {r.year: (r.contactless_trips, r.total_trips, r.contactless_ratio) for r in versions.latest(spark, out).collect()}
    assert got == {2024: (4.0, 8.0, 0.5), 2023: (0.0, 5.0, 0.0)}


def run_in_two_deliveries(spark, folder, report):
    # Made-up deliveries: the second repeats a record of the first and brings one for an earlier month.
    start = dt.datetime(2024, 3, 1)
    first = [(i, 2024, "March", "Bus", "Adult", 1e6, "U1", start + dt.timedelta(days=i)) for i in range(4)]
    late = (4, 2024, "January", "Bus", "Adult", 2e6, "U1", start + dt.timedelta(days=4))
    landing, out, checkpoint = (str(folder / n) for n in ("landing", "out", "checkpoint"))
    schema = spark.createDataFrame([], SCHEMA).schema
    for part in (first, [first[3], late]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = ridership.run_report(report, ridership.read_trip_stream(spark, landing, schema), out, checkpoint)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    return [tuple(r) for r in versions.latest(spark, out).collect()]


def test_monthly_stream_needs_no_state(spark, tmp_path):
    got = run_in_two_deliveries(spark, tmp_path, ridership.monthly_ridership)
    assert sorted(got) == [(2024, "January", 2e6), (2024, "March", 4e6)]


def test_annual_stream_needs_no_state(spark, tmp_path):
    got = run_in_two_deliveries(spark, tmp_path, ridership.annual_ridership)
    assert got == [(2024, "Bus", 6.0, "Post-COVID")]


def test_stored_records_need_no_state(spark, tmp_path):
    # A made-up record that is delivered twice.
    row = (1, 2024, "March", "Bus", "Adult", 1.0, "U1", dt.datetime(2024, 3, 1))
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    schema = spark.createDataFrame([], SCHEMA).schema
    for _ in range(2):
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = ridership.ingest_trip_counts(ridership.read_trip_stream(spark, landing, schema), table, checkpoint)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    assert spark.read.parquet(table).count() == 1


def load_time_ranges(folder):
    """The first and last load time that each Parquet file in ``folder`` states, if it does."""
    ranges = []
    for path in Path(folder).rglob("*.parquet"):
        file = pq.ParquetFile(path).metadata
        at = file.schema.names.index("loaded_at")
        stated = [file.row_group(k).column(at).statistics for k in range(file.num_row_groups)]
        ranges += [(s.min.replace(tzinfo=None), s.max.replace(tzinfo=None)) if s.has_min_max else None for s in stated]
    return ranges


def test_reports_can_skip_records_of_other_load_times(spark, tmp_path):
    # The made-up deliveries have load times of four days, the last of them in both, and a fifth.
    before = spark.conf.get("spark.sql.parquet.outputTimestampType")
    run_in_two_deliveries(spark, tmp_path, ridership.monthly_ridership)
    day = dt.datetime(2024, 3, 1)
    assert sorted(load_time_ranges(tmp_path / "checkpoint" / "records")) == [
        (day, day + dt.timedelta(days=3)), (day + dt.timedelta(days=3), day + dt.timedelta(days=4))
    ]
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == before


def test_stored_records_can_be_skipped_by_load_time(spark, tmp_path):
    time = dt.datetime(2024, 3, 1)
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    records = spark.createDataFrame([(1, 2024, "March", "Bus", "Adult", 1.0, "U1", time)], SCHEMA)
    records.write.parquet(landing)
    stream = ridership.read_trip_stream(spark, landing, records.schema)
    ridership.ingest_trip_counts(stream, table, checkpoint).awaitTermination()
    assert load_time_ranges(table) == [(time, time)]
