"""Readers, sinks and the generic reject split."""

import pytest
from pyspark.sql import functions as F

from transitlens.operators.quality import split_rejects
from transitlens.sources import raw as R
from transitlens.sources import sinks, typed


def test_csv_text_with_quoted_commas_and_crlf_round_trips(spark, tmp_path):
    # Made-up survey rows in the CSV layout: an index column, headers that
    # differ from column names, a quoted attribute holding commas and
    # quotes, Windows line ends.
    text = (
        ',Year,Mode,Service Driver,Attribute,Metric,Score\r\n'
        '0,2016,TRAIN ,Timeliness,"Waiting time, including ""delays""",% satisfied,0.79\r\n'
        '1,2016,Ferry,overall,Overall,% satisfied,0.97\r\n'
    )
    path = tmp_path / "scores.csv"
    path.write_bytes(text.encode())
    columns = {"_c0": "row_id", "Year": "year", "Mode": "travel_mode", "Service Driver": "service_driver",
               "Attribute": "service_attribute", "Metric": "metric", "Score": "score"}
    raw = R.read_csv_text(spark, str(path), columns)
    rows = typed.satisfaction_scores(raw).orderBy("row_id").collect()
    assert [(r.row_id, r.travel_mode, r.service_driver) for r in rows] == [(0, "Train", "Timeliness"), (1, "Ferry", "Overall")]
    assert rows[0].service_attribute == 'Waiting time, including "delays"'
    assert rows[0].score == 0.79 and rows[0].year == 2016


def test_saved_tables_are_partitioned_and_registered(spark, tmp_path):
    df = spark.createDataFrame([(1, 2020, "a"), (2, 2021, "b")], "id long, year int, v string")
    stored = sinks.save_and_register(spark, df, str(tmp_path / "t"), "t_saved", ("year",))
    assert stored.columns == ["id", "year", "v"]
    assert sorted(p.name for p in (tmp_path / "t/version=0").iterdir() if p.name.startswith("year=")) == ["year=2020", "year=2021"]
    assert spark.table("t_saved").count() == 2
    # a rerun replaces the table
    sinks.save_and_register(spark, df.limit(1), str(tmp_path / "t"), "t_saved", ("year",))
    assert spark.table("t_saved").count() == 1


def test_split_rejects_names_the_first_failed_rule(spark):
    df = spark.createDataFrame([(1, 5), (2, -1), (None, -1), (4, None)], "a int, b int")
    good, bad = split_rejects(df, [("no_a", F.col("a").isNotNull()), ("negative_b", F.col("b") >= 0)])
    assert [tuple(r) for r in good.collect()] == [(1, 5)]
    assert sorted((r.a, r.reason) for r in bad.collect() if r.a is not None) == [(2, "negative_b"), (4, "negative_b")]
    assert [r.reason for r in bad.collect() if r.a is None] == ["no_a"]


def test_feeds_read_with_their_declared_schema(spark, tmp_path):
    rows = [("2024", "9:00", "x")]
    spark.createDataFrame(rows, "day_text string, holiday_name string, extra string").write.parquet(
        R.feed_path(str(tmp_path), R.HOLIDAY_CALENDAR)
    )
    holidays = R.read_feed(spark, str(tmp_path), R.HOLIDAY_CALENDAR)
    # Only the declared columns, in declared order and types; extra columns stay out.
    assert holidays.dtypes == [("day_text", "string"), ("holiday_name", "string")]
    assert holidays.collect()[0].day_text == "2024"


def test_a_feed_without_a_declared_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([("1/01/2024", "x")], "day_text string, holiday string").write.parquet(
        R.feed_path(str(tmp_path), R.HOLIDAY_CALENDAR)
    )
    with pytest.raises(ValueError, match="lacks the columns holiday_name"):
        R.read_feed(spark, str(tmp_path), R.HOLIDAY_CALENDAR)


def test_a_failed_write_leaves_the_previous_table(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.save_table(spark.range(3), path)
    broken = spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        sinks.save_table(broken, path)
    assert sinks.read_table(spark, path).count() == 3
    sinks.save_table(spark.range(4), path)
    assert sinks.read_table(spark, path).count() == 4
