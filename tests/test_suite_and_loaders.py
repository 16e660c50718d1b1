"""The report suite and the loaders write what they return."""

import os

from transitlens import jobs
from transitlens.plans import suite
from transitlens.sources import sinks


def test_suite_writes_each_report_and_a_rerun_replaces_it(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "suite")
    first = {r.report: r.rows for r in suite.run_report_suite(spark, source, out).collect()}
    assert set(first) == set(suite.REPORTS)
    for name, rows in first.items():
        assert sinks.read_table(spark, f"{out}/reports/{name}").count() == rows
        assert getattr(jobs, name)(spark, source).count() == rows
    again = {r.report: r.rows for r in suite.run_report_suite(spark, source, out).collect()}
    assert again == first


def test_loaders_register_their_tables(spark, data_root):
    source = os.path.join(data_root, "odd")
    stored = jobs.load_trip_counts(spark, source)
    assert spark.table("trip_counts").count() == stored.count()
    accepted = jobs.load_hourly_counts(spark, source)
    assert spark.table("hourly_quarantine").count() + accepted.count() == spark.read.parquet(
        os.path.join(source, "hourly_counts.parquet")).count()
