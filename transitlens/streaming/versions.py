"""Versioned snapshot tables.

A writer that replaces a whole result writes it to a new folder
``<table>/version=<number>``.  Spark adds a ``_SUCCESS`` file once all of a
version's files are complete, and only such versions count: a write that
fails half-way leaves the previous result in place and readable.  Readers
open the newest committed version and no other, however many exist.  Older
versions are kept; removing them is up to the storage's retention rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION = "version"


def version_path(table: str, version: int) -> str:
    return f"{table}/{VERSION}={version}"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """The complete versions of ``table`` in ascending order, by a listing
    of its folder; no data is read."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    folders = [status.getPath() for status in files.listStatus(root)]
    names = {p.getName(): p for p in folders if p.getName().startswith(f"{VERSION}=")}
    return sorted(
        int(name.split("=")[1])
        for name, path in names.items()
        if files.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))
    )


def versions_before(spark: SparkSession, table: str, version: int) -> DataFrame:
    """The newest committed version older than ``version``."""
    older = [v for v in committed_versions(spark, table) if v < version]
    if not older:
        raise FileNotFoundError(f"{table} has no complete version before {version}")
    return spark.read.parquet(version_path(table, older[-1]))


def latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version."""
    return versions_before(spark, table, 2**62)


def next_path(spark: SparkSession, table: str) -> str:
    """Where the next version of ``table`` goes."""
    return version_path(table, max(committed_versions(spark, table), default=-1) + 1)
