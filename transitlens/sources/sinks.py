"""Writing typed tables and reports.

Outputs go to a folder the caller names, each write as a new version of the
table (see :mod:`transitlens.streaming.versions`): the previous result stays
readable until the new one is complete, and after a failed write.  Tables
carrying a ``year`` column are partitioned by it so that year filters prune
files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from transitlens.streaming import versions


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: the session's
    checkpoint directory (``spark.checkpoint.dir``), else the warehouse
    directory (``spark.sql.warehouse.dir``)."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir", None)
    if not folder:
        raise RuntimeError("name a shared folder in spark.checkpoint.dir for written tables")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/transitlens/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`save_table` last completed at ``path``."""
    return versions.latest(spark, path)


def save_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Writes ``df`` as Parquet, replacing the table at ``path`` once complete.

    A partitioned table is rebalanced on its partition columns first:
    adaptive execution gathers each value's rows and splits a large value
    into tasks of the advisory partition size, so a year is written as a few
    full-size files rather than one small file from every upstream task."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(versions.next_path(df.sparkSession, path))


def save_and_register(
    spark: SparkSession, df: DataFrame, path: str, name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Writes the table, registers it under ``name`` and returns the stored
    copy, so later reports read the written files rather than recompute."""
    save_table(df, path, partition_by)
    stored = read_table(spark, path)
    if partition_by:
        stored = stored.select(*df.columns)
    stored.createOrReplaceTempView(name)
    return stored
