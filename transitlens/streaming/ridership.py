"""Ridership from a stream of delivered records.

Files may arrive in any order, backfills of years ago included, and no record is
dropped for being late: one delivered 400 days late still updates its month.  A
record that an earlier batch had is left out (``streaming.seen``).

Progress lives in the checkpoint folder, so a restarted query resumes from
the last committed batch: the file source replays nothing committed, and
a batch that was under way is done again from the state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlens.functions import bands
from transitlens.functions.labels import CONTACTLESS_CARD
from transitlens.functions.numeric import millions, safe_ratio
from transitlens.sources.typed import named_cards_only, service_modes_only
from transitlens.streaming.seen import part_path, time_ranges_kept, unseen_records
from transitlens.streaming.totals import merge_batch
from transitlens.streaming.versions import version_path


def read_trip_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw ridership records from Parquet files landing in
    ``folder``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(raw_stream: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_trip_counts(
    raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Appends each new record to the typed ridership table at ``table``
    (Parquet, partitioned by batch and year).  A replayed batch replaces its
    own part, so replays never duplicate rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        time_ranges_kept(batch)
        records = unseen_records(batch, batch_id, table)
        records.write.mode("overwrite").partitionBy("year").parquet(part_path(table, batch_id))

    return _run(raw_stream, write, checkpoint, available_now)


def annual_ridership(records: DataFrame) -> DataFrame:
    """Running trips in millions per year and service mode, with era."""
    return (
        service_modes_only(records)
        .groupBy("year", "travel_mode")
        .agg(F.sum("trips").alias("total"))
        .select(
            "year",
            "travel_mode",
            millions(F.col("total"), 1).alias("trips_millions"),
            bands.era("year").alias("era"),
        )
    )


def monthly_ridership(records: DataFrame) -> DataFrame:
    """Running trips per year and month for the service modes."""
    return (
        service_modes_only(records)
        .where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.sum("trips").alias("monthly_trips"))
    )


def contactless_adoption(records: DataFrame, card: str = CONTACTLESS_CARD) -> DataFrame:
    """Running contactless share per year and service mode."""
    kept = named_cards_only(service_modes_only(records))
    return (
        kept.groupBy("year", "travel_mode")
        .agg(
            F.coalesce(F.sum(F.when(F.col("card_type") == card, F.col("trips"))), F.lit(0.0)).alias(
                "contactless_trips"
            ),
            F.sum("trips").alias("total_trips"),
        )
        .withColumn(
            "contactless_ratio", F.round(safe_ratio(F.col("contactless_trips"), F.col("total_trips")), 3)
        )
    )


def run_report(
    report, raw_stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps ``report(records)`` current at ``path`` from the stream.

    The report must depend on sums of trips by year, month, mode and card only:
    it gets their running totals in place of single records.  Each batch writes
    the full result as a new version of the table (read it with
    :func:`transitlens.streaming.versions.latest`)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = merge_batch(batch, batch_id, f"{checkpoint}/totals", f"{checkpoint}/records")
        report(totals).write.mode("overwrite").parquet(version_path(path, batch_id))

    return _run(raw_stream, write, checkpoint, available_now)
