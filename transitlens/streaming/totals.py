"""Monthly ridership totals kept current by merging each batch of records.

A batch is cleared of records that earlier batches had (``streaming.seen``),
summed per year, month, mode and card type, and merged by these keys into the
totals before it.  A late record updates its group.  The work of a batch grows
with the batch, not with all records so far.

Each merge writes a new version of the table (``streaming.versions``);
readers take the highest version with ``versions.latest``.  A replayed batch
starts from the totals before it and rewrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlens.streaming.seen import remember, unseen_records
from transitlens.streaming.versions import version_path, versions_before

KEYS = ["year", "month", "travel_mode", "card_type"]


def monthly_totals(records: DataFrame) -> DataFrame:
    return records.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("trips").alias("trips"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def merge_totals(current: DataFrame, added: DataFrame) -> DataFrame:
    """Both totals as one; a NULL year or month is a key like any other."""
    return current.unionByName(added).groupBy(*KEYS).agg(
        F.sum("records").alias("records"),
        F.sum("trips").alias("trips"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def merge_batch(batch: DataFrame, batch_id: int, table: str, ledger: str) -> DataFrame:
    """Merges a batch of raw records into ``table`` and returns the totals."""
    spark = batch.sparkSession
    totals = monthly_totals(unseen_records(batch, batch_id, ledger, (*KEYS, "trips", "loaded_at")))
    if batch_id > 0:
        totals = merge_totals(versions_before(spark, table, batch_id), totals)
    totals.coalesce(1).write.mode("overwrite").parquet(version_path(table, batch_id))
    remember(batch, batch_id, ledger)
    return spark.read.parquet(version_path(table, batch_id))


def upsert_monthly_totals(
    raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table, f"{checkpoint}/records")

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
