"""Validating hourly counts as they stream in.

Each micro-batch is checked once and split: accepted rows are appended to
the typed table, rejected rows (with the first failed check) to the
quarantine.  Both writes of batch ``n`` go to that batch's own folder and
replace it, so a batch replayed after a failure lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from transitlens.sources.typed import hourly_accepted, hourly_checked, hourly_rejected

BATCH_COLUMN = "batch_id"


def read_hourly_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def validate_hourly_stream(
    raw_stream: DataFrame, accepted: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = hourly_checked(batch).persist()
        try:
            hourly_accepted(checked).write.mode("overwrite").parquet(f"{accepted}/{BATCH_COLUMN}={batch_id}")
            hourly_rejected(checked).write.mode("overwrite").parquet(f"{quarantine}/{BATCH_COLUMN}={batch_id}")
        finally:
            checked.unpersist()

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All batches written to ``folder``, without the batch column."""
    return spark.read.parquet(folder).drop(BATCH_COLUMN)
