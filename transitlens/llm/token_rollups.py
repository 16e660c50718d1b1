"""Token totals kept up to date by signed changes.

A store holds one folder per batch, with the batch's changes already summed by
source, language and tokenizer version.  Totals are the sum over all batches.
An insert adds a document's tokens, a delete takes them away, and a revised
document does both.  Committing a batch again adds a newer commit to its folder
and only the newest counts, so a repeated commit counts once and a failed one
changes nothing.

NULL sources and languages are groups of their own; a NULL text has 0 tokens.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.llm.piece_codec import PieceCodec

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def with_token_counts(rows: DataFrame, model: bytes, text: str = "text", name: str = "tokens") -> DataFrame:
    """Replace each row's text by its number of tokens, without begin and end ids."""
    kept = rows.drop(name)
    fields = [f for f in kept.schema.fields if f.name != text]
    schema = T.StructType([*fields, T.StructField(name, T.LongType(), False)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            texts = batch.column(text)
            sizes = [n for k in range(0, len(texts), 256) for n in codec.count_all(texts.slice(k, 256).to_pylist())]
            counts = pa.array(sizes, type=pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields), counts], names=schema.names)

    return kept.mapInArrow(count, schema)


def signed_changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Rows of ``source``, ``lang``, ``tokenizer`` and ``tokens`` with the sign of what they do to the totals.

    A revised document is among the deleted rows as it was and among the
    inserted ones as it is.
    """
    parts = [(inserted, 1), (deleted, -1)]
    signed = [f.select(*KEYS, "tokens", F.lit(sign).alias("sign")) for f, sign in parts if f is not None]
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


def commit(changes: DataFrame, store: str, batch: int) -> None:
    """Add a batch of signed changes to the totals, or replace it if it was committed before."""
    sums = changes.groupBy(*KEYS).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens")
    )
    # A row of zeros lets a commit without changes still take the place of an earlier one.
    zeros = changes.sparkSession.range(1).select(*(F.lit(None).cast("string").alias(k) for k in KEYS), *map(F.lit, (0, 0)))
    # One file, so a commit is there as a whole or not at all.
    name = f"{time.time_ns():020d}-{uuid4().hex}"
    sums.union(zeros).coalesce(1).write.parquet(f"{store}/batch={int(batch)}/commit={name}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches."""
    commits = spark.read.schema(f"{TOTALS}, batch long, commit string").parquet(store)
    newest = commits.groupBy("batch").agg(F.max("commit").alias("commit"))
    summed = commits.join(newest, ["batch", "commit"], "left_semi").groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents <> 0 or tokens <> 0")
