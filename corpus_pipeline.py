"""From raw documents to a tokenised training mix, in five stages.

Every stage takes the session, the documents that the one before kept, and the
folder of input tables, and returns a DataFrame.  ``run`` writes each stage's
result to the session's shared folder and reads it again for the next, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import near_duplicates, quality_rules, queries, site_lines, source_mix
from transitlens.llm.cluster import broadcast_if_small, checkpointed, use_checkpoints

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base check and the rules learned from the quality labels."""
    rules = quality_rules.fit_rules(docs, queries.read(spark, sf_dir, "labels"))
    return quality_rules.judge(docs.select(*COLUMNS), rules, keep_text=True).where("kept").select(*COLUMNS)


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many documents of their source repeat."""
    cleaned = site_lines.drop_boilerplate(docs.select(*COLUMNS))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Of rows that repeat an id, one stays.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    extra = broadcast_if_small(checkpointed(groups.where("not kept").select("doc_id").distinct()))
    left = docs.select(*COLUMNS).join(extra, "doc_id", "left_anti")
    repeated = checkpointed(left.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left.select(*COLUMNS)
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    mixed = source_mix.with_mix(docs.select(*COLUMNS)).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document of the mix, with digests of the ids and of the text they decode to."""
    return queries.with_piece_digests(docs, queries.default_piece_model(), keep_ids=True)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_site_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    use_checkpoints(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid4().hex}"
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
