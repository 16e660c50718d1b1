"""The text operators applied to whole tables, as functions of a session and a folder.

The folder holds one Parquet table per name: ``documents``, ``labels`` and
``pages``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import (
    byte_pairs,
    conversation_repair,
    near_duplicates,
    page_text,
    piece_codec,
    quality_rules,
    repeated_passages,
    site_lines,
    source_mix,
    text_fingerprints,
    token_alignment,
    toxicity,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> F.Column:
    """A fifth of all documents, by a checksum of their ids, whose labels teach nothing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without the labels of the held-out fifth."""
    documents = read(spark, folder, "documents").select("doc_id", "text", held_out().alias("held_out"))
    known = read(spark, folder, "labels").where(~held_out())
    model = toxicity.fit_from_labels(documents.where("not held_out"), known)
    scored = toxicity.score(documents, model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with balanced source weights takes from each document."""
    return source_mix.with_mix(read(spark, folder, "documents").select("doc_id", "text", "source")).drop("text", "source")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it passes the base check and the learned rules."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(documents, read(spark, folder, "labels"))
    return quality_rules.judge(documents, rules)


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def default_piece_model() -> bytes:
    return tokenizer_file("piece_bpe_32k.model")


def with_piece_digests(documents: DataFrame, model: bytes, keep_ids: bool = False) -> DataFrame:
    """``doc_id``, the number and digest of a text's piece ids, a digest of the text decoded from them, and the ids if asked for."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec.PieceCodec(model)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                ids = [pieces[:, 0] for pieces in codec.encode_all(part.column("text").to_pylist())]
                decoded = [codec.decode(i.tolist()) for i in ids]
                columns = {
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pa.array([len(i) for i in ids], type=pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]),
                    "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded]),
                }
                if keep_ids:
                    columns["ids"] = pa.array(ids, type=pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return documents.select("doc_id", "text").mapInArrow(digest, schema)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text decoded from them."""
    return with_piece_digests(read(spark, folder, "documents"), default_piece_model())


def site_relative_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many documents of its source share."""
    return site_lines.drop_boilerplate(read(spark, folder, "documents"))


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document."""
    documents = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = text_fingerprints.lexicon(documents)
    marked = text_fingerprints.with_fingerprint(documents, "text", terms, "hashes")
    paired = text_fingerprints.with_next(marked, ["text", "hashes"])
    changed = paired.withColumn("edited", text_fingerprints.edited(F.col("text"), F.col("next_text")))
    changed = text_fingerprints.with_fingerprint(changed, "edited", terms, "edited_hashes")
    return changed.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        text_fingerprints.as_text(F.col("hashes")).alias("fingerprint"),
        text_fingerprints.as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        text_fingerprints.likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        text_fingerprints.likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of words in passages of earlier documents, and a digest of the rest."""
    cut = repeated_passages.without_repeats(read(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract_text(read(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece tokens of every document line up, and how well attested their links are."""
    byte_tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    return token_alignment.align_tokens(read(spark, folder, "documents"), byte_tokenizer, default_piece_model())


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-level ids, and a digest of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pairs.BytePairCodec(byte_pairs.read_ranks(ranks))
        written = {i: str(i) for i in codec.tokens}
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                ids = [codec.encode(t.as_py()).tolist() for t in part.column("text")]
                columns = {
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pa.array([len(i) for i in ids], type=pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(" ".join(map(written.__getitem__, i)).encode()).hexdigest() for i in ids]),
                    "decoded_sha256": pa.array([hashlib.sha256(codec.decode(i)).hexdigest() for i in ids]),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return read(spark, folder, "documents").select("doc_id", "text").mapInArrow(digest, schema)


def repair_digests(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """How every conversation is mended, with a digest of the result.

    ``messages`` are what arrived of ``conversations``."""
    repaired = conversation_repair.repair_conversations(messages, conversations)
    counts = list(conversation_repair.COUNTS)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A conversation's rows follow each other; its last one has the edits.
        found, between = hashlib.sha256(), b""
        for batch in batches:
            digests = []
            for messages, audit in zip(batch.column("messages").to_pylist(), batch.column("audit").to_pylist(), strict=True):
                for message in messages:
                    found.update(between + f"{message['role']}:{message['text']}".encode())
                    between = b"\n"
                if audit is not None:
                    digests.append(found.hexdigest())
                    found, between = hashlib.sha256(), b""
            closing = batch.filter(batch.column("audit").is_valid()).select(["conv_id", *counts, "audit"])
            yield closing.append_column("repaired_sha256", pa.array(digests, pa.string()))

    columns = ", ".join(["conv_id long", *(f"{c} long" for c in counts), "audit string", "repaired_sha256 string"])
    return repaired.mapInArrow(digest, columns)
