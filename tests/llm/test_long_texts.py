"""Scores and counts of very long texts, on texts made up for the tests."""

import random

import pyarrow as pa

from transitlens.llm import quality_rules, toxicity

WORDS = 400_000


def long_text(last):
    rng = random.Random(9)
    return " ".join([*(f"w{rng.randrange(3000)}" for _ in range(WORDS)), last])


def test_the_last_word_of_a_long_text_counts_towards_its_score(spark):
    rng = random.Random(4)
    usual = [" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(1000)]
    unlabelled = [f"{t} badword" if k % 10 == 0 else t for k, t in enumerate(usual)]
    model = toxicity.fit(pa.array([f"{t} badword" for t in usual[:100]]), pa.array(unlabelled), prior=0.1)
    rows = [(1, long_text("badword")), (2, long_text("end")), (3, None), (4, "")]
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert scores[1] >= 0.5 > scores[2] and scores[3] == scores[4] < 0.5


def test_long_texts_are_counted_whole(spark):
    text = long_text("###\nsame line\nsame line")
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.with_text_counts(rows).collect()}
    assert got[1].n_words == WORDS + 5 and got[1].n_symbols == 3 and got[1].n_dup_lines == 1
    assert got[1].word_chars == len("".join(text.split())) and got[2].n_words == 0
