"""The pipeline from raw documents to a tokenised mix, on documents made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_one_near_copy(spark, tmp_path):
    rng = random.Random(11)

    def line(size=14):
        return " ".join(f"w{rng.randrange(99_999)}" for _ in range(size))

    article = "\n".join(line() for _ in range(8))
    clean = ["\n".join([*(line() for _ in range(8)), "Shared footer of the site"]) for _ in range(200)]
    copies = [f"{article}\nseen {k} times" for k in range(40)]
    poor = ["# # # " * 40, "", None]
    rows = [(i, t, "en", "site", len(t or "")) for i, t in enumerate([*clean, *copies, *poor])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 240), 0) for i in range(0, 243, 3)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert kept["quality rules"] == kept["line dedup"] == set(range(240))
    assert kept["near-duplicates"] == kept["source mix"] == kept["piece encoding"] == set(range(201))
    cleaned = {r.doc_id: r.text for r in spark.read.parquet(str(tmp_path / "1")).collect()}
    assert cleaned[5] == clean[5].removesuffix("\nShared footer of the site") and cleaned[205] == copies[5]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(201))
