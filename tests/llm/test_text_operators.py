"""Text operators against plain Python versions, on small texts made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from transitlens.llm import (
    near_duplicates,
    page_text,
    piece_codec,
    quality_rules,
    repeated_passages,
    site_lines,
    source_mix,
    text_fingerprints,
    token_rollups,
    toxicity,
)
from transitlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(seed=1, n=60):
    """Random texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]

    def text(size):
        return " ".join(rng.choice(vocabulary) for _ in range(size))

    passage = text(30)
    texts = [text(rng.randint(20, 120)) for _ in range(n)]
    for k in range(0, n, 5):
        words = texts[k].split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
        texts.append(f"{text(10)}\n{passage}  {text(5)}")
    return texts + [texts[0], texts[1], texts[1], "", None, " \n ", "One", "one", "a b c d", "A b c d", "x " * 50, "é ü\ta"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 0) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups_of_all_pairs(texts):
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            shared = len(texts[a] & texts[b])
            if a < b and shared and 100 * shared >= 75 * len(texts[a] | texts[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_near_duplicate_groups_equal_all_pairs(documents, empty):
    texts = {r.doc_id: shingles(r.text) for r in documents.collect()}
    group = groups_of_all_pairs(texts)
    got = by_id(near_duplicates.near_duplicate_groups(documents))
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in texts.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_no_link_between_short_texts_is_missed(spark):
    rng = random.Random(8)
    texts = []
    for size in [8] * 60 + [rng.randint(5, 60) for _ in range(200)]:
        words = [f"w{rng.randrange(5000)}" for _ in range(size)]
        texts += [" ".join(words), " ".join(words[: size - max(1, (size - 4) // 4)])]
    got = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {i: r.component_id for i, r in got.items()} == groups_of_all_pairs({i: shingles(t) for i, t in enumerate(texts)})


def test_large_buckets_of_one_template_miss_no_link(spark):
    """Texts that share a template only, with near copies of some of them, against comparing all pairs."""
    rng = random.Random(12)
    template = " ".join(f"t{k}" for k in range(110))
    own = [[f"w{rng.randrange(10**6)}" for _ in range(70)] for _ in range(500)]
    texts = [f"{template} {' '.join(words)}" for words in own] + [f"{template} {' '.join(words[:-9])}" for words in own[::25]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = by_id(near_duplicates.near_duplicate_groups(frame))
    assert {i: r.component_id for i, r in got.items()} == {i: i if i < 500 else 25 * (i - 500) for i in got}


def test_sketch_estimates_follow_the_overlap():
    words = [f"w{k}" for k in range(1200)]
    one, other = " ".join(words[:1000]), " ".join(words[200:])
    registers = near_duplicates.sketches(*near_duplicates.run_sets(pa.array([one, other], pa.large_string())))
    assert abs(near_duplicates.estimate(registers[:1], registers[1:])[0] - 796 / 1196) < 0.12


def test_long_chains_are_one_component(spark):
    links = [*((k, k + 1) for k in range(40)), (100, 99)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_components_of_few_links_take_few_jobs(spark):
    # Every job leaves its plan, stages and threads in the driver's memory.
    context = spark.sparkContext
    context.setJobGroup("few-links", "components of a chain")
    try:
        got = connected_components(spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")).collect()
        jobs = len(context.statusTracker().getJobIdsForGroup("few-links"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        context.setLocalProperty("spark.job.description", None)
    assert {tuple(r) for r in got} == {(i, 0) for i in range(41)}
    assert jobs < 100


def test_passages_of_earlier_documents_are_removed(documents, empty):
    first, want = {}, {}
    for row in sorted(documents.collect(), key=lambda r: r.doc_id):
        words = WORD.findall(row.text or "")
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, w in enumerate(windows) if first.setdefault(w, row.doc_id) < row.doc_id for j in range(13)}
        want[row.doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {i: (r.n_words, r.n_removed, r.kept) for i, r in by_id(repeated_passages.without_repeats(documents)).items()}
    assert got == want and sum(r[1] for r in got.values()) > 300
    assert repeated_passages.without_repeats(empty).count() == 0


def test_text_counts_equal_plain_counts(documents):
    def plain(text):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)

    got = by_id(quality_rules.with_text_counts(documents, keep_text=True))
    assert all(tuple(r[c] for c in quality_rules.COUNTS[:5]) == plain(r.text) for r in got.values())


def test_rules_find_poor_texts_they_have_not_seen(spark):
    rng = random.Random(3)
    poor = [" ".join(f"w{rng.randrange(999)}###" for _ in range(80)) for _ in range(60)]
    good = [" ".join(f"w{rng.randrange(999)}" for _ in range(80)) for _ in range(200)]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(poor + good)]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(0, 260, 2)] + [(1, None)], "doc_id long, quality int")
    rules = quality_rules.fit_rules(documents, labels)
    assert all(r.kept == (i >= 60) for i, r in by_id(quality_rules.judge(documents, rules)).items())
    assert quality_rules.learn_rules(quality_rules.with_text_counts(documents).toPandas(), np.zeros(260, bool)) == []


def test_toxic_texts_are_found_without_clean_examples():
    rng = random.Random(4)

    def text(toxic):
        words = [f"w{rng.randrange(3000)}" for _ in range(60)]
        return " ".join([*words, rng.choice(["badword", "worseword"])] if toxic else words)

    unlabelled = [text(k % 10 == 0) for k in range(1000)]
    model = toxicity.fit(pa.array([text(True) for _ in range(100)]), pa.array(unlabelled), prior=0.1)
    held_out = model.scores(pa.array([text(True) for _ in range(50)] + [text(False) for _ in range(50)] + [""], pa.large_string()))
    assert (held_out[:50] >= 0.5).all() and (held_out[50:] < 0.5).all()


def test_toxicity_is_learned_where_every_text_has_a_label(spark):
    # Made-up texts; a tenth of them has a telling word.
    rng = random.Random(5)
    rows = [(i, " ".join([f"w{rng.randrange(2000)}" for _ in range(40)] + ["badword"] * (i % 10 == 0))) for i in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_from_labels(documents, documents.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic")))
    assert all((r.score >= 0.5) == (r.doc_id % 10 == 0) for r in toxicity.score(documents, model).collect())


def test_near_copies_of_an_article_keep_its_lines(spark):
    # Made-up pages: 200 different ones and 40 copies of one article that differ in a line.
    rng = random.Random(6)

    def line():
        return " ".join(f"w{rng.randrange(9999)}" for _ in range(12))

    article = "\n".join(line() for _ in range(6))
    texts = ["\n".join([*(line() for _ in range(6)), "shared footer"]) for _ in range(200)] + [f"{article}\nseen {k} times" for k in range(40)]
    pages = spark.createDataFrame([(i, t, "s", 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, source string, site_key int, dropped_lines int")
    got = by_id(site_lines.drop_boilerplate(pages))
    assert got[210].text == texts[210] and got[7].text == texts[7].removesuffix("\nshared footer") and got[7].site_key == 1


def test_mix_meets_its_targets(documents, empty):
    rows = source_mix.with_mix(documents).collect()
    taken, targets = Counter(), {r.source: r.target for r in rows}
    for r in rows:
        assert r.size == len(WORD.findall(r.text or "")) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert abs(sum(targets.values()) - sum(r.size for r in rows)) < 1e-6
    assert source_mix.with_mix(empty).count() == 0


def test_rates_solve_the_balance_and_depend_on_size(spark):
    sizes = [("a", k) for k in (5, 50, 500) for _ in range(20)] + [("b", k) for k in (10, 400) for _ in range(9)] + [(None, 7)]
    totals = {s: sum(k for t, k in sizes if t == s) for s in ("a", "b", None)}
    targets = {"a": 0.4 * totals["a"], "b": 2.5 * totals["b"], None: 3.0 * totals[None]}
    frame = spark.createDataFrame([(s, n, float(targets[s])) for s, n in totals.items()], "source string, source_size long, target double")
    tilts = {r.source: r.tilt for r in source_mix.balanced_tilts(spark.createDataFrame(sizes, "source string, size long"), frame).collect()}
    rates = {(s, k): min(3.0, np.exp(tilts[s] * k)) for s, k in sizes}
    assert all(sum(k * rates[t, k] for t, k in sizes if t == s) == pytest.approx(targets[s]) for s in totals)
    assert rates["a", 5] > rates["a", 50] > rates["a", 500] and rates["b", 10] < rates["b", 400]


def test_mixes_keep_clashing_columns_and_agree(spark):
    rows = [(i, "word " * (i % 40), f"s{i % 4}", i) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, last_turn long")
    first, again = (by_id(source_mix.with_mix(f)) for f in (frame, frame.repartition(7)))
    assert first == again and all(r.last_turn == i for i, r in first.items())


def test_capped_targets_are_shared_out_again(spark):
    totals = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 10), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(totals).collect()}
    assert got == {"a": 960.0, "b": 30.0, "c": 30.0, None: 0.0}


def test_lines_of_many_pages_go_but_copies_of_a_page_stay(spark, empty):
    # Made-up pages: a shared footer, and one page collected many times.
    pages = [(i, f"text {i}\n\nshared footer", "en", "s", 0) for i in range(30)] + [(99 + i, "copy", "en", "s", 0) for i in range(20)]
    got = by_id(site_lines.drop_boilerplate(spark.createDataFrame([*pages, (500, None, None, None, None)], SCHEMA)))
    assert got[3].text == "text 3\n" and got[3].n_removed == 1
    assert got[100].text == "copy" and got[500].text is None
    assert site_lines.drop_boilerplate(empty).count() == 0


def test_next_document_across_ranges_of_uneven_ids(spark, monkeypatch):
    monkeypatch.setattr(text_fingerprints, "RUN", 5)
    monkeypatch.setattr(text_fingerprints, "RANGES", 7)
    ids = [*range(300), *range(10**6, 10**6 + 100), 10**15, -5]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in text_fingerprints.with_next(rows, ["text"]).collect()}
    down = sorted(ids, reverse=True)
    assert got == {a: str(b) for a, b in zip(down, down[1:] + down[:1], strict=True)}


def test_next_document_and_equal_fingerprints(documents):
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    got = by_id(text_fingerprints.with_next(rows, ["text"]))
    ids = sorted(got, reverse=True)
    assert all(got[a].next_text == got[b].text for a, b in zip(ids, ids[1:] + ids[:1], strict=True))
    terms = text_fingerprints.lexicon(rows)
    prints = text_fingerprints.with_fingerprint(rows, "text", terms, "f").withColumn("f", text_fingerprints.as_text(F.col("f")))
    by_text = {}
    assert all(by_text.setdefault(r.text, r.f) == r.f for r in prints.collect())
    assert len(set(by_text.values())) > 60


def test_texts_move_once_to_their_neighbours(documents):
    rows = documents.select("doc_id", "text", F.array(F.lit(1)).alias("hashes"))
    plan = text_fingerprints.with_next(rows, ["text", "hashes"])._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(_in", plan)) == 1 and len(re.findall(r"\bWindow \[", plan)) == 1


def test_fingerprints_equal_plain_hashing(documents):
    """Lexicon, edited texts and likeness against plain Python, up to the hash of a term list."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = {r.doc_id: sorted({w for w in re.split(r"[\x20\x09-\x0D]+", r.text.lower()) if w}) for r in rows.collect()}
    hashes = {r.w: r.h for r in rows.select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("w")).distinct().select("w", F.xxhash64("w").alias("h")).collect()}
    counts = Counter(w for found in words.values() for w in found)
    low, high = (np.exp(-x) * len(words) for x in reversed(text_fingerprints.IDF_BAND))
    band = {w for w, n in counts.items() if n > 1 and np.ceil(low) <= n <= np.floor(high)}

    def chosen(found):
        known = [w for w in found if w in band] or found
        masks = [((1 << halvings) - 1) << k for k, halvings in enumerate(text_fingerprints.SUBSETS)]
        return [tuple(sorted(hashes[w] for w in known if hashes[w] & m == 0)) for m in masks]

    got = by_id(text_fingerprints.with_fingerprint(rows, "text", text_fingerprints.lexicon(rows), "f"))
    want = {i: chosen(found) for i, found in words.items()}
    for a, b in zip(sorted(got), sorted(got)[1:]):
        assert [x == y for x, y in zip(got[a].f, got[b].f, strict=True)] == [x == y for x, y in zip(want[a], want[b], strict=True)]
    assert all((h == 0) == (not terms) for i in got for h, terms in zip(got[i].f, want[i], strict=True))


def test_terms_of_few_documents_tell_texts_apart(spark):
    # Every text has a usual word and ten words that only two others of 1,000 have.
    texts = ["usual " * (k < 100) + " ".join(f"w{k // 3}x{n}" for n in range(10)) for k in range(1000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = text_fingerprints.lexicon(rows)
    prints = text_fingerprints.with_fingerprint(rows.where("doc_id < 99"), "text", terms, "f")
    assert prints.select("f").distinct().count() == 33


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_equal_the_library_and_cover_the_source(model):
    codec = piece_codec.PieceCodec(model)
    texts = [*made_up_texts(), "  a  b ", "日本 🙂", "a\n\nb", "▁x ▁", "▁ \né", "a▁ b", "<s> </s>", " lead", "trail "]
    want = codec.library.encode([t or "" for t in texts], add_bos=True, add_eos=True)
    for text, ids, rows, size in zip(texts, want, codec.encode_all(texts), codec.count_all(texts), strict=True):
        assert rows[:, 0].tolist() == ids and size == len(ids) - 2
        source = (text or "").encode()
        assert b"".join(source[a:b] for _, a, b in rows.tolist()) == source


def test_character_map_equals_the_library():
    rng = random.Random(5)
    library = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True
    )
    normalise = piece_codec.Normaliser(library.serialized_model_proto())
    for _ in range(500):
        text = "".join(rng.choice("aB é①ﬁ㌔ ｱﾞ\t½Ⅷ한 ̈u") for _ in range(rng.randint(0, 12)))
        assert normalise(text)[0] == library.normalize(text)


def test_token_totals_follow_signed_changes(spark, model, tmp_path):
    rows = [("a b c", "s", "en", "v1"), ("d e", "s", "en", "v1"), (None, None, None, "v1")]
    counted = token_rollups.with_token_counts(spark.createDataFrame(rows, "text string, source string, lang string, tokenizer string"), model)
    store = str(tmp_path / "totals")
    token_rollups.commit(token_rollups.signed_changes(inserted=counted), store, 1)
    before = {r.source: (r.documents, r.tokens) for r in token_rollups.totals(spark, store).collect()}
    assert before == {"s": (2, 5), None: (1, 0)}
    for _ in range(2):
        token_rollups.commit(token_rollups.signed_changes(deleted=counted.where("tokens = 2")), store, 2)
    assert {r.source: (r.documents, r.tokens) for r in token_rollups.totals(spark, store).collect()} == {"s": (1, 3), None: (1, 0)}
    token_rollups.commit(token_rollups.signed_changes(deleted=counted.where("false")), store, 2)
    assert {r.source: (r.documents, r.tokens) for r in token_rollups.totals(spark, store).collect()} == before


def test_main_text_is_what_fills_the_slots(spark):
    # Made-up pages.
    page = (
        '<body><div class="cookie-notice">ok?</div><header>Site</header><nav><a>x</a></nav><article><header><h1>T {0}</h1></header>'
        "<p>one &amp; <b>two</b><br>three<p>four <script>var t='</p>';</script></p><div class='ad'>buy</div>"
        "<section id='comments'><p>first!</p></section></article><aside>more</aside><footer>end</footer>"
    )
    bare = "<body><div><span>Fixed words</span></div><div><p>own text {0}</p></div></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(3)] + [(9, None, None), (10, "not a url", "")]
    rows += [(20 + i, "http://b.example/", bare.format(i)) for i in range(8)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "T 1\n\none & two three\n\nfour"
    assert got[9] == got[10] == "" and got[22] == "own text 2"


def test_fixed_text_inside_articles_goes_but_copied_articles_stay(spark):
    # Made-up pages: a notice in every article of one site, and one article under many addresses of another.
    rng = random.Random(6)
    body = " ".join(f"w{rng.randrange(999)}" for _ in range(120))
    page = "<body><article><h1>T {0}</h1><p>own text {0}</p><div><p>Read our terms</p></div></article></body>"
    copy = "<body><article><h1>Title</h1><p>{1}</p><p>seen {0} times</p></article></body>"
    rows = [(i, "http://a.example/", page.format(i)) for i in range(8)]
    rows += [(20 + i, "http://b.example/", copy.format(i, body)) for i in range(12)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "T 3\n\nown text 3"
    assert got[25] == f"Title\n\n{body}\n\nseen 5 times"


def test_articles_inside_comments_do_not_mark_the_main_text():
    # A made-up page.
    page = "<body><div><p>the story</p></div><div class='comments'><article>first!</article></div></body>"
    blocks, _ = page_text.read_page(page)
    assert [b.text for b in page_text.page_slots(blocks)] == ["the story"]


@pytest.mark.parametrize(
    "page",
    [
        "<body><article><svg class='i' /><p>One</p><p>Two</p></article></body>",
        "<body><form action='x'><input name='state'><nav>menu</nav><article><p>One</p><p>Two</p></article></form></body>",
        "<body><div class='layout has-sidebar'><article><p>One</p><p>Two</p></article><div class='right sidebar'>ad</div></div></body>",
        "<body><div class='modal-page'><main><p>One</p><form><p>Write to us</p></form><p>Two</p></main></div></body>",
    ],
)
def test_articles_inside_wrappers_are_found(page):
    # Made-up pages.
    assert [b.text for b in page_text.page_slots(page_text.read_page(page)[0])] == ["One", "Two"]
