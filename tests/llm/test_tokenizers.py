"""Byte-level BPE and token alignment against the tokenizer libraries and plain counts, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from transitlens.llm import byte_pairs, token_alignment

PARTS = [" ", "  ", "\n", "\t", "a", "the", "'s", "é", "9", "!", " b", "日本", "🙂", "\u0085", "ing", "▁", "<s>", "<|endoftext|>", "\0"]


def made_up_texts(seed, count, most=12):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, most))) for _ in range(count)]


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.BytePairCodec(byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def test_byte_pairs_equal_the_library(codec):
    library = tiktoken.Encoding("library", pat_str=byte_pairs.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(3)
    long = ["a" * 5000, "".join(rng.choice("abcde") for _ in range(20_000)), " " * 999 + "x", "ab" * 3000]
    for text in made_up_texts(1, 5000) + long:
        ids = codec.encode(text).tolist()
        assert ids == library.encode_ordinary(text) and codec.decode(ids).decode() == text


def test_ranks_come_lowest_first_and_leftmost_first():
    rng = random.Random(2)
    entries = [(rng.randrange(1 << 18), rng.randrange(50)) for _ in range(2000)]
    queue = byte_pairs.RankQueue()
    for entry in entries:
        queue.push(*entry)
    assert [queue.pop() for _ in entries] == sorted(entries) and queue.pop() is None


def test_encoded_frames_keep_their_columns(spark, codec):
    rows = spark.createDataFrame([("x y", 1, "old"), (None, 2, "old"), ("", 3, None)], "text string, k int, ids string")
    got = {r.k: r.ids for r in byte_pairs.encode_byte_pairs(rows, tokenizer_file("byte_bpe_50k.tiktoken")).collect()}
    assert got == {1: codec.encode("x y").tolist(), 2: [], 3: []}


def plain_links(text, first, second):
    """Links, number of tokens and groups of one text, or None, by comparing all byte ranges."""
    values = token_alignment._byte_values()
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    sides = [bytes(values[c] for c in first.id_to_token(i)) for i in a], [
        bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b
    ]
    if not text or any(b"".join(side) != b" " + text.encode() for side in sides):
        return None
    ranges = []
    for side in sides:
        ends = [sum(map(len, side[: k + 1])) for k in range(len(side))]
        ranges.append(list(zip([0, *ends], ends)))
    links = [(x, y) for x, (s, e) in zip(a, ranges[0], strict=True) for y, (t, f) in zip(b, ranges[1], strict=True) if s < f and t < e]
    groups, low = [], 0
    for end in sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]}):
        inside = [",".join(str(i) for i, (s, e) in zip(ids, r, strict=True) if low <= s and e <= end) for ids, r in zip((a, b), ranges, strict=True)]
        groups.append("|".join(inside))
        low = end
    return links, len(a), len(b), groups


@pytest.mark.parametrize("block", [token_alignment.BLOCK_BYTES, 64])
def test_alignment_equals_comparing_all_ranges(spark, block):
    first = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    texts = dict(enumerate([*made_up_texts(5, 150), "the thing " * 70, None, "", "same words", "same words"]))
    plain = {k: plain_links(t or "", first, second) for k, t in texts.items()}
    count = Counter(pair for found in plain.values() if found for pair in set(found[0]))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    want = {}
    for k, found in plain.items():
        links, n_a, n_b, groups = found or ([], 0, 0, [])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        want[k] = (k, n_a, n_b, len(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), digest)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = token_alignment.align_tokens(rows, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"), block)
    assert {r.doc_id: tuple(r) for r in got.collect()} == want
    assert sum(found is None for found in plain.values()) > 5
    assert token_alignment.align_tokens(rows.where("false"), tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")).count() == 0
