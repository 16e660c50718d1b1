"""Filters of repeated keys: none is missed, few others pass, and a key costs four bytes."""

import numpy as np

from transitlens.llm import repeated_passages
from transitlens.llm.key_filter import PACKED_KEYS, key_filter, packed_keys


def test_filter_holds_all_repeated_keys_and_few_others(spark):
    keys = np.random.default_rng(1).integers(0, 2**64, 60_000, dtype=np.uint64)
    # Every third key occurs in a second text.
    rows = [r for part in (keys, keys[::3]) for b in packed_keys([part]) for r in b.to_pylist()]
    assert sum(len(r["keys"]) for r in rows) == 4 * (len(keys) + len(keys[::3]))
    packed = spark.createDataFrame([(r["range"], r["keys"]) for r in rows], PACKED_KEYS)
    held = key_filter(packed).may_hold(keys)
    assert held[::3].all() and held.sum() < 1.1 * len(keys[::3])
    assert key_filter(packed, repeated=False).may_hold(keys).all()


def test_only_repeated_passages_are_compared(spark):
    # Made-up texts: 200 different ones, two of which share a passage of 20 words.
    shared = " ".join(f"s{k}" for k in range(20))
    texts = [" ".join(f"w{i}-{k}" for k in range(100)) + (f" {shared}" if i < 2 else "") for i in range(200)]
    rows = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "doc_id long, part long, text string")
    passages = repeated_passages.shared_passages(rows, repeated_passages.shared_symbols(rows))
    found = repeated_passages.suspects(rows, passages)
    assert 16 <= found.count() < 200
    assert {(r.doc_id, tuple(sorted(r.places))) for r in repeated_passages.repeated_places(rows).collect()} == {(1, tuple(range(100, 108)))}
