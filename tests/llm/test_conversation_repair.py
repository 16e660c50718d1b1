"""Conversation repair against trying all edits, on chat messages made up for the tests."""

import hashlib
import random
from itertools import product

import pytest

from transitlens.llm import conversation_repair, queries
from transitlens.llm.conversation_repair import Message, Repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """The cheapest edits by trying every combination: cost, initials and repaired messages."""
    best = None
    inserts = ["", "I", "II"]
    for choice in product(*(("D",) if must_go else ("D", "K", "R") for _, must_go, _ in rows)):
        for gaps in product(inserts, repeat=len(rows) + 1):
            last, cost, out = "", 0, []
            audit = gaps[0] + "".join(e + g for e, g in zip(choice, gaps[1:], strict=True))
            left = iter(rows)
            for edit in audit:
                message, _, cut = (Message("", ""), 0, 0) if edit == "I" else next(left)
                cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (edit in "KR" and cut)
                if edit == "D":
                    continue
                initial = message.role[:1] if edit == "K" else ("a" if last == "u" else "u")
                if not initial or initial not in FOLLOWS[last]:
                    break
                last = initial
                out.append(message if edit == "K" else Message({"u": "user", "a": "assistant"}[initial], message.text))
            else:
                if last in ("", "a") and (best is None or (cost, audit) < best[:2]):
                    best = cost, audit, out
    return best


@pytest.mark.parametrize("waiting", [conversation_repair.WAITING, 0])
def test_edits_are_the_cheapest_and_the_first_of_equals(waiting):
    rng = random.Random(7)
    for _ in range(400):
        rows = [
            (Message(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", " ", ""]), f"t{k}"), rng.random() < 0.2, rng.random() < 0.3)
            for k in range(rng.randint(0, 4))
        ]
        repair, out = Repair(waiting), []
        for row in rows:
            out += repair.add(*row)
        last, cost, audit = repair.finish()
        assert (cost, audit, out + last) == cheapest(rows)


def test_settling_early_changes_nothing():
    rng = random.Random(9)
    for _ in range(60):
        rows = [(Message(rng.choice(["system", "user", "assistant", "x"]), str(k)), rng.random() < 0.3, rng.random() < 0.3) for k in range(200)]
        results = []
        for waiting in (1000, 3):
            repair, out = Repair(waiting), []
            for row in rows:
                out += repair.add(*row)
            assert waiting > 3 or len(repair.waiting) < 150
            last, cost, audit = repair.finish()
            results.append((out + last, cost, audit))
        assert results[0] == results[1]


def test_faults_gaps_and_digests(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 3, "user", "Hi."), (1, 4, "assistant", " \n"), (1, 4, "user", "And now \t"),
        (2, None, None, None), (3, 5, "system", "Be kind."), (3, 6, "user", "Why?"), (3, 7, "assistant", "Because."),
    ]
    # Conversation 8 is longer than one row of messages.
    rows += [(8, k, ("user", "assistant")[k % 2], f"line {k}.") for k in range(3000)]
    listed = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 8)], "conv_id long")
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in queries.repair_digests(frame, listed).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    # Columns: gaps, blank, duplicate, truncated, illegal, cost, audit, digest.
    # Dropping the cut-off message costs as much as answering it.
    assert got[1] == (1, 1, 1, 1, 0, 9, "KKDDD", digest("user:Hi.\nassistant:Hello!"))
    assert got[2] == (0, 1, 0, 0, 0, 3, "D", digest(""))
    assert got[3] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Why?\nassistant:Because."))
    assert got[4] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert got[8] == (0, 0, 0, 0, 0, 0, "K" * 3000, digest("\n".join(f"{r}:{t}" for c, _, r, t in rows if c == 8)))
    assert conversation_repair.repair_conversations(frame.where("false")).count() == 0
