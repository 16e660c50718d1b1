"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or an optional system message and then user and
assistant in turn.  Each message is kept, given another role or deleted, and
empty messages can be inserted anywhere; the cheapest edits win, and of equally
cheap ones those whose initials come first in the alphabet.

For every state of the conversation, the edits that lead there are a linked
list whose nodes are shared by all that begin alike.  A node knows its ancestors
1, 2, 4 and so on steps back and a rolling hash of the initials up to it, so
two lists are compared by searching for the longest beginning they have in
common; what the hashes call equal is checked letter by letter.

A conversation is read in order of its turns by one task, as any digest of its
whole text must be.  Messages leave as soon as no later one can change what
happens to them.  The task holds those that wait, and for each message of the
conversation its initial and a digest.

NULL roles and texts count as one space.  NULL turns come first; messages with
equal turns are taken by role and text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, RE_ROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, RE_ROLE: 2, DELETE: 3, INSERT: 2}
#: Added where a cut-off message stays.
TRUNCATED_COST = 1

#: States by what came last: nothing, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a role's initial.
NEXT = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND = (START, ASSISTANT)
#: What it costs at most to do from the first state all that can be done from the second.
CATCH_UP = {ASSISTANT: {START: 3, SYSTEM: 0, USER: 2}, USER: {START: 5, SYSTEM: 2, ASSISTANT: 2}}
#: Messages that wait before it is looked which of them are settled.
WAITING = 4096

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Edit:
    """The last of a list of edits."""

    __slots__ = ("depth", "hash", "initial", "up")

    def __init__(self, before: Edit | None, initial: str) -> None:
        self.initial = initial
        if before is None:
            self.depth, self.hash, self.up = 0, 0, ()
            return
        self.depth = before.depth + 1
        self.hash = (before.hash * _BASE + ord(initial)) % _PRIME
        # The ancestor 2**k steps back is that of the ancestor 2**(k-1) steps back.
        up = [before]
        while len(up) <= len(up[-1].up):
            up.append(up[-1].up[len(up) - 1])
        self.up = tuple(up)

    def back_to(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def initials(self, depth: int = 0) -> str:
        """The edits after the first ``depth``."""
        found, node = [], self
        while node.depth > depth:
            found.append(node.initial)
            node = node.up[0]
        return "".join(reversed(found))


def _same(one: Edit, other: Edit) -> bool:
    """Whether two lists of one length are equal; equal hashes are checked back to a shared node."""
    if one.hash != other.hash:
        return False
    while one is not other:
        if one.initial != other.initial:
            return False
        one, other = one.up[0], other.up[0]
    return True


def common(one: Edit, other: Edit) -> tuple[Edit, Edit]:
    """The ends of the longest beginning that two lists have in common, one in each."""
    depth = min(one.depth, other.depth)
    one, other = one.back_to(depth), other.back_to(depth)
    if _same(one, other):
        return one, other
    # Step back as far as the lists still differ; they part right before.
    for k in reversed(range(len(one.up))):
        if k < len(one.up) and not _same(one.up[k], other.up[k]):
            one, other = one.up[k], other.up[k]
    return one.up[0], other.up[0]


def comes_first(one: Edit, other: Edit) -> bool:
    """Whether the initials of ``one`` sort before those of ``other``."""
    a, b = common(one, other)
    if a.depth == one.depth or b.depth == other.depth:
        return one.depth < other.depth
    return one.back_to(a.depth + 1).initial < other.back_to(b.depth + 1).initial


class Message(NamedTuple):
    role: str
    text: str


class Repair:
    """Takes the messages of one conversation in order and tells how to mend it."""

    def __init__(self, waiting: int = WAITING) -> None:
        self.best: dict[int, tuple[int, Edit]] = {START: (0, Edit(None, ""))}
        self.most_waiting = waiting
        self.waiting: list[Message] = []
        self.settled, self.state = [], START
        self._insert()

    def _offer(self, best: dict[int, tuple[int, Edit]], state: int, cost: int, before: Edit, initial: str) -> None:
        known = best.get(state)
        if known is None or cost < known[0]:
            best[state] = cost, Edit(before, initial)
        elif cost == known[0]:
            edit = Edit(before, initial)
            if comes_first(edit, known[1]):
                best[state] = cost, edit

    def _insert(self) -> None:
        # An assistant's message can follow an inserted user's, never the other way round at a lower cost.
        for target, sources in ((USER, (START, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
            for source in sources:
                if source in self.best:
                    cost, edit = self.best[source]
                    self._offer(self.best, target, cost + COST[INSERT], edit, INSERT)

    def add(self, message: Message, must_go: bool, truncated: bool) -> list[Message]:
        """Take the next message, and return those of the repaired conversation that are settled by now."""
        best: dict[int, tuple[int, Edit]] = {}
        stay = TRUNCATED_COST if truncated else 0
        initial = message.role[:1]
        for state, (cost, edit) in self.best.items():
            self._offer(best, state, cost + COST[DELETE], edit, DELETE)
            if not must_go:
                kept = NEXT.get((state, initial))
                if kept is not None:
                    self._offer(best, kept, cost + stay, edit, KEEP)
                self._offer(best, ASSISTANT if state == USER else USER, cost + COST[RE_ROLE] + stay, edit, RE_ROLE)
        self.best = best
        self._insert()
        for better, others in CATCH_UP.items():
            for state, extra in others.items():
                if better in self.best and state in self.best and self.best[state][0] > self.best[better][0] + extra:
                    del self.best[state]
        self.waiting.append(message)
        return self._settle() if len(self.waiting) > self.most_waiting else []

    def _apply(self, initials: str) -> list[Message]:
        """Carry out edits that are settled on the messages that waited for them."""
        repaired, taken = [], 0
        for initial in initials:
            message = Message("", "") if initial == INSERT else self.waiting[taken]
            taken += initial != INSERT
            if initial == DELETE:
                continue
            if initial == KEEP:
                self.state = NEXT[self.state, message.role[:1]]
            else:
                self.state = ASSISTANT if self.state == USER else USER
                message = Message(ROLES[self.state], message.text)
            repaired.append(message)
        del self.waiting[:taken]
        self.settled.append(initials)
        return repaired

    def _settle(self) -> list[Message]:
        """Carry out the edits that all lists have in common, and start the lists anew after them."""
        edits = [edit for _, edit in self.best.values()]
        shared = edits[0]
        for edit in edits[1:]:
            shared, _ = common(shared, edit)
        rest = {state: (cost, edit.initials(shared.depth)) for state, (cost, edit) in self.best.items()}
        repaired = self._apply(shared.initials())
        root = Edit(None, "")
        for state, (cost, initials) in rest.items():
            edit = root
            for initial in initials:
                edit = Edit(edit, initial)
            self.best[state] = cost, edit
        return repaired

    def finish(self) -> tuple[list[Message], int, str]:
        """The last repaired messages, the cost, and the initials of all edits."""
        ends = [self.best[s] for s in SOUND if s in self.best]
        cost, edit = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or (other_cost == cost and comes_first(other, edit)):
                cost, edit = other_cost, other
        return self._apply(edit.initials()), cost, "".join(self.settled)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
#: Messages in one row of a repaired conversation.
PART = 1024


class _Conversation:
    """One conversation on its way through a task."""

    def __init__(self, key: int | None) -> None:
        self.key = key
        self.repair = Repair()
        self.counts = dict.fromkeys(COUNTS, 0)
        self.seen: set[bytes] = set()
        self.turns: tuple[int, int, int] | None = None
        self.last_initial: str | None = None
        self.ready: list[Message] = []
        self.empty = True

    def add(self, turn: int | None, role: str, text: str, last_character: str) -> None:
        self.empty = False
        if turn is not None:
            low, high, distinct = self.turns or (turn, turn, 1)
            self.turns = low, turn, distinct + (turn != high)
        digest = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if not last_character:
            fault = "blank"
        elif digest in self.seen:
            fault = "duplicate"
        else:
            fault = "" if last_character in ".!?" else "truncated"
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        if self.last_initial is not None and self.last_initial + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_initial = role[:1]
        self.ready += self.repair.add(Message(role, text), fault in ("blank", "duplicate"), fault == "truncated")

    def parts(self, closing: bool) -> Iterator[tuple]:
        """Rows of repaired messages; the closing one also has the counts and the edits."""
        audit = None
        if closing:
            if self.turns:
                low, high, distinct = self.turns
                self.counts["gaps"] = high - low + 1 - distinct
            if not self.empty:
                last, self.counts["cost"], audit = self.repair.finish()
                self.ready += last
        while len(self.ready) > PART:
            yield self.key, self.ready[:PART], None, *[None] * len(COUNTS)
            del self.ready[:PART]
        if closing:
            yield self.key, self.ready, audit or "", *self.counts.values()


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repaired conversations of the rows ``conv_id``, ``turn``, ``role`` and ``text``.

    One row per conversation: its repaired ``messages``, the initials of the
    edits as ``audit`` and their ``cost``, the missing turns as ``gaps``, and
    the messages whose first fault is to be ``blank``, ``duplicate`` or
    ``truncated``, and neighbours whose roles don't follow each other as
    ``illegal``.  Long conversations take several rows in order, of which the
    last has all but the messages.  Conversations of the frame ``conversations``
    that have no messages get an empty row."""
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("messages", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
            ("audit", pa.string()),
            *((name, pa.int64()) for name in COUNTS),
        ]
    )

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Conversation | None = None
        rows: list[tuple] = []
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                columns = [batch.column(c).slice(k, 1024).to_pylist() for c in ("conv_id", "turn", "role", "text", "last", "listed")]
                for key, turn, role, text, last, listed in zip(*columns, strict=True):
                    if current is None or key != current.key:
                        rows += current.parts(closing=True) if current else ()
                        current = _Conversation(key)
                    if not listed:
                        current.add(turn, role, text, last)
                rows += current.parts(closing=False) if current else ()
                yield _batch(rows)
                rows = []
        if current:
            yield _batch(list(current.parts(closing=True)))

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    filled = messages.select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")), F.lit(False).alias("listed")
    )
    if conversations is not None:
        ids = conversations.select("conv_id").distinct()
        filled = filled.unionByName(ids.withColumn("listed", F.lit(True)), allowMissingColumns=True)
    last = F.right(F.rtrim(F.translate("text", "\t\n\u000b\f\r", "     ")), F.lit(1))
    ordered = filled.withColumn("last", last).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    fields = "conv_id long, messages array<struct<role: string, text: string>>, audit string"
    return ordered.mapInArrow(repaired, ", ".join([fields, *(f"{name} long" for name in COUNTS)]))
