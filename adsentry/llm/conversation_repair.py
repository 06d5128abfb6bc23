"""Repair of damaged conversations with the cheapest edits.

A well-formed conversation has one optional system message, then user and
assistant messages in turn, the last by the assistant; an empty one is fine
too. Every message is kept, given another role, or deleted, and empty ones may
be inserted. Blank messages and repeats of an earlier message must go; one
that breaks off can stay at a price (see ``COSTS``).

The cheapest edits are found as in Viterbi decoding: for each state of the
role order, the best edits so far survive. They form a tree of back pointers
with reference counts. As soon as all survivors share an ancestor, the edits up
to it are settled and leave the task, so a conversation is never held whole.
States that another one can replace at less cost are given up. Of edits with
equal cost, those whose initials come first in ASCII win; for that, survivors
are compared back to where they part.

Order within a conversation is by turn (nulls first), role and text. Nulls in
role or text read as one space, and rows without ``conv_id`` are one
conversation. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COSTS = {"Keep": 0, "Rerole": 3, "Delete": 4, "Insert": 3}
# Added when a truncated message is not deleted.
TRUNCATED_COST = 3
SPACE = " \t\n\v\f\r"
# Edits are handed on in batches of so many rows.
BATCH_ROWS = 4096

# What has been written so far, and what may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
_WRITES = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
_KEEPS = {(START, "s"): SYSTEM, **{(state, role[0]): after for state, (role, after) in _WRITES.items()}}
# What it costs at most to go on from the first state as the second one would.
_REPLACES = {
    (ASSISTANT, USER): 3, (USER, ASSISTANT): 3, (ASSISTANT, SYSTEM): 0, (USER, SYSTEM): 3, (START, SYSTEM): 0, (START, USER): 3,
    (START, ASSISTANT): 6, (SYSTEM, USER): 3, (SYSTEM, ASSISTANT): 6, (ASSISTANT, START): 4, (USER, START): 7, (SYSTEM, START): 6,
}

EDITS = (
    "conv_id long, position long, edit string, turn long, role string, text string, old_role string, fault string, cost long"
)


class _Step:
    """An edit with a pointer to the one before; ``uses`` counts later steps and survivors that point here."""

    __slots__ = ("before", "depth", "edit", "row", "role", "uses")

    def __init__(self, before: _Step | None, edit: str, row: tuple | None, role: str):
        self.before, self.edit, self.row, self.role, self.uses = before, edit, row, role, 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.uses += 1


def _release(step: _Step | None) -> None:
    """Forget a step that nothing uses, and those before it that only it used."""
    while step and not step.uses and step.before:
        step, gone = step.before, step
        gone.before = None
        step.uses -= 1


def _comes_first(a: _Step, b: _Step) -> bool:
    """Whether the edits up to ``a`` come before those up to ``b`` in ASCII order of their initials."""
    left: list[str] = []
    right: list[str] = []
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.edit[0])
            a = a.before
        else:
            right.append(b.edit[0])
            b = b.before
    return left[::-1] < right[::-1]


class _Repair:
    """The survivors of one conversation."""

    def __init__(self) -> None:
        self.root = _Step(None, "", None, "")
        self.best: dict[int, tuple[int, _Step]] = {}
        self.next_look = BATCH_ROWS
        self._offer(START, 0, self.root)
        self._insert()

    def _offer(self, state: int, cost: int, step: _Step) -> None:
        known = self.best.get(state)
        if known is None or cost < known[0] or cost == known[0] and _comes_first(step, known[1]):
            step.uses += 1
            self.best[state] = cost, step
            if known:
                known[1].uses -= 1
                _release(known[1])
        else:
            _release(step)

    def _insert(self) -> None:
        for _ in range(2):
            for state in sorted(self.best):
                cost, step = self.best[state]
                role, after = _WRITES[state]
                if after not in self.best or self.best[after][0] >= cost + COSTS["Insert"]:
                    self._offer(after, cost + COSTS["Insert"], _Step(step, "Insert", None, role))
        for state, (cost, step) in list(self.best.items()):
            if any(cost > other + _REPLACES[by, state] for by, (other, _) in self.best.items() if by != state):
                del self.best[state]
                step.uses -= 1
                _release(step)

    def add(self, row: tuple) -> Iterator[_Step]:
        """Take the next message (turn, role, text, fault); returns the edits settled by now."""
        _, role, _, fault = row
        before, self.best = self.best, {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, step) in before.items():
            self._offer(state, cost + COSTS["Delete"], _Step(step, "Delete", row, role))
            if fault in ("blank", "duplicate"):
                continue
            kept = _KEEPS.get((state, role[:1]))
            if kept is not None:
                self._offer(kept, cost + COSTS["Keep"] + extra, _Step(step, "Keep", row, role))
            other, after = _WRITES[state]
            self._offer(after, cost + COSTS["Rerole"] + extra, _Step(step, "Rerole", row, other))
        for _, step in before.values():
            step.uses -= 1
            _release(step)
        self._insert()
        deepest = next(iter(self.best.values()))[1]
        if deepest.depth < self.next_look:
            return iter(())
        settled = self._settled(deepest)
        # Looking again only after as many steps as are open keeps the cost of looking constant per step.
        self.next_look = deepest.depth + max(BATCH_ROWS, deepest.depth - self.root.depth)
        return settled

    def _settled(self, step: _Step) -> Iterator[_Step]:
        """The edits from the root to the last step that all survivors share."""
        path = []
        while step is not self.root:
            path.append(step)
            step = step.before
        shared = []
        while path and self.root.uses == 1:
            self.root = path.pop()
            self.root.before.uses -= 1
            self.root.before = None
            shared.append(self.root)
        return iter(shared)

    def finish(self) -> Iterator[_Step]:
        """The remaining edits of the cheapest way to a whole conversation."""
        ends = [self.best[state] for state in (START, ASSISTANT) if state in self.best]
        cost, step = ends[0]
        for other, end in ends[1:]:
            if other < cost or other == cost and _comes_first(end, step):
                cost, step = other, end
        path = []
        while step is not self.root:
            path.append(step)
            step = step.before
        return reversed(path)


def _fault(text: str, repeated: bool) -> str | None:
    end = text.rstrip(SPACE)
    if not end:
        return "blank"
    return "duplicate" if repeated else "truncated" if end[-1] not in ".!?" else None


def _edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All edits, from messages sorted by conversation and order."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()),
        ("text", pa.string()), ("old_role", pa.string()), ("fault", pa.string()), ("cost", pa.int64()),
    ])
    out: list[tuple] = []
    position = 0

    def write(conv_id: int | None, steps: Iterator[_Step]) -> Iterator[pa.RecordBatch]:
        nonlocal position
        for step in steps:
            turn, old_role, text, fault = step.row or (None, None, "", None)
            cost = COSTS[step.edit] + (TRUNCATED_COST if fault == "truncated" and step.edit != "Delete" else 0)
            out.append((conv_id, position, step.edit, turn, step.role, text, old_role, fault, cost))
            position += 1
            if len(out) >= BATCH_ROWS:
                yield flush()

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
        out.clear()
        return batch

    current, repair = None, None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "copies", "first")]
        for conv_id, turn, role, text, copies, first in zip(*columns):
            if repair is None or conv_id != current:
                if repair:
                    yield from write(current, repair.finish())
                current, repair, position = conv_id, _Repair(), 0
            for copy in range(copies):
                yield from write(conv_id, repair.add((turn, role, text, _fault(text, copy > 0 or not first))))
    if repair:
        yield from write(current, repair.finish())
    if out:
        yield flush()


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per edit of ``conversations`` (conv_id, turn, role, text).

    ``position`` numbers the edits of a conversation in order. Rows with
    ``edit`` Keep, Rerole or Insert make up the repaired conversation with
    their ``role`` and ``text``; ``old_role`` and ``fault`` (blank, duplicate,
    truncated or null) tell of the message as it was. An empty table gives an
    empty result.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).alias("r")
    place = lambda turn: F.struct(F.col(turn).isNotNull().alias("known"), F.col(turn).alias("turn"))
    first = rows.groupBy("conv_id", "role", "text").agg(F.min(place("turn")).alias("place")).alias("f")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("conv_id", "role", "text")]
    marked = rows.join(first, same[0] & same[1] & same[2]).select("r.*", (place("r.turn").eqNullSafe(F.col("f.place"))).alias("first"))
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_edits, EDITS)


_SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from its edits in order."""
    names = [part.split()[0] for part in _SUMMARY.split(", ")]
    done: list[dict] = []
    now: dict | None = None
    audit: list[str] = []
    digest = hashlib.sha256()
    last_role = first_turn = last_turn = None
    turns = written = 0

    def finish() -> None:
        gaps = last_turn - first_turn + 1 - turns if turns else 0
        done.append(now | {"gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "position", "edit", "turn", "role", "text", "old_role", "fault", "cost")]
        for conv_id, position, edit, turn, role, text, old_role, fault, cost in zip(*columns):
            if not position:
                if now:
                    finish()
                now = {"conv_id": conv_id, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
                audit, digest, last_role, first_turn, last_turn, turns, written = [], hashlib.sha256(), None, None, None, 0, 0
            now["cost"] += cost
            audit.append(edit[0])
            if fault:
                now[fault] += 1
            if edit != "Insert":
                if last_role is not None and last_role[:1] + old_role[:1] not in ("su", "ua", "au"):
                    now["illegal"] += 1
                last_role = old_role
                if turn is not None and turn != last_turn:
                    first_turn = turn if first_turn is None else first_turn
                    last_turn, turns = turn, turns + 1
            if edit != "Delete":
                digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
                written += 1
        if len(done) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist([{c: row[c] for c in names} for row in done])
            done.clear()
    if now:
        finish()
    if done:
        yield pa.RecordBatch.from_pylist([{c: row[c] for c in names} for row in done])


def repair_summaries(conversations: DataFrame) -> DataFrame:
    """What :func:`repair_conversations` did, in one row per conversation.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the messages with that fault,
    and ``illegal`` the neighbours out of role order, all before the repair.
    ``cost`` is that of the edits, ``audit`` their initials in order, and
    ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    """
    # Edits leave each task in order, so they can be summed up where they are.
    return repair_conversations(conversations).mapInArrow(_summaries, _SUMMARY)
