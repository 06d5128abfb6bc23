"""Conversation repair on made-up damaged chats, against all possible edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from adsentry.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, first boolean"


def cheapest(rows: list[tuple]) -> tuple[int, str, list]:
    """Tries every way to keep, change, delete and insert."""
    seen, choices = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        gone = not bare or (role, text) in seen
        late = 0 if gone or bare[-1] in ".!?" else 3
        seen.add((role, text))
        keep = [(late, "K", role, text), (3 + late, "R", "user", text), (3 + late, "R", "assistant", text)]
        choices.append([(4, "D", None, None)] + ([] if gone else keep))
    gaps = [[], [(3, "I", "user", "")], [(3, "I", "assistant", "")], [(3, "I", "user", ""), (3, "I", "assistant", "")],
            [(3, "I", "assistant", ""), (3, "I", "user", "")]]
    best = None
    for picked in product(*choices):
        for filled in product(gaps, repeat=len(rows) + 1):
            edits = list(filled[0])
            for edit, gap in zip(picked, filled[1:]):
                edits += [edit, *gap]
            kept = [(role, text) for _, _, role, text in edits if role is not None]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in kept)):
                found = sum(e[0] for e in edits), "".join(e[1] for e in edits), kept
                best = found if best is None else min(best, found)
    return best


def test_edits_are_the_cheapest_of_all(spark):
    draw = random.Random(4)
    chats = {i: [
        (turn, draw.choice(["user", "assistant", "user", "assistant", "system", "tool"]), draw.choice(["Hi.", "Yes!", "No", " ", "Why?", "Ok."]))
        for turn in range(draw.randint(1, 4))
    ] for i in range(60)}
    rows = [(i, *row, None, None) for i, chat in chats.items() for row in chat]
    got = {r["conv_id"]: r for r in conversation_repair.repair_summaries(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert set(got) == set(chats)
    for i, chat in chats.items():
        cost, audit, kept = cheapest(chat)
        text = "\n".join(f"{role}:{text}" for role, text in kept)
        assert (got[i]["cost"], got[i]["audit"]) == (cost, audit)
        assert got[i]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        pairs = ["".join(r[1][0] for r in chat[k : k + 2]) for k in range(len(chat) - 1)]
        assert got[i]["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_long_conversations_leave_in_parts(spark, monkeypatch):
    # A made-up chat of 3,000 turns with a repeated answer and a lost one.
    monkeypatch.setattr(conversation_repair, "BATCH_ROWS", 16)
    rows = [(1, i, "assistant" if i % 2 else "user", f"turn {i}.") for i in range(3000) if i != 1501]
    repair, held, settled = conversation_repair._Repair(), [], []
    for turn, role, text in (r[1:] for r in rows):
        settled += repair.add((turn, role, text, None))
        held.append(next(iter(repair.best.values()))[1].depth - repair.root.depth)
    settled += repair.finish()
    assert max(held) < 64 and "".join(s.edit[0] for s in settled) == "K" * 1501 + "I" + "K" * 1498
    docs = spark.createDataFrame([*rows, (1, 7, "assistant", "turn 7.")], "conv_id long, turn long, role string, text string")
    edits = conversation_repair.repair_conversations(docs).orderBy("position").collect()
    assert [r["position"] for r in edits] == list(range(3001))
    assert "".join(r["edit"][0] for r in edits) == "K" * 8 + "D" + "K" * 1493 + "I" + "K" * 1498


def test_nulls_and_empty_tables(spark):
    rows = [(None, None, None, None, None, None), (None, 3, "user", "Hi.", None, None), (2, None, "user", "A?", None, None), (2, 5, "assistant", None, None, None)]
    chats = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["cost"], r["audit"]) for r in conversation_repair.repair_summaries(chats).collect()}
    assert got == {None: (0, 1, 7, "DKI"), 2: (0, 1, 7, "KDI")}
    assert conversation_repair.repair_summaries(chats.where(F.lit(False))).count() == 0
