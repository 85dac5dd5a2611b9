"""Conversation repair against an exhaustive search, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from logpulse.llm.conversations import cheapest_edits, conversation_report, repaired_turns

GOOD = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def _plans(turns, inserts):
    """Every way to edit the turns: cost, letters, roles."""
    if inserts:
        for role in "ua":
            for cost, letters, roles in _plans(turns, inserts - 1):
                yield cost + 5, "I" + letters, role + roles
    if not turns:
        yield 0, "", ""
        return
    (initial, fault), rest = turns[0], turns[1:]
    for cost, letters, roles in _plans(rest, inserts):
        yield cost + 2, "D" + letters, roles
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault else 0
            yield cost + extra, "K" + letters, initial + roles
            for role in "ua":
                yield cost + 1 + extra, "R" + letters, role + roles


def test_edits_are_the_cheapest_and_first_in_order():
    kinds = [(i, f) for i in "sua " for f in ("", "truncated")] + [("u", "blank")]
    cases = [c for n in range(3) for c in itertools.product(kinds, repeat=n)]
    rng = random.Random(3)
    cases += [tuple(rng.choices(kinds, k=rng.randint(3, 5))) for _ in range(150)]
    for turns in cases:
        best = min((cost, letters) for cost, letters, roles in _plans(turns, 2) if GOOD.fullmatch(roles))
        assert cheapest_edits(turns) == best, turns


def test_long_conversation():
    turns = [("ua"[i % 2], "") for i in range(6000)]
    turns[3000:3000] = [("s", "")]
    assert cheapest_edits(turns) == (2, "K" * 3000 + "D" + "K" * 3000)


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 5, "assistant", "Hi!\n"),
        (2, None, None, None), (2, 3, "user", "Why"), (2, 4, "assistant", " \t"),
        (3, 7, "user", "A."), (3, 8, "user", "B."),
        (None, 1, "user", "x."), (None, 2, "assistant", "y."),
    ]
    table = spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA).repartition(4)
    got = {r["conv_id"]: r for r in conversation_report(table).collect()}

    def row(conv_id):
        return tuple(got[conv_id])[1:8]

    assert row(1) == (3, 0, 1, 0, 1, 2, "KKDK")
    assert row(2) == (0, 2, 0, 1, 1, 6, "DDD")
    assert row(3) == (0, 0, 0, 0, 1, 1, "KR")
    assert row(None) == (0, 0, 0, 0, 0, 0, "KK")
    assert got[1]["repaired_sha256"] == hashlib.sha256(b"system:Be brief.\nuser:Hello?\nassistant:Hi!\n").hexdigest()
    assert got[2]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    turns = [tuple(r) for r in repaired_turns(table).where("conv_id = 3").orderBy("turn").collect()]
    assert turns == [(3, 0, "user", "A.", "K"), (3, 1, "assistant", "B.", "R")]
    assert conversation_report(table.where("false")).count() == 0
