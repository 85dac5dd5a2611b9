"""Check conversations for faults and repair them with the cheapest edits.

A good conversation is empty, or has an optional system turn followed by pairs
of a user and an assistant turn.  Each turn is kept (K), gets another role (R)
or is deleted (D), and empty turns can be inserted (I).  One dynamic program from
the last turn to the first finds the cheapest edits.  Its weights are plain
integers: the high digits hold the cost, the low ones the letters of the edits
in order, padded with zeros, so the least integer is the cheapest plan and, among
equals, the one whose letters come first.

Turns are sorted by conversation and read as a stream.  A task keeps a few bytes
a turn; texts of long conversations wait on disk.  The weights of a conversation
grow with its turns, so 10,000 turns take about a second and 100,000 some minutes.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs
_LETTERS = {"1": "D", "2": "I", "3": "K", "4": "R"}  # octal digits in the letters' order
_D, _I, _K, _R = 1, 2, 3, 4
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the only turn that may follow, but for a system turn at the start
_INITIAL = ("", "s", "u", "a")
_ROLES = ("", "system", "user", "assistant")
_KEEP_IN_MEMORY = 32 << 20


def _after_keeping(state: int, initial: str) -> int | None:
    """The state after a kept turn, None if it may not stand there."""
    if state == _START and initial == "s":
        return _SYSTEM
    return _NEXT[state] if initial == _INITIAL[_NEXT[state]] else None


def cheapest_edits(turns: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best edits for turns given as (first letter of the role, fault).

    Faults are ``blank`` and ``duplicate``, which must be deleted, ``truncated``,
    which costs extra unless deleted, and an empty string.
    """
    width = 3 * (2 * len(turns) + 1)  # two inserted turns in a row never pay
    low, first = (1 << width) - 1, width - 3

    def edit(letter: int, cost: int, rest: int) -> int:
        return (((rest >> width) + cost) << width) | (letter << first) | ((rest & low) >> 3)

    def inserted(weights: list[int]) -> list[int]:
        return [min(w, edit(_I, INSERT, weights[_NEXT[s]])) for s, w in enumerate(weights)]

    never = 1 << (width + 62)
    weights = inserted([0, never, never, 0])
    for initial, fault in reversed(turns):
        before = []
        for state in range(4):
            least = edit(_D, DELETE, weights[state])
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault else 0
                least = min(least, edit(_R, RELABEL + extra, weights[_NEXT[state]]))
                if (kept := _after_keeping(state, initial)) is not None:
                    least = min(least, edit(_K, extra, weights[kept]))
            before.append(least)
        weights = inserted(before)
    digits = oct(weights[_START] & low)[2:].zfill(width // 3).rstrip("0")
    return weights[_START] >> width, "".join(_LETTERS[d] for d in digits)


def _fault(role: str, text: str, seen: set[bytes]) -> str:
    key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    again = key in seen
    seen.add(key)
    end = text.rstrip(SPACE)[-1:]
    return "blank" if not end else "duplicate" if again else "" if end in ".!?" else "truncated"


class _Conversation:
    """One conversation, read turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.seen = conv_id, [], set()
        self.numbers, self.low, self.high = 0, None, None
        self.lengths, self.texts = [], tempfile.SpooledTemporaryFile(_KEEP_IN_MEMORY)

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.high:  # in ascending order
            self.numbers, self.high = self.numbers + 1, turn
            self.low = turn if self.low is None else self.low
        self.turns.append((role[:1], _fault(role, text, self.seen)))
        packed = role.encode(), text.encode()
        self.lengths.append((len(packed[0]), len(packed[1])))
        self.texts.write(b"".join(packed))

    def report(self) -> dict:
        faults = [fault for _, fault in self.turns]
        steps = zip(self.turns, self.turns[1:])
        cost, audit = cheapest_edits(self.turns)
        return {"conv_id": self.conv_id, "gaps": self.high - self.low + 1 - self.numbers if self.numbers else 0,
                **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
                "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in steps), "cost": cost, "audit": audit}

    def repaired(self, audit: str) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of every turn of the repaired conversation."""
        self.texts.seek(0)
        state, rows = _START, iter(self.lengths)
        for letter in audit:
            role = text = ""
            if letter != "I":
                role, text = (self.texts.read(n).decode() for n in next(rows))
            if letter != "D":
                state = _after_keeping(state, role[:1]) if letter == "K" else _NEXT[state]
                yield letter, role if letter == "K" else _ROLES[state], text


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[_Conversation]:
    now = None
    for batch in batches:
        for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    yield now
                now = _Conversation(conv_id)
            now.add(turn, role, text)
    if now is not None:
        yield now


def _each(df: DataFrame, rows_of: Callable[[_Conversation], Iterator[dict]], schema: str) -> DataFrame:
    """Rows made from every conversation, in batches."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conversation in _conversations(batches):
            for row in rows_of(conversation):
                out.append(row)
                size += 100 + sum(len(v) for v in row.values() if isinstance(v, str))
                if size > _KEEP_IN_MEMORY:
                    yield pa.RecordBatch.from_pylist(out, typed)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, typed)

    typed = pa.schema([(n, pa.string() if "string" in part else pa.int64()) for n, part in zip(names, schema.split(", "))])
    texts = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = (df.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *texts).repartition("conv_id")
             .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))
    return turns.mapInArrow(run, schema)


def conversation_report(df: DataFrame) -> DataFrame:
    """Faults and best repair of every conversation in ``df`` (conv_id, turn, role, text).

    Returns conv_id, gaps (turn numbers missing between the least and the
    greatest), blank, duplicate, truncated (turns by their first fault), illegal
    (steps between roles that may not follow each other), cost, audit (the edits'
    letters) and repaired_sha256 (of the repaired ``role:text`` lines).  Turns are
    taken by number, those without one first, then by role and text.  A null role
    or text counts as one space.  Rows without a conv_id are one conversation.
    """
    def rows(conversation: _Conversation) -> Iterator[dict]:
        report = conversation.report()
        digest, between = hashlib.sha256(), ""
        for _, role, text in conversation.repaired(report["audit"]):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield report | {"repaired_sha256": digest.hexdigest()}

    return _each(df, rows, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                           "cost long, audit string, repaired_sha256 string")


def repaired_turns(df: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0, without gaps), role, text and the edit that made the turn."""
    def rows(conversation: _Conversation) -> Iterator[dict]:
        audit = cheapest_edits(conversation.turns)[1]
        for turn, (edit, role, text) in enumerate(conversation.repaired(audit)):
            yield {"conv_id": conversation.conv_id, "turn": turn, "role": role, "text": text, "edit": edit}

    return _each(df, rows, "conv_id long, turn long, role string, text string, edit string")
