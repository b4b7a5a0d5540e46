"""The cheapest repair of damaged conversations, with an audit of its edits.

A repaired conversation is an optional system turn and then user and assistant turns in alternation, the last by the
assistant, or nothing at all.  Turns can be kept, given another role or deleted, and empty turns inserted.

The cheapest edits are found turn by turn, for each role that the repaired part may end with.  Audits of these ways
share their beginnings as nodes of one tree.  Of equally cheap ways the one with the smaller audit stays: ancestors at
distances of powers of two, each with a hash of the audit up to there, lead to the first turn where two audits differ.

Long conversations are cut.  Each part is repaired for every role that may come before it, and the parts are then joined
by the same steps that join turns, so no task needs all turns of a conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewatch.llm.stored import stored

#: What is wrong with a turn; the first that applies counts, and turns with one of the first two have to go.
FAULTS = ("blank", "duplicate", "truncated")
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ROWS_A_BATCH = 1 << 10
_PRIME, _BASE = (1 << 61) - 1, 0x5DEECE66D

# How a repaired part ends: with nothing yet, a system turn, a user turn or an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
# Codes of edits: delete (D), keep (K), insert a user (I) or assistant (J) turn, make it a user's (R) or assistant's (S).
# They sort like the initials D, I, K and R that an audit shows.
_ROLES = {"I": "user", "R": "user", "J": "assistant", "S": "assistant"}
_TURN = re.compile(r"[IJ]*[DKRS](?:[IJ]+$)?")
_END = ((_NOTHING, _NOTHING, 0, ""), (_SYSTEM, _NOTHING, 4, "IJ"), (_USER, _NOTHING, 2, "J"), (_ASSISTANT, _NOTHING, 0, ""))

Moves = Iterable[tuple[int, int, int, str]]


@cache
def turn_moves(role: str, fault: str | None) -> Moves:
    """Ways past a turn: (end before, end after, cost, codes), the cheapest and then smallest for each pair of ends."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        end, inserted = before, ""
        for _ in range(3):
            following = _ASSISTANT if end == _USER else _USER
            ways = [(end, 3, "D")]
            if fault not in FAULTS[:2]:
                extra = int(fault == "truncated")
                ways.append((following, extra, "K") if role == ".sua"[following] else (following, 2 + extra, "RS"[following - _USER]))
                if role == "s" and end == _NOTHING:
                    ways.append((_SYSTEM, extra, "K"))
            for after, cost, code in ways:
                way = (cost + 2 * len(inserted), inserted + code)
                best[before, after] = min(best.get((before, after), way), way)
            inserted, end = inserted + "IJ"[following - _USER], following
    return tuple((*ends, *way) for ends, way in best.items())


class Trails:
    """Strings that grow by a piece at a time and share their beginnings.  Node 0 is the empty one."""

    def __init__(self) -> None:
        self.piece, self.hash, self.above = [""], [0], [()]

    def grow(self, node: int, piece: str) -> int:
        """A new node for the string of ``node`` with ``piece`` added; ``above[i]`` is its ancestor 2 ** i steps up."""
        above = [node]
        while len(above) <= len(self.above[above[-1]]):
            above.append(self.above[above[-1]][len(above) - 1])
        self.piece.append(piece)
        self.hash.append((self.hash[node] * _BASE + hash(piece)) % _PRIME)
        self.above.append(tuple(above))
        return len(self.piece) - 1

    def sorts_before(self, a: int, b: int) -> bool:
        """Whether ``a``'s string is the smaller one; both have as many pieces, and no piece begins with a rival piece."""
        for step in reversed(range(len(self.above[a]))):
            if step < len(self.above[a]) and self.hash[self.above[a][step]] != self.hash[self.above[b][step]]:
                a, b = self.above[a][step], self.above[b][step]
        while self.above[a][0] != self.above[b][0]:  # equal hashes of different strings
            a, b = self.above[a][0], self.above[b][0]
        return self.piece[a] < self.piece[b]

    def text(self, node: int) -> str:
        pieces = []
        while node:
            pieces.append(self.piece[node])
            node = self.above[node][0]
        return "".join(reversed(pieces))


def advance(trails: Trails, ways: dict[int, tuple[int, int]], moves: Moves) -> dict[int, tuple[int, int]]:
    """The best (cost, audit) for each end after one more turn or part, from those before it."""
    found: dict[int, tuple[int, int, str]] = {}
    for before, after, cost, piece in moves:
        if before in ways:
            total, node = ways[before][0] + cost, ways[before][1]
            held = found.get(after)
            if held is None or total < held[0] or total == held[0] and trails.sorts_before(node, held[1]):
                found[after] = total, node, piece
    return {end: (cost, trails.grow(node, piece)) for end, (cost, node, piece) in found.items()}


_PART_SCHEMA = pa.schema({
    "conv_id": pa.int64(), "places": pa.list_(pa.int64()), **dict.fromkeys((*FAULTS, "illegal", "n_turns", "low", "high"), pa.int64()),
    "first_role": pa.string(), "last_role": pa.string(),
    "moves": pa.list_(pa.struct({"before": pa.int64(), "after": pa.int64(), "cost": pa.int64(), "codes": pa.string()}))})
_AUDIT_SCHEMA = pa.schema({
    "conv_id": pa.int64(), "gaps": pa.int64(), **dict.fromkeys((*FAULTS, "illegal", "cost"), pa.int64()),
    "audit": pa.string(), "places": pa.list_(pa.int64()), "codes": pa.list_(pa.string())})


def _in_groups(make: Callable[[int | None, Iterator[tuple], bool], Iterator[dict]], schema: pa.Schema) -> Callable:
    """For ``mapInArrow``: the rows that ``make`` yields for each run of rows with equal first columns, told if it is the first run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        made = chain.from_iterable(make(key, group, i == 0) for i, (key, group) in enumerate(groupby(rows, itemgetter(0))))
        while part := list(islice(made, _ROWS_A_BATCH)):
            yield pa.RecordBatch.from_pylist(part, schema)
    return run


def _is_illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _parts(conv_id: int | None, rows: Iterator[tuple], first: bool, most: int) -> Iterator[dict]:
    """Parts of a conversation of at most ``most`` turns; the first one of a task may go on from another task."""
    ends = range(4) if first else (_NOTHING,)
    while part := list(islice(rows, most)):
        _, places, turns, roles, faults = zip(*part)
        trails, moves = Trails(), []
        for end in ends:
            ways = {end: (0, 0)}
            for role, fault in zip(roles, faults):
                ways = advance(trails, ways, turn_moves(role, fault))
            moves += [{"before": end, "after": after, "cost": cost, "codes": trails.text(node)} for after, (cost, node) in ways.items()]
        numbered, count = [t for t in turns if t is not None], Counter(faults)
        yield {"conv_id": conv_id, "places": places, **{f: count[f] for f in FAULTS}, "illegal": sum(map(_is_illegal, roles, roles[1:])),
               "n_turns": len(set(numbered)), "low": min(numbered, default=None), "high": max(numbered, default=None),
               "first_role": roles[0], "last_role": roles[-1], "moves": moves}
        ends = range(4)


def _audit(conv_id: int | None, rows: Iterator[tuple], first: bool) -> Iterator[dict]:
    """A conversation from its parts, which come in order."""
    trails, ways, places, count, low, high, role = Trails(), {_NOTHING: (0, 0)}, [], Counter(), None, None, None
    for part in (dict(zip(_PART_SCHEMA.names, row)) for row in rows):
        ways = advance(trails, ways, [tuple(m.values()) for m in part["moves"]])
        places += part["places"]
        count.update({k: part[k] for k in (*FAULTS, "illegal", "n_turns")})
        count["illegal"] += role is not None and _is_illegal(role, part["first_role"])
        if part["low"] is not None:
            count["n_turns"] -= high == part["low"]
            low, high = part["low"] if low is None else low, part["high"]
        role = part["last_role"]
    cost, node = advance(trails, ways, _END)[_NOTHING]
    codes = trails.text(node)
    yield {"conv_id": conv_id, "gaps": 0 if low is None else high - low + 1 - count["n_turns"], **{k: count[k] for k in (*FAULTS, "illegal")},
           "cost": cost, "audit": codes.translate(str.maketrans("JS", "IR")), "places": places, "codes": _TURN.findall(codes)}


class RepairedConversations:
    """``audits``: per ``conv_id`` the ``gaps`` in its turn numbers, its numbers of ``blank``, ``duplicate`` and ``truncated`` turns
    and ``illegal`` successions of roles, and the ``cost`` and ``audit`` of the repair.  ``turns``: the repaired conversations
    as ``conv_id, place, step, role, text``, in the order of ``place`` and ``step``."""

    def __init__(self, audits: DataFrame, turns: DataFrame):
        self.audits, self.turns = audits, turns


def repair_conversations(rows: DataFrame, part: int = 4096) -> RepairedConversations:
    """Repair the conversations in ``rows`` (``conv_id, turn, role, text``; other columns are ignored).

    Turns are taken by number, those without one first, and those with equal numbers by role and text.  A turn is blank
    without anything but ASCII white space, a duplicate if its conversation has the same role and text earlier, and
    truncated if it doesn't end with ``.``, ``!`` or ``?``.  Keeping a turn is free, another role and an inserted empty turn
    cost 2 each, a deletion 3, and a truncated turn that stays 1 more.  An audit has the initials of keep, rerole, delete and
    insert in order; of equally cheap ones the smallest in ASCII order is taken.  Roles count by their initials s, u and a;
    a null role or text counts as one space.  Rows without a ``conv_id`` are one conversation.  Conversations are cut into
    parts of at most ``part`` turns.
    """
    rows = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                       *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    order = ["conv_id", "turn", "role", F.substring("text", 1, 32)]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions("conv_id", "turn", "role", "text")
                  .withColumn("place", F.monotonically_increasing_id()), "turns")

    last = F.substring(F.rtrim("text", F.lit(_WHITE_SPACE)), -1, 1)
    said = rows.select("conv_id", "place", "turn", F.substring("role", 1, 1).alias("role"), last.alias("last"), F.sha2(F.concat_ws(":", "role", "text"), 256).alias("said"))
    repeated = said.where("last != ''").groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").select(
        F.col("conv_id").alias("of"), F.col("said").alias("again"), "first")
    fault = F.when(F.col("last") == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    turns = said.join(repeated, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("said") == F.col("again")), "left").select(
        "conv_id", "place", "turn", "role", fault.alias("fault"))
    parts = turns.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(_in_groups(partial(_parts, most=part), _PART_SCHEMA), from_arrow_schema(_PART_SCHEMA))
    whole = parts.repartition("conv_id").sortWithinPartitions("conv_id", F.col("places")[0]).mapInArrow(_in_groups(_audit, _AUDIT_SCHEMA), from_arrow_schema(_AUDIT_SCHEMA))
    audits = stored(whole, "audits")

    edits = audits.select(F.explode(F.arrays_zip("places", "codes")).alias("e")).select(F.col("e.places").alias("place"), F.posexplode(F.split("e.codes", "")).alias("step", "code"))
    new_role = F.create_map(*(F.lit(x) for pair in _ROLES.items() for x in pair))[F.col("code")]
    repaired = rows.join(edits.where("code NOT IN ('', 'D')"), "place").select(
        "conv_id", "place", "step", F.coalesce(new_role, "role").alias("role"), F.when(F.col("code").isin("I", "J"), "").otherwise(F.col("text")).alias("text"))
    return RepairedConversations(audits.drop("places", "codes"), repaired)


def _digest(conv_id: int | None, rows: Iterator[tuple], first: bool) -> Iterator[dict]:
    digest = hashlib.sha256(":".join(next(rows)[1:]).encode())
    for _, role, text in rows:
        digest.update(f"\n{role}:{text}".encode())
    yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}


def audit_conversations(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of each distinct ``conv_id`` of ``conversations``, with the SHA-256 of its repaired turns as lines ``role:text``.

    A conversation without rows has zeros and an empty audit.  A digest needs its lines in order, so they pass through one
    task, but are not held there.
    """
    repaired = repair_conversations(rows)
    schema = pa.schema({"conv_id": pa.int64(), "repaired_sha256": pa.string()})
    lines = repaired.turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "role", "text")
    digests = lines.mapInArrow(_in_groups(_digest, schema), from_arrow_schema(schema))
    found = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    for part in (repaired.audits, digests):
        part = part.withColumnRenamed("conv_id", "of")
        found = found.join(part, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return found.fillna(0, ["gaps", *FAULTS, "illegal", "cost"]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
