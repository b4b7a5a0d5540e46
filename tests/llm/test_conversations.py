"""Conversation repair against a search that keeps whole audits; all turns are made up for these tests."""

import hashlib
import random

from tidewatch.llm.conversations import Trails, audit_conversations, repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROWS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(turns):
    """(cost, audit, repaired turns) of ``turns``, by trying every edit after every way so far."""
    def inserted(ways):
        for _ in range(2):
            for end, (cost, audit, out) in list(ways.items()):
                role = {"u": "user", "a": "assistant"}[FOLLOWS[end][-1]]
                ways = ways | {role[0]: min(ways.get(role[0], (1e9,)), (cost + 2, audit + "I", (*out, (role, ""))))}
        return ways

    ways, seen = {"": (0, "", ())}, set()
    for role, text in turns:
        bare, again = text.rstrip(" \t\n\v\f\r"), (role, text) in seen
        seen.add((role, text))
        late, found = int(bare[-1:] not in tuple(".!?")), {}
        for end, (cost, audit, out) in inserted(ways).items():
            ends = [(end, (cost + 3, audit + "D", out))]
            if bare and not again:
                ends += [(r[0], (cost + late + 2 * (r != role), audit + ("K" if r == role else "R"), (*out, (r, text))))
                         for r in ("user", "assistant", *["system"] * (role == "system")) if r[0] in FOLLOWS[end]]
            for after, way in ends:
                found[after] = min(found.get(after, (1e9,)), way)
        ways = found
    return min(way for end, way in inserted(ways).items() if end in ("", "a"))


def test_repair_is_the_cheapest_with_the_smallest_audit(spark):
    draw = random.Random(3)
    texts = ["", " \t", "Yes.", "No", "Why? ", "é!", "So…"]
    talks = [[(draw.choice(["user", "assistant", "system", "tool", "user", "assistant"]), draw.choice(texts) if draw.random() < 0.4 else f"{i}{draw.choice('.a')}")
              for i in range(size)] for size in [0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 8, 13, 40, 90]]
    rows = spark.createDataFrame([(c, i, role, text, "clash") for c, talk in enumerate(talks) for i, (role, text) in enumerate(talk)], ROWS)
    for part in (3, 4096):
        repaired = repair_conversations(rows, part)
        turns = {}
        for r in repaired.turns.orderBy("conv_id", "place", "step").collect():
            turns.setdefault(r.conv_id, []).append((r.role, r.text))
        found = {r.conv_id: (r.cost, r.audit, tuple(turns.get(r.conv_id, ()))) for r in repaired.audits.collect()}
        assert found == {c: cheapest(talk) for c, talk in enumerate(talks) if talk}


def test_odd_rows(spark):
    rows = spark.createDataFrame([
        (1, None, "user", "Hi.", ""), (1, 2, "assistant", "Ho.", ""), (1, 5, None, "Hm.", ""), (1, 5, "user", None, ""), (None, None, None, None, ""),
        (2, 7, "user", "Hi.", ""), (2, 7, "user", "Hi.", ""), (2, 8, "assistant", "Ho. " * 100_000, "")], ROWS)
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in audit_conversations(rows, ids).collect()}
    none = hashlib.sha256().hexdigest()
    assert found[1][:-1] == (2, 1, 0, 0, 2, 6, "KKDD")
    assert found[1][-1] == hashlib.sha256(b"user:Hi.\nassistant:Ho.").hexdigest()
    assert found[2][:-1] == (0, 0, 1, 0, 1, 3, "KDK")
    assert found[3] == (0, 0, 0, 0, 0, 0, "", none)
    assert found[None] == (0, 1, 0, 0, 0, 3, "D", none)
    assert {r[1:] for r in map(tuple, audit_conversations(rows.limit(0), ids.where("conv_id = 3")).collect())} == {(0, 0, 0, 0, 0, 0, "", none)}


def test_equal_hashes_of_different_audits_are_told_apart():
    trails = Trails()
    a = b = trails.grow(trails.grow(0, "K"), "K")
    for x, y in zip("DKK", "KDK"):
        a, b = trails.grow(a, x), trails.grow(b, y)
    trails.hash = [0] * len(trails.hash)
    assert trails.sorts_before(a, b) and not trails.sorts_before(b, a)
