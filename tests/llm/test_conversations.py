"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from listwright.llm import conversations
from listwright.llm.conversations import cheapest_edits, repair, report_repairs

GOOD = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def _search(kinds):
    """(cost, edits, roles) by uniform-cost search over all edit sequences."""
    most = 5 * len(kinds) + 15
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, i, roles = heapq.heappop(queue)
        if i == len(kinds) and GOOD.fullmatch(roles):
            return cost, edits, roles
        ways = [(5, "I", i, roles + r) for r in "ua"]
        if i < len(kinds):
            role, fault = kinds[i]
            ways.append((2, "D", i + 1, roles))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                ways += [(more, "K", i + 1, roles + role)]
                ways += [(1 + more, "R", i + 1, roles + r) for r in "ua"]
        for add, edit, j, now in ways:
            if cost + add <= most and re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(queue, (cost + add, edits + edit, j, now))


def test_cheapest_edits_equal_a_search():
    rng = random.Random(3)
    for _ in range(600):
        kinds = []
        while len(kinds) < rng.randrange(9):
            kind = rng.choice("suao"), rng.choice(["", "", "", "blank", "truncated", "duplicate"])
            kinds += [kind] * rng.choice([1, 1, 1, 3])
        letters = "".join(conversations._letter(*kind) for kind in kinds)
        assert cheapest_edits(letters) == _search(kinds)[:2], kinds


def test_long_runs():
    for n in (1, 2, 255, 1000):
        cost, edits = cheapest_edits(conversations._letter("u", "") * n)
        assert len(edits.replace("I", "")) == n
        assert cost == sum(conversations.COST[e] for e in edits)


def _plain(rows):
    """What `report_repairs` returns for one conversation, stated plainly."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ",
                                       hashlib.md5((" " if r[2] is None else r[2]).encode()).digest()))
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    seen, kinds = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
        kinds.append((role[0] if role and role[0] in "sua" else "o", fault))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    cost, edits, roles = _search(kinds)
    left, lines = iter(rows), []
    names = iter(roles)
    for edit in edits:
        text = "" if edit == "I" else next(left)
        if edit != "D":
            name = next(names)
            lines.append(f"{text[1]}:{text[2]}" if edit == "K" else
                         {"u": "user", "a": "assistant"}[name] + ":" + (text and text[2]))
    initials = [role for role, _ in kinds]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    faults = [fault for _, fault in kinds]
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


def test_reports_and_repairs(spark):
    rng = random.Random(4)
    conv = {}
    for c in [None, *range(60)]:
        conv[c] = [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", None, "bot", ""]),
                    rng.choice([None, "", " \n", "Yes.", "Why? ", "cut of", "Größe!\t", "x" * 5000]))
                   for _ in range(rng.randrange(1, 7))]
    rows = spark.createDataFrame([(c, *row, "kept out") for c, turns in conv.items() for row in turns], SCHEMA)
    expected = {c: _plain(turns) for c, turns in conv.items()}
    got = {r[0]: tuple(r[1:]) for r in report_repairs(rows).collect()}
    assert got == {c: x for c, (x, _) in expected.items()}
    lines = {}
    for r in repair(rows).orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
        assert r.place == len(lines[r.conv_id])
    assert lines == {c: x for c, (_, x) in expected.items() if x}
    assert repair(rows.limit(0)).count() == report_repairs(rows.limit(0)).count() == 0
