"""The conversations here are made up for the tests."""

import random
from hashlib import sha256
from heapq import heappop, heappush

import pytest
import regex

from viewlake.llm.turn_repair import repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
ORDER = regex.compile("(s?(ua)+)?")


def cheapest(turns):
    """(cost, letters, repaired roles) by taking every possible sequence of edits, the cheapest and least first."""
    heap = [(0, "", 0, ())]
    while True:
        cost, edits, at, roles = heappop(heap)
        initials = "".join(r[:1] for r in roles)
        if any(not r for r in roles) or not ORDER.fullmatch(initials, partial=True):
            continue
        if at == len(turns) and ORDER.fullmatch(initials):
            return cost, edits, roles
        for role in ("user", "assistant"):
            heappush(heap, (cost + 2, edits + "I", at, (*roles, role)))
        if at < len(turns):
            role, fault = turns[at]
            heappush(heap, (cost + 3, edits + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                flaw = fault == "truncated"
                heappush(heap, (cost + flaw, edits + "K", at + 1, (*roles, role)))
                for other in ("user", "assistant"):
                    heappush(heap, (cost + 2 + flaw, edits + "R", at + 1, (*roles, other)))


def by_force(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    seen, turns, texts = set(), [], []
    for _, _, role, text, _ in rows:
        role, text = role or "", text or ""
        end = text.rstrip(" \t\n\r\x0b\x0c")
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role, fault))
        texts.append(text)
    numbers = [r[1] for r in rows if r[1] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[:1] for r, _ in turns]
    cost, edits, roles = cheapest(turns)
    left, kept, roles = iter(texts), [], iter(roles)
    for edit in edits:
        text = "" if edit == "I" else next(left)
        if edit != "D":
            kept.append(f"{next(roles)}:{text}")
    return (gaps, *(sum(f == x for _, f in turns) for x in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            sha256("\n".join(kept).encode()).hexdigest())


def conversations(seed, n, most, calm=False):
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(rng.randint(1, most)):
            role = ("user", "assistant")[turn % 2] if calm or rng.random() < 0.6 else rng.choice(["user", "assistant", "system", "tool", "", None])
            text = f"t{turn}." if calm or rng.random() < 0.6 else rng.choice([None, "", " \n", "same.", "same.", f"cut {turn} ", "done! \t", "　"])
            rows += [(conv, turn if rng.random() < 0.95 else rng.choice([None, 3, 90]), role, text, "x")] * (1 if rng.random() < 0.95 else 2)
    return rows


def reports(spark, rows, **settings):
    edits = repair(spark.createDataFrame(rows, SCHEMA).repartition(5), **settings)
    return {r[0]: tuple(r)[1:] for r in repair_report(edits).collect()}


@pytest.mark.parametrize("stretch", [1, 2, 3, 64])
def test_edits_are_the_cheapest_and_least(spark, stretch):
    rows = conversations(stretch, 150, 7) + [(None, 0, "user", "no id.", None)]
    by_id: dict = {}
    for row in rows:
        by_id.setdefault(row[0], []).append(row)
    got = reports(spark, rows, stretch=stretch)
    assert got == {key: by_force(own) for key, own in by_id.items()}


def test_long_conversations_are_repaired_in_stretches(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], f"turn {k}.", None) for k in range(5000) if k != 2500]
    rows += [(2, k, "user", "again.", None) for k in range(3000)] + [(2, 3000, "assistant", "end.", None)]
    got = reports(spark, rows)
    # Turn 2500 is missing: a user turn is inserted before the next assistant turn.
    assert got[1][:7] == (1, 0, 0, 0, 1, 2, "K" * 2500 + "I" + "K" * 2499)
    assert got[2][:7] == (0, 0, 2999, 0, 2999, 3 * 2999, "K" + "D" * 2999 + "K")


def test_edits_come_in_order_with_their_texts(spark):
    rows = [(7, 0, "user", "hello.", None), (7, 1, "user", "more?", None), (7, 2, "user", "hello.", None), (7, 3, "assistant", "yes", None)]
    got = [tuple(r) for r in repair(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(7, 0, "K", 0, 0, "user", "hello.", None, False), (7, 1, "I", 2, None, "assistant", "", None, False),
                   (7, 2, "K", 0, 1, "user", "more?", None, True), (7, 3, "D", 3, 2, "user", None, "duplicate", True),
                   (7, 4, "K", 1, 3, "assistant", "yes", "truncated", False)]


def test_empty_table(spark):
    assert repair_report(repair(spark.createDataFrame([], SCHEMA))).count() == 0
