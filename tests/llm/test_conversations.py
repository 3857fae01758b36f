"""Conversation repair against a search over all edits.  All turns here are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from starmart.llm import conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and repaired lines by a search over all ways to edit ``rows`` (role, text), cheapest first."""
    faults, seen = [], set()
    for role, text in rows:
        shown = (text or "").rstrip(" \t\n\x0b\f\r")
        faults.append("x" if not shown or (role, text) in seen else "c" if shown[-1] not in ".!?" else "-")
        seen.add((role, text))
    # A longer sequence of roles that can still become legal: a legal one with its last turn missing or none.
    heap, best = [(0, "", "", 0, ())], {}
    while heap:
        cost, edits, roles, i, lines = heapq.heappop(heap)
        if i == len(rows) and LEGAL.fullmatch(roles):
            return cost, edits, "\n".join(lines)
        state = (i, "" if not roles else "s" if roles == "s" else roles[-1])
        if best.setdefault(state, (cost, edits)) < (cost, edits):
            continue
        steps = [(2, "I", r, i, f"{name}:") for r, name in (("u", "user"), ("a", "assistant"))]
        if i < len(rows):
            role, text = rows[i]
            steps.append((3, "D", "", i + 1, None))
            if faults[i] != "x":
                extra = faults[i] == "c"
                steps.append((extra, "K", (role or " ")[:1], i + 1, f"{role}:{text}"))
                steps += [(2 + extra, "R", r, i + 1, f"{name}:{text}") for r, name in (("u", "user"), ("a", "assistant"))]
        for more, edit, r, j, line in steps:
            new = roles + r
            if new in ("", "s") or (edit != "K" or r in ("s", "u", "a")) and LEGAL.fullmatch(new + "a" * new.endswith("u")):
                heapq.heappush(heap, (cost + more, edits + edit, new, j, lines + ((line,) if line is not None else ())))
    raise AssertionError


def report_by_search(turns: list[tuple]) -> tuple:
    """The whole report on one conversation's (turn, role, text) rows, given in the order of the table."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
    known, seen, counts = [t for t, *_ in turns if t is not None], set(), {"b": 0, "d": 0, "c": 0}
    for _, role, text in turns:
        shown = (text or "").rstrip(" \t\n\x0b\f\r")
        if fault := "b" if not shown else "d" if (role, text) in seen else "c" if shown[-1] not in ".!?" else "":
            counts[fault] += 1
        seen.add((role, text))
    roles = [(role or " ")[:1] for _, role, _ in turns]
    cost, edits, text = cheapest([(role, text) for _, role, text in turns])
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, *counts.values(),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, edits, hashlib.sha256(text.encode()).hexdigest())


def made_up_turns(seed: int = 4, conversations: int = 250) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "And then", "Why? ", "", " \n", "é。", None]
    return [(c, rng.choice([None, *range(6)]) if rng.random() < 0.4 else t, rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]),
             rng.choice(texts) if rng.random() < 0.4 else f"Text {rng.random()}.") for c in range(conversations) for t in range(rng.randint(1, 8))]


@pytest.mark.parametrize("piece", [1, 3, 5_000])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, row int, edit string")
    ids = spark.createDataFrame([(c,) for c in (*range(250), 999)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) and len(got) == 250
    for c in range(250):
        assert got[c] == report_by_search([r[1:] for r in rows if r[0] == c]), c


def test_long_and_empty_conversations(spark):
    rows = [(None, t, "user" if t % 2 else "assistant", f"Text {t}.") for t in range(20_001)]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    row = conversations.repair_report(turns, turns).collect()
    assert len(row) == 1 and (row[0].cost, row[0].audit) == (2, "I" + "K" * 20_001)
    assert conversations.repair_report(turns.where("false"), turns.where("false")).count() == 0
