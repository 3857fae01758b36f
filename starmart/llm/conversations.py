"""Cheapest repair of chat conversations whose turns don't alternate, are empty, repeated or cut off.

A good conversation is empty, or an optional system turn and then exchanges of
a user turn and an assistant turn.  A generalised LR parser reads the turns and
follows all repairs at once: it keeps a turn, gives it another role, deletes it
or inserts one before it.  Finished exchanges are reduced, so all that a stack
can still do depends on its top; stacks with equal tops are merged, and the
least ``(cost, edits)`` stays.

A conversation of any length is cut into pieces that are parsed apart, from
every top that a piece can start with.  Few numbers for each piece are then
enough to find out which way through it belongs to the cheapest repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import small_batches, stored

# Stack tops, and the top that follows when a turn of a role (its initial) is shifted and what it completes is reduced.
START, SYSTEM, USER, EXCHANGES = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": EXCHANGES}, EXCHANGES: {"u": USER}}
# Edits that finish a conversation from each top.
FINISH = {START: "", SYSTEM: "II", USER: "I", EXCHANGES: ""}
ROLES = {"u": "user", "a": "assistant"}
# Costs of another role, a deletion, an insertion and of a cut-off turn that stays.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
WHITE = " \t\n\x0b\f\r"
# Turns parsed as one piece at most.
PIECE = 5_000

Heads = dict[int, tuple[int, str]]


def _merge(heads: Heads, top: int, cost: int, edits: str) -> None:
    if top not in heads or (cost, edits) < heads[top]:
        heads[top] = (cost, edits)


def _with_insertions(heads: Heads) -> Heads:
    """The stacks of ``heads`` and those that inserted turns lead to."""
    done: Heads = {}
    while heads:
        top = min(heads, key=heads.get)
        cost, edits = heads.pop(top)
        done[top] = (cost, edits)
        for role in ROLES:
            if (after := NEXT[top].get(role)) is not None and after not in done:
                _merge(heads, after, cost + INSERT, edits + "I")
    return done


@lru_cache(1 << 14)
def ways_through(roles: str, faults: str) -> list[tuple[int, int, int, str]]:
    """First top, last top, cost and edits of the cheapest ways through turns, by first top and edits.

    ``roles`` holds their initials, ``faults`` ``x`` for a turn that must go
    and ``c`` for one that is cut off.  No way ends with an insertion.
    """
    out = []
    for first in NEXT:
        heads: Heads = {first: (0, "")}
        for role, fault in zip(roles, faults):
            after: Heads = {}
            for top, (cost, edits) in _with_insertions(heads).items():
                _merge(after, top, cost + DELETE, edits + "D")
                if fault == "x":
                    continue
                extra = CUT_OFF * (fault == "c")
                for kind, to in NEXT[top].items():
                    if kind == role:
                        _merge(after, to, cost + extra, edits + "K")
                    elif kind in ROLES:
                        _merge(after, to, cost + extra + REROLE, edits + "R")
            heads = after
        out += sorted(((first, top, cost, edits) for top, (cost, edits) in heads.items()), key=lambda way: way[3])
    return out


def choose_ways(pieces: list[list[tuple[int, int, int]]]) -> tuple[int, list[int]]:
    """Cost of a conversation's cheapest repair, and the number of the way that it takes through each piece.

    Edits of two ways through one piece differ before either ends, so the
    order of the ways decides between repairs of equal cost.
    """
    left = [{top: INSERT * len(edits) for top, edits in FINISH.items()}]
    for ways in reversed(pieces):
        costs: dict[int, int] = {}
        for first, last, cost in ways:
            costs[first] = min(costs.get(first, cost + left[-1][last]), cost + left[-1][last])
        left.append(costs)
    left.reverse()
    top, chosen = START, []
    for ways, here, after in zip(pieces, left, left[1:]):
        number = next(i for i, (first, last, cost) in enumerate(ways) if first == top and cost + after[last] == here[top])
        chosen.append(number)
        top = ways[number][1]
    return left[0][START], chosen


def edited(first: int, edits: str, rows: list[int], roles: str) -> list[dict]:
    """The turns that stay or are new after ``edits``: the row of each (null if new) and its role if that was changed."""
    top, waiting, out = first, iter(zip(rows, roles)), []
    for edit in edits:
        row, role = (None, None) if edit == "I" else next(waiting)
        if edit == "D":
            continue
        if edit != "K":
            role = next(r for r in NEXT[top] if r in ROLES)
        out.append({"edit": edit, "row": row, "role": ROLES[role] if edit != "K" else None})
        top = NEXT[top][role]
    return out


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Every turn's row, initial and faults, in the order of conversations and turns."""
    shown = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    slim = turns.select("conv_id", "turn", "row", F.substring(F.coalesce("role", F.lit(" ")), 1, 1).alias("initial"),
                        (shown == "").alias("blank"), (~F.right(shown, F.lit(1)).isin(*".!?")).alias("cut_off"),
                        F.md5(F.to_json(F.struct("role", "text")).cast("binary")).alias("content"))
    # Only one row id for each different turn is kept, so often repeated turns don't meet in one task.
    first = slim.groupBy("conv_id", "content").agg(F.min(F.struct("turn", "row"))["row"].alias("row")).select(
        "row", F.lit(False).alias("again"))
    fault = F.when(F.col("blank"), "b").when(F.coalesce("again", F.lit(True)), "d").when(F.col("cut_off"), "c").otherwise("-")
    return slim.join(first, "row", "left").select("conv_id", "turn", "row", "initial", fault.alias("fault")).orderBy(
        "conv_id", "turn", "row")


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), PIECE):
            conv, turn, row, initial, fault, at = (c.to_pylist() for c in batch.slice(start, PIECE).columns)
            cuts = [0, *(i for i in range(1, len(conv)) if conv[i] != conv[i - 1]), len(conv)]
            out = []
            for a, b in pairwise(cuts):
                # Only the first letter of a known role counts; an empty role has none.
                roles, faults = "".join(r or " " for r in initial[a:b]), "".join(fault[a:b])
                known = [t for t in turn[a:b] if t is not None]
                ways = ways_through(roles, faults.replace("b", "x").replace("d", "x"))
                out.append({"conv_id": conv[a], "at": at[a], "rows": row[a:b], "first_turn": known[0] if known else None,
                            "last_turn": known[-1] if known else None, "turns": len(set(known)), "blank": faults.count("b"),
                            "duplicate": faults.count("d"), "truncated": faults.count("c"),
                            "illegal": sum(x + y not in ("su", "ua", "au") for x, y in pairwise(roles)),
                            "roles": roles,
                            "ways": [dict(zip(("first", "last", "cost", "edits"), way)) for way in ways]})
            yield pa.RecordBatch.from_pylist(out, schema=_arrow(batch.schema.field(0).type, batch.schema.field(1).type))


_WAYS = "array<struct<first: int, last: int, cost: long, edits: string>>"


def _arrow(conv: pa.DataType, turn: pa.DataType) -> pa.Schema:
    way = pa.struct({"first": pa.int32(), "last": pa.int32(), "cost": pa.int64(), "edits": pa.string()})
    counts = ("turns", "blank", "duplicate", "truncated", "illegal")
    return pa.schema({"conv_id": conv, "at": pa.int64(), "rows": pa.list_(pa.int64()), "first_turn": turn, "last_turn": turn,
                      **dict.fromkeys(counts, pa.int64()), "roles": pa.string(), "ways": pa.list_(way)})


def _choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [choose_ways([[(w["first"], w["last"], w["cost"]) for w in piece["ways"]] for piece in pieces])
               for pieces in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c for c, _ in out], pa.int64()), pa.array(
            [[{"at": p["at"].as_py(), "way": w, "final": i == len(ways) - 1} for i, (p, w) in enumerate(zip(pieces, ways))]
             for pieces, (_, ways) in zip(batch.column(1), out)],
            pa.list_(pa.struct({"at": pa.int64(), "way": pa.int32(), "final": pa.bool_()})))], ["conv_id", "cost", "chosen"])


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"edit": pa.string(), "row": pa.int64(), "role": pa.string()}))
    for batch in batches:
        new = map(edited, *(batch.column(i).to_pylist() for i in (2, 3, 4, 5)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(new, kind)], ["conv_id", "at", "new"])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of ``turns`` (``conv_id, turn, role, text``), and the repaired turns.

    The report has ``conv_id, gaps`` (missing turn numbers), the number of
    ``blank``, ``duplicate`` and ``truncated`` turns (the first that applies
    counts), ``illegal`` neighbours, the repair's ``cost`` and its ``audit``: a
    letter for each turn kept, reroled or deleted and for each insertion.
    Repaired turns have ``conv_id, part, place`` (their order), ``edit, role,
    text``; new ones have an empty text.

    Turns are read by ``turn``, nulls first, and where that is equal in the
    order of the table, which must be the same each time it is read.  A null
    text is blank, a null role none that is known; rows with a null
    conversation form one.  Other columns are ignored.
    """
    turns = small_batches(turns).select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row"))
    conv, turn = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    ordered = stored(_ordered_turns(turns)).withColumn("at", F.monotonically_increasing_id())
    pieces = stored(ordered.mapInArrow(_pieces, (
        f"conv_id {conv}, at long, rows array<long>, first_turn {turn}, last_turn {turn}, turns long, blank long, duplicate long, "
        f"truncated long, illegal long, roles string, ways {_WAYS}")))

    # Edits stay with the pieces; a conversation's row holds a few numbers for each of its pieces.
    sparse = F.transform("ways", lambda w: F.struct(w["first"].alias("first"), w["last"].alias("last"), w["cost"].alias("cost")))
    border = F.struct("at", "first_turn", "last_turn", F.left("roles", F.lit(1)).alias("first_role"), F.right("roles", F.lit(1)).alias("last_role"),
                      sparse.alias("ways"))
    whole = stored(pieces.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(border)).alias("pieces"), F.min("first_turn").alias("low"), F.max("last_turn").alias("high"),
        *(F.sum(c).alias(c) for c in ("turns", "blank", "duplicate", "truncated", "illegal"))))
    chosen = stored(whole.select("conv_id", "pieces").mapInArrow(
        _choose, f"conv_id {conv}, cost long, chosen array<struct<at: long, way: int, final: boolean>>"))
    way = F.get("ways", F.col("way"))
    finish = F.element_at(F.create_map(*(F.lit(x) for pair in FINISH.items() for x in pair)), way["last"])
    taken = stored(pieces.join(chosen.select(F.inline("chosen")), "at").select(
        "conv_id", "at", way["first"].alias("first"),
        F.concat(way["edits"], F.when(F.col("final"), finish).otherwise("")).alias("edits"), "rows", "roles"))

    def between(wrong) -> Column:
        """Number of neighbouring pieces for which ``wrong`` holds."""
        pairs = F.zip_with(F.slice("pieces", 1, F.size("pieces") - 1), F.slice("pieces", 2, F.size("pieces")), wrong)
        return F.size(F.filter(pairs, lambda x: x))

    shared = between(lambda a, b: F.coalesce(a["last_turn"] == b["first_turn"], F.lit(False)))
    illegal = between(lambda a, b: ~F.concat(a["last_role"], b["first_role"]).isin("su", "ua", "au"))
    audits = taken.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "edits")))["edits"].alias("edits"))
    same = F.col("w.conv_id").eqNullSafe(F.col("c.conv_id")) & F.col("w.conv_id").eqNullSafe(F.col("a.conv_id"))
    report = whole.alias("w").join(chosen.alias("c"), F.col("w.conv_id").eqNullSafe(F.col("c.conv_id"))).join(audits.alias("a"), same)
    report = report.select("w.conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns") + shared, F.lit(0)).cast("long").alias("gaps"),
                           "blank", "duplicate", "truncated", (F.col("illegal") + illegal).alias("illegal"), "cost",
                           F.array_join("edits", "").alias("audit"))

    new = taken.mapInArrow(_apply, f"conv_id {conv}, at long, new array<struct<edit: string, row: long, role: string>>")
    new = new.select("conv_id", F.col("at").alias("part"), F.posexplode("new").alias("place", "new")).select(
        "conv_id", "part", "place", "new.edit", "new.row", F.col("new.role").alias("new_role"))
    repaired = new.join(turns.select("row", "role", "text"), "row", "left").select(
        "conv_id", "part", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the digest of each conversation's ``role:text`` lines, joined by line breaks.

    Turns stream by in order, so a conversation may be longer than memory.
    """
    conv = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv_id != open_id:
                    if digest is not None:
                        done.append((open_id, digest.hexdigest()))
                    open_id, digest = conv_id, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            kind = batch.schema.field(0).type
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                             ["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([open_id], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    lines = repaired.select("conv_id", "part", "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place").select("conv_id", "line")
    return ordered.mapInArrow(run, f"conv_id {conv}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report on every conversation whose ``conv_id`` is in ``conversations``, with the digest of its repaired turns.

    Conversations without any turn have zeros, no edits and the digest of the empty text.
    """
    report, repaired = repair(turns)
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    empty = dict.fromkeys(numbers, 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    found = conversations.select("conv_id").distinct().alias("all")
    for part, name in ((report, "report"), (conversation_digests(repaired), "digests")):
        found = found.join(part.alias(name), F.col("all.conv_id").eqNullSafe(F.col(f"{name}.conv_id")), "left")
    return found.select("all.conv_id", *(F.coalesce(name, F.lit(value)).alias(name) for name, value in empty.items())).select(
        "conv_id", *(F.col(n).cast("long").alias(n) for n in numbers), "audit", "repaired_sha256")
