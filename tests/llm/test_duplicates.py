"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import exact, simhash, suffixes
from starmart.llm.components import connected_components

SCHEMA = "doc_id long, text string, row int, print string, _row string"


def _frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in rows], SCHEMA)


def test_fingerprints_of_pieces_compose():
    prints = exact.Fingerprinter()
    data = bytes(random.Random(1).randbytes(200_000))
    halves = [np.frombuffer(part, np.uint8) for part in (data[:50_000], data[50_000:90_000])]
    joined = prints.join(prints.chunk(halves[0]), prints.chunk(halves[1]), 40_000)
    assert joined[0] << 31 | joined[1] == prints.of(data[:90_000])
    assert prints.of(data) != prints.of(data[:-1] + b"\0") and prints.of(b"\0") != prints.of(b"")


@pytest.mark.parametrize("prime", [exact.PRIME, 5], ids=["usual", "colliding"])
def test_exact_groups(spark, prime):
    rows = [(1, "Same"), (2, "sAME"), (3, "same"), (None, "same"), (4, None), (5, ""), (6, "É"), (7, "é"), (7, "é"), (8, "x" * 3_000_000)]
    out = exact.exact_duplicates(_frame(spark, rows), prime=prime).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(i)
    want = sorted((str(i), str(max((x for x in g if x is not None), default=None)), len(g), hashlib.sha256(t).hexdigest())
                  for t, g in groups.items() for i in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in out) == want
    assert sum(r.kept for r in out) == len(groups)
    kept = exact.drop_exact_copies(_frame(spark, rows))
    assert kept.count() == len(groups) and kept.columns == ["doc_id", "text", "row", "print", "_row"]


def test_fingerprint_by_the_definition():
    for text in ("", " \t", "One", "a b c", "a b c d", "A b\x0bC d e é É", "w x y z " * 30):
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert simhash.fingerprint(text.encode()) == want


def _components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_all_near_pairs_are_linked(spark):
    random_ = np.random.default_rng(7)
    points = random_.integers(0, 2**63, 3_000, dtype=np.uint64)
    near = points[:600].copy()
    for _ in range(4):
        near ^= np.uint64(1) << random_.integers(0, 64, 600, dtype=np.uint64)
    ball = points[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    points = np.unique(np.concatenate([points, near, ball]))
    close = [(int(p), int(q)) for i, p in enumerate(points) for q in points[i + 1 :][np.bitwise_count(points[i + 1 :] ^ p) <= 4]]
    want = _components([int(p) for p in points], close)
    distinct = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.fingerprint_links(distinct, 4).collect()]
    assert _components(want, links) == want


def test_near_copies_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.replace("word7 ", "term ")), (9, "something else entirely here"), (4, None), (8, ""), (None, text)]
    out = {str(r.doc_id): r.component_id for r in simhash.near_duplicates(_frame(spark, rows)).collect()}
    assert out == {"5": 3, "3": 3, "None": 3, "9": 9, "4": 4, "8": 4}
    assert simhash.drop_near_copies(_frame(spark, rows)).count() == 3
    assert simhash.near_duplicates(_frame(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    out = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def _without_repeats(docs):
    least = {}
    for i, text in docs:
        for at in range(len(text) - 49):
            window = text[at : at + 50]
            least[window] = min(i, least.get(window, i))
    for i, text in docs:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            if least[text[at : at + 50]] < i:
                gone[at : at + 50] = True
        yield i, np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int((np.diff(gone.astype(int), prepend=0) == 1).sum())


@pytest.mark.parametrize("range_bytes, most_runs", [(5_000, 100_000), (1 << 24, 100_000), (5_000, 3), (1 << 24, 1)])
def test_repeated_passages(spark, range_bytes, most_runs):
    rng = random.Random(3)
    shared = ["".join(rng.choice("ab é") for _ in range(rng.randint(30, 140))) for _ in range(8)]
    rows = [(i, "".join(rng.choice(shared)[rng.randint(0, 15) :] if rng.random() < 0.6 else
                        "".join(rng.choice("xyz ") for _ in range(rng.randint(1, 70))) for _ in range(rng.randint(0, 9))))
            for i in rng.sample(range(9_000), 700)] + [(9_001, "a" * 49), (9_002, "a" * 300), (9_003, "a" * 50)]
    out = suffixes.remove_repeats(_frame(spark, [*rows, (9_004, None)]), range_bytes=range_bytes, most_runs=most_runs).collect()
    want = list(_without_repeats([(i, t.encode()) for i, t in rows])) + [(9_004, b"", 0, 0)]
    assert sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_spans) for r in out) == sorted(want)


def test_a_passage_of_all_documents_is_spread():
    rng = random.Random(4)
    passage, *others = (bytes(rng.choices(range(97, 123), k=60)) for _ in range(401))
    runs = suffixes.Runs([a + passage + b for a, b in zip(others[::2], others[1::2])], np.arange(200))
    _, which, times = np.unique(runs.key, return_inverse=True, return_counts=True)
    assert times.max() > 100
    parts = dict(suffixes.spread_windows(runs, np.arange(200), times[which] > 100, 16))
    sent = np.concatenate([np.frombuffer(p, suffixes._WINDOW) for p in parts.values()])
    assert len(np.unique(sent["window"])) == len(sent) and len(parts) == 16
    assert max(map(len, parts.values())) < 2 * min(map(len, parts.values()))
    assert 0 < np.count_nonzero((sent["least"] == 0) & (sent["most"] == 199)) <= 11


def test_rows_with_equal_or_no_ids_keep_their_text(spark):
    text = "this very passage is longer than fifty bytes, so that it counts as one"
    out = suffixes.remove_repeats(_frame(spark, [(1, text), (1, text), (None, text)])).orderBy(F.col("doc_id").asc_nulls_last()).collect()
    assert [len(r.kept) for r in out] == [len(text), len(text), 0]
    assert suffixes.remove_repeats(_frame(spark, [])).count() == 0
