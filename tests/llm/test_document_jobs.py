"""Every column that the document jobs return, against plain Python over tables with nulls and repeated rows."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
import sentencepiece

from starmart.llm import exact, language, pieces, quality, sharding, simhash, suffixes
from tests.llm.test_duplicates import _components, _without_repeats


@pytest.fixture(scope="module")
def documents(odd_dir):
    return pq.read_table(os.path.join(odd_dir, "documents.parquet")).to_pylist()


def _rank(doc_id):
    return -1 if doc_id is None else doc_id


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_exact_copies(spark, odd_dir, documents):
    groups = defaultdict(list)
    for d in documents:
        groups[(d["text"] or "").encode().lower()].append(d["doc_id"])
    want = Counter((i, max(ids, key=_rank), len(ids), _sha(text)) for text, ids in groups.items() for i in ids)
    out = exact.exact_duplicate_documents(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out) == want
    kept = [r for r in out if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_near_copies(spark, odd_dir, documents):
    prints = [(d["doc_id"], simhash.fingerprint((d["text"] or "").encode())) for d in documents]
    distinct = np.unique(np.array([p for _, p in prints], np.uint64))
    close = [(int(p), int(q)) for i, p in enumerate(distinct) for q in distinct[i + 1 :][np.bitwise_count(distinct[i + 1 :] ^ p) <= 4]]
    root, least = _components([int(p) for p in distinct], close), {}
    for i, p in prints:
        if i is not None:
            least[root[p]] = min(i, least.get(root[p], i))
    want = Counter((i, f"{p:016x}", least.get(root[p])) for i, p in prints)
    assert Counter(map(tuple, simhash.near_duplicate_documents(spark, odd_dir).collect())) == want


def test_repeated_passages(spark, odd_dir, documents):
    last = 1 << 62
    texts = [(last if d["doc_id"] is None else d["doc_id"], (d["text"] or "").encode()) for d in documents]
    want = Counter((None if i == last else i, size, size - len(kept), spans, _sha(kept)) for i, kept, size, spans in _without_repeats(texts))
    assert Counter(map(tuple, suffixes.documents_without_repeats(spark, odd_dir).collect())) == want


def test_shards(spark, odd_dir, documents):
    out = sharding.shuffled_shards(spark, odd_dir).collect()
    texts = [(d["doc_id"], (d["text"] or "").encode()) for d in documents]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in texts)
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {(r.law, r.grown_shard) for r in out} == {("rows", None)}


def test_tokens(spark, odd_dir, documents):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    want = Counter()
    for d in documents:
        ids = library.encode(d["text"] or "", add_bos=True, add_eos=True)
        want[d["doc_id"], len(ids), _sha(np.array(ids, "<u4").tobytes()), _sha(library.decode(ids).encode())] += 1
    assert Counter(map(tuple, pieces.encoded_documents(spark, odd_dir).collect())) == want


def _held_out(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def _with_other_labels(folder, target, table, column, change):
    """Copies of the tables in which every label of the held-out quarter is changed."""
    for name in ("documents", "labels"):
        data = pq.read_table(os.path.join(folder, f"{name}.parquet"))
        if name == table:
            held = pa.array([_held_out(i) for i in data["doc_id"].to_pylist()])
            at = data.column_names.index(column)
            data = data.set_column(at, data.schema.field(at), pc.if_else(held, change(data[column]), data[column]))
        pq.write_table(data, target / f"{name}.parquet")
    return str(target)


@pytest.mark.parametrize("job, table, column, change", [
    (language.document_languages, "documents", "lang", lambda c: pa.scalar("xx", c.type)),
    (quality.document_quality, "labels", "quality", lambda c: pc.subtract(pa.scalar(1, c.type), c)),
], ids=["language", "quality"])
def test_held_out_labels_are_never_read(spark, odd_dir, documents, tmp_path, job, table, column, change):
    out = job(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.held_out) for r in out) == Counter((d["doc_id"], _held_out(d["doc_id"])) for d in documents)
    assert all(0 <= r.score <= 1 for r in out)
    if table == "labels":
        assert all(r.predicted == (r.score >= 0.7) for r in out)
    else:
        learned = {d["lang"] for d in documents if d["lang"] is not None and not _held_out(d["doc_id"])}
        assert {r.lang_pred for r in out} <= learned | {"und"}
    changed = job(spark, _with_other_labels(odd_dir, tmp_path, table, column, change)).collect()
    assert Counter(map(str, changed)) == Counter(map(str, out))
