"""SentencePiece encoding and decoding of whole texts.

In a vocabulary whose pieces never run across a white-space marker, a text's
segmentation is that of its marked words (a run of markers and the characters
up to the next one), each on its own.  Texts are therefore taken in blocks of
a few megabytes.  Each task keeps a table of the distinct marked words it has
met, every one of which it segments once, and joins the ids back by position.
Texts never leave the task that read them.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from starmart.llm.common import with_made
from starmart.sources.tables import read_table

MARK = "▁"
# A task starts a new table beyond this many words; later words are then segmented anew.
TABLE_WORDS = 250_000


def marked_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All marked words of ``texts`` in order, and where each text's words start (and the last ones end).

    A marked word starts at a marker that follows no other marker.  Empty
    texts have no words.
    """
    marked = pc.replace_substring(pc.cast(texts, pa.large_string()), " ", MARK)
    mark, none = (pa.scalar(x, pa.large_string()) for x in (MARK, ""))
    marked = pc.if_else(pc.equal(pc.binary_length(marked), 0), none, pc.binary_join_element_wise(mark, marked, none))
    _, offsets, data = marked.buffers()
    bounds = np.frombuffer(offsets, np.int64)[marked.offset : marked.offset + len(marked) + 1]
    first, last = (int(bounds[0]), int(bounds[-1])) if len(marked) else (0, 0)
    raw = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    one, two, three = MARK.encode()
    marks = np.zeros(len(raw) + 3, bool)
    marks[3:-2] = (raw[:-2] == one) & (raw[1:-1] == two) & (raw[2:] == three)
    begins = marks[3:] & ~marks[:-3]
    filled = bounds[:-1][np.diff(bounds) > 0] - first
    begins[filled] = True
    starts = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw)).astype(np.int64)),
                                             pa.py_buffer(raw))
    return words.dictionary_encode(), np.searchsorted(starts, bounds - first)


class Segmenter:
    """Segments texts by way of a table of the marked words met so far."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self.processor = processor
        self.table: dict[str, bytes] = {}

    def look_up(self, words: list[str]) -> list[bytes]:
        """The packed ids of distinct marked words; those not yet in the table are segmented."""
        if len(self.table) > TABLE_WORDS:
            self.table = {}
        new = [word for word in words if word not in self.table]
        # The library puts a marker before the text that it is given, unless that is empty.
        found = self.processor.encode([word[1:] for word in new], num_threads=1)
        lone = [self.processor.piece_to_id(MARK)]
        self.table.update((word, struct.pack(f"<{len(ids or lone)}I", *(ids or lone))) for word, ids in zip(new, found))
        return [self.table[word] for word in words]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, without begin and end ids, as little-endian unsigned 32-bit integers."""
        words, bounds = marked_words(texts)
        table = self.look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        flat = np.frombuffer(b"".join(table), "<u4")
        at = words.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[at]))
        start = (np.cumsum(sizes) - sizes)[at] - ends[:-1]
        ids = flat[np.repeat(start, sizes[at]) + np.arange(ends[-1])]
        cuts = ends[bounds]
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


def _load(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def separable(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece continues after a later marker, so that marked words can be segmented alone."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    return not any(MARK in piece.lstrip(MARK) for piece in pieces)


class Tokenizer:
    """Encodes and decodes blocks of texts with the vocabulary in ``proto``."""

    def __init__(self, proto: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.segmenter = Segmenter(self.processor)
        self.first, self.last = (np.array([i], "<u4").tobytes() for i in (self.processor.bos_id(), self.processor.eos_id()))

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [self.first + ids + self.last for ids in self.segmenter.encode(texts.fill_null(""))]

    def decode(self, rows: Iterable[bytes | None]) -> list[str]:
        return self.processor.decode([np.frombuffer(ids or b"", "<u4").tolist() for ids in rows], num_threads=1)


def _checked(model: str) -> bytes:
    proto = _load(model)
    if not separable(sentencepiece.SentencePieceProcessor(model_proto=proto)):
        raise ValueError("this vocabulary has pieces that run across white space; words can't be segmented alone")
    return proto


def encode(docs: DataFrame, model: str, text_col: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with a new column ``name``: the text's token ids between the begin and end ids.

    Ids are stored as little-endian unsigned 32-bit integers in a binary
    column, the layout that training shards use.  A null text counts as empty
    and gives the begin and end ids only.
    """
    proto = _checked(model)
    return with_made(docs, text_col, name, BinaryType(), lambda: Tokenizer(proto).encode)


def decode(encoded: DataFrame, model: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with a new column ``name``: the text that the ids stand for; null ids give an empty text."""
    proto = _load(model)

    def prepare():
        tokenizer = Tokenizer(proto)
        return lambda rows: tokenizer.decode(rows.to_pylist())

    return with_made(encoded, ids_col, name, StringType(), prepare)


def encode_and_decode(docs: DataFrame, model: str, text_col: str = "text", name: str = "tokens") -> DataFrame:
    """``docs`` with a new column ``name`` of ``ids`` and ``decoded``, as ``encode`` and ``decode`` give them, in one pass."""
    proto = _checked(model)
    kind = StructType([StructField("ids", BinaryType()), StructField("decoded", StringType())])

    def prepare():
        tokenizer = Tokenizer(proto)

        def make(texts: pa.Array) -> pa.Array:
            ids = tokenizer.encode(texts)
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(tokenizer.decode(ids), pa.string())],
                                              ["ids", "decoded"])
        return make

    return with_made(docs, text_col, name, kind, prepare)


def default_model() -> str:
    """The 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(docs: DataFrame, model: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    ids = F.col("tokens.ids")
    return encode_and_decode(docs.select("doc_id", "text"), model).select(
        "doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document with the 32,000-piece vocabulary."""
    return token_digests(read_table(spark, folder, "documents"), model or default_model())
