"""Benchmark passages in training documents, found by spaced seeds.

A seed is a mask over consecutive words: words under a 1 are hashed together,
words under a 0 are ignored.  A document and a benchmark item that share a
passage agree on some seed even where words of the passage were replaced.
Every hit is then verified on the words themselves: around the seed, enough of
the item's words must stand in the document at the same distances.

The benchmark's seeds are sent to the documents, a bounded number at a time, so
texts are read where they are and only verified findings are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import free_name, stored
from starmart.sources.tables import read_table

# Of any 10 words with two replaced, one mask finds six unchanged words, and so it does in longer windows
# with two replaced and in 9 words with one: in every passage that the check on the words accepts.
SEEDS = ("1101111", "1111011", "111111", "110101011", "1110000111")
# An item of fewer words than ``SHORTEST_PASSAGE`` must stand in the document word for word.
SHORTEST_ITEM, SHORTEST_PASSAGE = 6, 9
# A finding is a window of so many words of which this share agrees.
WINDOW, SHARE = 13, 0.8
# Seeds sent to the executors at a time, about 50 bytes each.
SENT_SEEDS = 1_000_000
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, Tai, Balinese, kana, Han and Javanese.
UNSPACED = (r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{1AAF}\x{1B00}-\x{1B7F}\x{3005}-\x{312F}"
            r"\x{31F0}-\x{9FFF}\x{A980}-\x{A9FF}\x{AA60}-\x{AA7F}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]")
WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED[1:]}]+|[\p{{L}}\p{{M}}\p{{N}}&&{UNSPACED}]\p{{M}}*"


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; in scripts written without spaces, each character with its marks."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _seeded(df: DataFrame) -> DataFrame:
    """A row for each place ``at`` in ``words`` and each mask, with the hash ``seed`` of the words under the mask."""
    shortest = min(map(len, SEEDS))
    starts = F.when(F.size("words") >= shortest, F.sequence(F.lit(0), F.size("words") - shortest))
    placed = df.withColumn("at", F.explode(starts))
    # A mask that reaches beyond the last word gives null, which no seed equals.
    seeds = [F.when(F.col("at") + len(mask) <= F.size("words"), F.xxhash64(
        F.lit(i), *(F.get("words", F.col("at") + k) for k, bit in enumerate(mask) if bit == "1"))) for i, mask in enumerate(SEEDS)]
    return placed.withColumn("seed", F.explode(F.array(*seeds)))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, item_words, shared_words`` for every document that contains a passage of a benchmark item.

    ``shared_words`` is the most words of the item that stand in the document
    at one alignment.  A passage counts from 13 words (or the whole item, if
    shorter) of which 80 % agree; of items of 6 to 8 words, all must.  Shorter
    items can't be told from common speech and are never found; nor are null
    texts.
    Findings of rows with equal ids are merged.  Other columns are ignored.
    """
    items = stored(benchmark.select(F.col(f"`{item_col}`").alias("item_id"), words(F.col(f"`{item_text_col}`")).alias("words"))
                   .where(F.size("words") >= SHORTEST_ITEM).distinct())
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    slices = -(-total * len(SEEDS) // SENT_SEEDS) or 1
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), words(F.col(f"`{text_col}`")).alias("words"))
    found = None
    for i in range(slices):
        own = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(slices)) == i)
        part = _verified(texts, own)
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("item_words").alias("item_words"),
                                                  F.max("shared_words").alias("shared_words"))


def _verified(texts: DataFrame, items: DataFrame) -> DataFrame:
    seeds = _seeded(items).select("seed", "item_id", F.size("words").alias("length"), F.col("at").alias("item_at"))
    offset = F.col("at") - F.col("item_at")
    # Only the stretch that the item would cover leaves the text, once for each alignment.
    stretch = F.slice("words", F.greatest(offset, F.lit(0)) + 1, F.col("length") + F.least(offset, F.lit(0)))
    hits = _seeded(texts).join(F.broadcast(seeds), "seed").select(
        "doc_id", "item_id", offset.alias("offset"), stretch.alias("stretch"))
    hits = hits.groupBy("doc_id", "item_id", "offset").agg(F.first("stretch").alias("stretch"))

    def total(bits: Column) -> Column:
        return F.aggregate(bits, F.lit(0), lambda a, b: a + b)

    # 1 where the item's word stands in the document at the item's own distances.
    agree = F.transform("words", lambda word, k: F.when(
        F.get("stretch", k + F.least("offset", F.lit(0))) == word, 1).otherwise(0))
    length = F.least(F.lit(WINDOW), F.size("words"))
    needed = F.when(F.size("words") < SHORTEST_PASSAGE, length).otherwise(length * SHARE)
    passage = F.exists(F.sequence(F.lit(1), F.size("words") - length + 1),
                       lambda start: total(F.slice("agree", start, length)) >= needed)
    return hits.join(items, "item_id").withColumn("agree", agree).where(passage).select(
        "doc_id", "item_id", F.size("words").alias("item_words"), total(F.col("agree")).alias("shared_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns.

    ``docs`` must return its rows in the same order each time it is read, as a stored table does.
    """
    row = free_name(docs, "_row")
    rows = docs.withColumn(row, F.monotonically_increasing_id())
    found = benchmark_overlaps(rows, benchmark, id_col=row).select(F.col("doc_id").alias(row)).distinct()
    return rows.join(found, row, "left_anti").drop(row)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a passage of a benchmark item, and which item."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
