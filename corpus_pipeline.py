"""From raw documents to token ids: the stages of the training corpus, in order.

Every stage takes what its predecessor kept, as a stored table.  All but the
last return documents with their columns unchanged; the last returns token ids.

Run on a cluster: ``run(spark, "/data/tables").write.parquet("/data/corpus")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, exact, pieces, simhash, toxicity
from starmart.sources.tables import read_table
from starmart.storage import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones, doesn't find toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    return exact.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are within 4 bits."""
    return simhash.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, their number, and whether decoding them gives the text back."""
    coded = pieces.encode_and_decode(docs.select("doc_id", "source", "lang", "text"), pieces.default_model())
    same = F.col("tokens.decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "source", "lang", "tokens.ids", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                        same.alias("lossless"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_exact_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; what each keeps is stored in the shared checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    work = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{work}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
