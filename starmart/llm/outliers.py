"""Quality rules: texts whose statistics lie far from those of most texts of their language and source.

Fixed rules reject texts of few words and texts that mostly repeat themselves.
The others are described by four transformed statistics.  For each language and
source, the minimum covariance determinant (MCD) method estimates centre and
covariance from the half of the texts that lies closest together, so that bad
texts don't widen what counts as usual.  Texts beyond a Mahalanobis distance
from that centre are rejected.

Estimates of small sources lean on those of their language, and these on those
of all texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored
from starmart.sources.tables import read_table
from starmart.storage import run_folder

SPACE, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
# Statistics of a text, and the standard deviation that each is granted at least.
SPREAD = {"word_length": 0.05, "symbols": 0.05, "same_lines": 0.1, "same_words": 0.1}
# A text's mean word length is taken together with that of so many words of five letters.
USUAL_WORDS = 50
# Share of the texts whose covariance has the smallest determinant, and what makes that of normal data out of theirs:
# 0.5 / P(chi2(6) <= m), where m is the median of chi2(4).
SHARE, CONSISTENCY = 0.5, 2.11
STEPS = 4
# The wider group's estimate counts as so many texts.
LEAN = 50
# An estimate takes some 300 bytes.
SENT_GROUPS = 30_000
# Squared distance that one in 10,000 normal vectors of four values exceeds.
FARTHEST = 23.51


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` of each whole text.

    Null and empty texts have zeros.  ``n_lines`` counts lines with a word,
    ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the
    words in passages of five words that the text has more than once.
    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    last = F.greatest(F.size("_words") - WINDOW, F.lit(-1))
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    lines = docs.withColumns({"_words": F.array_remove(F.split(text, SPACE), ""),
                              "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
                              "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")})
    counted = lines.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform(places, lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW))))})
    # Only texts in which a hash repeats have their passages sorted, as text, so that equal ones are neighbours.
    passages = counted.withColumn("_sorted", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(F.transform(
        places, lambda i: F.struct(F.array_join(F.slice("_words", i + 1, WINDOW), " ").alias("passage"), i.alias("at"))))))

    def repeated(here: Column, i: Column) -> Column:
        beside = [F.get("_sorted", j)["passage"] for j in (F.when(i > 0, i - 1), i + 1)]
        return F.when(F.coalesce(here["passage"] == beside[0], F.lit(False)) | F.coalesce(here["passage"] == beside[1], F.lit(False)), here["at"])

    found = passages.withColumn("_found", F.sort_array(F.array_compact(F.transform("_sorted", repeated))))
    covered = F.transform("_found", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_found", i + 1) - at, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return found.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_words", "_lines", "_hashes", "_sorted", "_found")


def fails_rules() -> Column:
    """Whether a text has too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def transformed() -> dict[str, Column]:
    """The four values that describe a text, whatever its length."""
    return {"word_length": F.log((F.col("word_chars") + 5 * USUAL_WORDS) / (F.col("n_words") + USUAL_WORDS)),
            "symbols": F.log1p(F.col("n_symbols") / F.greatest("n_words", F.lit(1))),
            "same_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "same_words": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))}


def with_distance(vectors: DataFrame) -> DataFrame:
    """``vectors``, joined with their group's estimate, with their squared Mahalanobis distance ``distance``."""
    names = list(SPREAD)
    for i, name in enumerate(names):
        apart = F.col(name) - F.col(f"centre_{i}")
        for k in range(i):
            apart -= F.col(f"root_{i}{k}") * F.col(f"_z{k}")
        vectors = vectors.withColumn(f"_z{i}", apart / F.col(f"root_{i}{i}"))
    parts = [f"_z{i}" for i in range(len(names))]
    return vectors.withColumn("distance", sum(F.col(z) * F.col(z) for z in parts)).drop(*parts)


def with_root(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky root of each estimate's covariance ``cov_ij``, which distances are measured with."""
    for i in range(len(SPREAD)):
        for j in range(i + 1):
            left = F.col(f"cov_{i}{j}")
            for k in range(j):
                left -= F.col(f"root_{i}{k}") * F.col(f"root_{j}{k}")
            estimates = estimates.withColumn(f"root_{i}{j}", F.sqrt(left) if i == j else left / F.col(f"root_{j}{j}"))
    return estimates


def first_estimates(vectors: DataFrame) -> DataFrame:
    """Medians and interquartile ranges of each group, as centre and uncorrelated spread."""
    names = list(SPREAD)
    quartiles = vectors.groupBy("_key").agg(*(F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"_q{i}") for i, name in enumerate(names)))
    made = {f"centre_{i}": F.col(f"_q{i}")[1] for i in range(len(names))}
    for i, name in enumerate(names):
        spread = (F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.349
        made |= {f"cov_{i}{j}": spread * spread + SPREAD[name] ** 2 if i == j else F.lit(0.0) for j in range(i + 1)}
    return with_root(quartiles.select("_key", *(c.alias(name) for name, c in made.items())))


def concentrated(vectors: DataFrame, estimates: DataFrame, wider: DataFrame | None) -> DataFrame:
    """One concentration step: estimates from the half of each group that is closest by the present ones.

    Texts are added up by group and step of distance first, so no group is
    gathered anywhere, however many texts it has.
    """
    names = list(SPREAD)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = {"_n": F.lit(1)} | {f"_x{i}": F.col(name) for i, name in enumerate(names)} | {
        f"_xy{i}{j}": F.col(names[i]) * F.col(names[j]) for i, j in pairs}
    # Distances within five per cent count as equal.
    ring = F.floor(20 * F.log(F.col("distance") + 1e-6))
    rings = with_distance(vectors.join(estimates, "_key")).groupBy("_key", ring.alias("_ring")).agg(
        *(F.sum(c).alias(name) for name, c in sums.items()))
    group = Window.partitionBy("_key")
    nearest = rings.withColumns({"_all": F.sum("_n").over(group), "_before": F.sum("_n").over(group.orderBy("_ring")) - F.col("_n")})
    half = nearest.where(F.col("_before") < SHARE * F.col("_all")).groupBy("_key").agg(
        F.first("_all").alias("_all"), *(F.sum(name).alias(name) for name in sums))
    own = {f"centre_{i}": F.col(f"_x{i}") / F.col("_n") for i in range(len(names))}
    for i, j in pairs:
        cov = CONSISTENCY * (F.col(f"_xy{i}{j}") / F.col("_n") - own[f"centre_{i}"] * own[f"centre_{j}"])
        own[f"cov_{i}{j}"] = F.greatest(cov, F.lit(0.0)) + SPREAD[names[i]] ** 2 if i == j else cov
    if wider is not None:
        outer = wider.select(F.col("_key").alias("_outer"), *(F.col(name).alias(f"_wide_{name}") for name in own))
        half = half.withColumn("_outer", F.slice("_key", 1, F.size("_key") - 1)).join(outer, "_outer")
        weight = F.col("_all") / (F.col("_all") + LEAN)
        own = {name: weight * c + (1 - weight) * F.col(f"_wide_{name}") for name, c in own.items()}
    return with_root(half.select("_key", *(c.alias(name) for name, c in own.items())))


def fit(vectors: DataFrame, depth: int) -> DataFrame:
    """Estimates for each value of ``_group``, an array of ``depth`` fields from the widest to the narrowest.

    Each step's estimates are stored and counted.  Up to ``SENT_GROUPS`` are
    sent to the texts, which then stay where they are.
    """
    folder, wider = run_folder(vectors.sparkSession, "outliers"), None
    for level in range(depth + 1):
        keyed = vectors.withColumn("_key", F.slice("_group", 1, level))
        for step in range(STEPS + 1):
            made = concentrated(keyed, estimates, wider) if step else first_estimates(keyed)
            made.write.parquet(f"{folder}/{level}-{step}")
            estimates = vectors.sparkSession.read.parquet(f"{folder}/{level}-{step}")
            if estimates.count() <= SENT_GROUPS:
                estimates = F.broadcast(estimates)
        wider = estimates
    return wider


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``doc_id``, the text statistics, ``base_failed``, ``distance`` and ``kept`` for every row of ``docs``.

    ``distance`` is the squared Mahalanobis distance from the usual text of the
    same ``groups``; null for texts that fail the fixed rules, which no
    estimate includes.  Null and empty texts fail them.  A null group is one
    like any other.  Repeated rows count each time.  Other columns are ignored.
    """
    chosen = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.array(*(F.col(f"`{g}`").cast("string") for g in groups)).alias("_group"),
                         F.col(f"`{text_col}`").alias("_text"))
    measured = stored(text_statistics(chosen, "_text").drop("_text").withColumn("base_failed", fails_rules()))
    vectors = measured.withColumns(transformed())
    estimates = fit(vectors.where(~F.col("base_failed")), len(groups)).withColumnRenamed("_key", "_group")
    judged = with_distance(vectors.join(estimates, "_group", "left"))
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed",
                         distance.alias("distance"), F.coalesce(distance <= FARTHEST, F.lit(False)).alias("kept"))


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, each judged by the usual texts of its language and source."""
    return judge(read_table(spark, folder, "documents"))
