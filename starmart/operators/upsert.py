"""Keyed incremental upsert of the sales fact, its schema guard and current-state views.

The upsert follows delete-then-insert semantics: the batch is every source row
loaded strictly after the target's newest load time; target rows whose key
appears in the batch are dropped and all batch rows are added.  Duplicate keys
inside one batch are all kept, null keys never replace anything and rows
deleted at the source stay.  The result is written as a new version of the
table, so a failed run leaves the old table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.clock import ntz, run_index
from starmart.operators.cursors import high_water_mark
from starmart.storage import TableStore, run_folder


class SchemaDriftError(ValueError):
    """The source's columns no longer match the stored table's."""

    def __init__(self, changes):
        self.changes = changes
        super().__init__(f"schema changed: {changes}")


def schema_changes(source: T.StructType, target: T.StructType) -> list[tuple]:
    """Columns added, removed or retyped between ``source`` and ``target``.

    Returns ``(column_name, change, source_type, target_type)`` tuples with
    Spark SQL type names.  Order and nullability are ignored and names compare
    without regard to case.
    """
    src = {f.name.lower(): f for f in source.fields}
    tgt = {f.name.lower(): f for f in target.fields}
    out = []
    for name in sorted(set(src) | set(tgt)):
        s, t = src.get(name), tgt.get(name)
        if s is None:
            out.append((t.name, "removed", None, t.dataType.simpleString()))
        elif t is None:
            out.append((s.name, "added", s.dataType.simpleString(), None))
        elif s.dataType.simpleString() != t.dataType.simpleString():
            out.append((s.name, "retyped", s.dataType.simpleString(), t.dataType.simpleString()))
    return out


SCHEMA_CHANGE_SCHEMA = "column_name string, change string, source_type string, target_type string"


def schema_drift_report(spark: SparkSession, source: DataFrame, target: DataFrame) -> DataFrame:
    """The schema changes as a DataFrame (metadata only; no data is read)."""
    return spark.createDataFrame(schema_changes(source.schema, target.schema), SCHEMA_CHANGE_SCHEMA)


def upsert_incremental(store: TableStore, name: str, source: DataFrame, key: str, loaded_at: str,
                       full_refresh: bool = False) -> DataFrame:
    """Upsert ``source`` into stored table ``name`` by ``key``; return the stored result.

    No table, an empty table or ``full_refresh``: the whole source is written.
    Otherwise the schema guard runs first and raises ``SchemaDriftError``
    without writing; then the newest stored load time is collected, and the
    batch of newer rows replaces the stored rows of its keys.
    """
    target = store.read(name)
    if target is None or full_refresh:
        return store.replace(name, source)
    # Row count and newest load time in one pass, read before anything is written.
    stats = target.agg(F.count(F.lit(1)).alias("n"), F.max(loaded_at).alias("cursor")).first()
    if stats.n == 0:
        return store.replace(name, source)
    changes = schema_changes(source.schema, target.schema)
    if changes:
        raise SchemaDriftError(changes)
    cursor = stats.cursor
    batch = source.where(F.col(loaded_at) > ntz(cursor)) \
        if cursor is not None else source.where(F.col(loaded_at).isNotNull())
    if batch.isEmpty():
        return target
    return store.replace(name, replace_keys(target, batch.select(*target.columns), key, store, name))


def replace_keys(target: DataFrame, batch: DataFrame, key: str, store: TableStore, name: str) -> DataFrame:
    """Target rows whose key is not in ``batch``, plus every batch row.

    Only keys are compared.  Those that both sides have, usually few, are
    stored first, as ``<name>__replaced_keys``, so that Spark knows their size
    when it plans the join: while they are few, it sends them to the target,
    whose rows stay where they are.
    """
    keys = store.replace(f"{name}__batch_keys", batch.select(key).where(F.col(key).isNotNull()))
    replaced = store.replace(f"{name}__replaced_keys", target.select(key).join(keys, key, "left_semi").distinct())
    kept = target.join(replaced, key, "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def catch_up_upsert(target: DataFrame | None, source: DataFrame, key: str, loaded_at: str,
                    first_run, runs: int, store: TableStore | None = None, name: str = "catch_up") -> DataFrame:
    """Apply ``runs`` daily upsert runs starting at ``first_run`` in one pass.

    Equivalent to one ``upsert_incremental`` per run against a source that
    holds, at run time R, the rows loaded at or before R (or with no load
    time).  Each row belongs to the first run at or after its load time; a
    key's rows from its latest run replace everything earlier of that key, and
    several rows of one key in that run are all kept.  With no ``target`` the
    first run is a full build, so rows without a load time enter there.  The
    keys with rows to drop are stored first, as ``<name>__renewed_keys`` of
    ``store`` or, without one, in a folder of their own.
    """
    idx = run_index(F.col(loaded_at), first_run, runs)
    if target is None:
        rows = source
    else:
        cursor = high_water_mark(target, loaded_at)
        newer = F.col(loaded_at) > ntz(cursor) \
            if cursor is not None else F.col(loaded_at).isNotNull()
        rows = source.where(newer)
    rows = rows.withColumn("_run", idx).where(F.col("_run").isNotNull())
    if target is not None:
        rows = target.select(*source.columns).withColumn("_run", F.lit(-1)).unionByName(rows)
    # Only keys and runs are compared; keys with rows of several runs are usually few, and then the rows stay where they are.
    runs_of_key = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min("_run").alias("_first"), F.max("_run").alias("_last"))
    store = store or TableStore(source.sparkSession, run_folder(source.sparkSession, "catch-up"))
    renewed = store.replace(f"{name}__renewed_keys", runs_of_key.where("_first < _last").select("_key", "_last"))
    latest = rows.join(renewed, (F.col(key) == F.col("_key")) & (F.col("_run") < F.col("_last")), "left_anti")
    return latest.select(*(source if target is None else target).columns)
