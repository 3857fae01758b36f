"""Type-2 history (SCD2) with the timestamp strategy.

A history row is a source row plus ``scd_id``, ``updated_at``,
``valid_from`` and ``valid_to``.  Each snapshot run compares the source
state with the open versions (``valid_to`` null):

* a key with no open version gets a new version from its load time;
* a key whose load time is later than its open version's ``valid_from`` has
  that version closed at the new load time and a new one opened, even if no
  attribute changed;
* an equal or older load time changes nothing, even if attributes differ;
* an open key missing from the source is closed at the run time.

Closed versions never change.  ``scd_id`` is the MD5 of the key and the
version's load time, so it is stable across reruns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.clock import epoch_micros, ntz, run_index
from starmart.operators.views import LOAD_TIME

VERSION_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


class SnapshotSourceError(ValueError):
    """The snapshot source has null keys or differing rows tied on the newest load time."""


def version_id(key: str, updated_at: str) -> F.Column:
    # A plain cast keeps the wall-clock time in any session zone; it leaves out closing zeros.
    text = F.col(updated_at).cast("string")
    stamp = F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), stamp))


def _newest_per_group(rows: DataFrame, group, loaded_at: str, attrs) -> DataFrame:
    """Per group, the newest row, plus a flag for differing rows tied at that time.

    One aggregate: the greatest and the least attributes among the rows at
    the newest load time differ only if those rows differ.
    """
    row = F.struct(*[F.col(a) for a in attrs])
    picked = rows.groupBy(*group).agg(
        F.max(F.struct(F.col(loaded_at).alias("at"), row.alias("row"))).alias("_high"),
        F.min(F.struct((-epoch_micros(F.col(loaded_at))).alias("at"), row.alias("row"))).alias("_low"),
        F.count("*").alias("_rows"))
    return picked.select(*group, F.col("_high.at").alias(loaded_at), *[F.col(f"_high.row.{a}").alias(a) for a in attrs],
                         (~F.col("_high.row").eqNullSafe(F.col("_low.row"))).alias("_tied"), "_rows")


def _fail_on_bad_source(newest: DataFrame, key: str) -> None:
    """One pass over the per-key result: null keys form their own group here."""
    bad = newest.agg(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))).alias("nulls"),
                     F.count_if(F.col(key).isNotNull() & F.col("_tied")).alias("tied")).first()
    if bad.nulls:
        raise SnapshotSourceError(f"{bad.nulls} source rows have a null {key}")
    if bad.tied:
        raise SnapshotSourceError(f"{bad.tied} keys have differing rows tied on the newest load time")


def state_at(raw: DataFrame, key: str, attrs, raw_loaded_at: str, run_ts) -> DataFrame:
    """Per key, its newest row loaded at or before ``run_ts``; the snapshot source.

    Exact repeats collapse; null keys or differing rows tied at the newest
    load time raise ``SnapshotSourceError``.  Columns: fivetran_synced, key, attrs.
    """
    rows = raw.where(F.col(raw_loaded_at) <= ntz(run_ts)).select(
        F.col(raw_loaded_at).alias(LOAD_TIME), key, *attrs)
    newest = _newest_per_group(rows, [key], LOAD_TIME, attrs)
    _fail_on_bad_source(newest, key)
    return newest.where(F.col(key).isNotNull()).select(LOAD_TIME, key, *attrs)


def _as_versions(state: DataFrame, key: str, attrs) -> DataFrame:
    return state.select(LOAD_TIME, key, *attrs, version_id(key, LOAD_TIME).alias("scd_id"),
                        F.col(LOAD_TIME).alias("updated_at"), F.col(LOAD_TIME).alias("valid_from"),
                        F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def version_schema(state: DataFrame, key: str, attrs) -> StructType:
    """The columns of a history of ``state``."""
    return _as_versions(state, key, attrs).schema


def snapshot(history: DataFrame | None, state: DataFrame, key: str, attrs, run_ts,
             invalidate_hard_deletes: bool = True) -> DataFrame:
    """Apply one snapshot run of ``state`` (one row per key) to ``history``.

    The open versions alone will do for ``history``; closed ones are returned as they are.
    """
    if history is None:
        return _as_versions(state, key, attrs)
    cols = history.columns
    is_open = F.col("valid_to").isNull()
    closed = history.where(~is_open)
    opened = history.where(is_open)
    incoming = state.select(key, F.col(LOAD_TIME).alias("_new_ts"))
    gone = ntz(run_ts) if invalidate_hard_deletes else F.lit(None).cast("timestamp_ntz")
    reviewed = (opened.join(incoming, key, "left")
                .withColumn("valid_to", F.when(F.col("_new_ts").isNull(), gone)
                            .when(F.col("_new_ts") > F.col("valid_from"), F.col("_new_ts")))
                .select(*cols))
    current = opened.select(key, F.col("valid_from").alias("_open_from"))
    fresh = (state.join(current, key, "left")
             .where(F.col("_open_from").isNull() | (F.col(LOAD_TIME) > F.col("_open_from")))
             .select(LOAD_TIME, key, *attrs))
    return closed.unionByName(reviewed).unionByName(_as_versions(fresh, key, attrs).select(*cols))


def catch_up(history: DataFrame | None, raw: DataFrame, key: str, attrs, raw_loaded_at: str,
             first_run: dt.datetime, runs: int) -> DataFrame:
    """Apply ``runs`` daily snapshot runs starting at ``first_run`` in one pass.

    Equivalent to calling ``state_at`` + ``snapshot`` once per run when the
    source only grows (rows are added, never removed), so no key vanishes.
    Each row falls in the first run whose time is at or after its load time;
    the newest row of each key and run is a candidate version, and it becomes
    a version when it is later than the key's open version.  Versions of a key
    chain through a window over that key's few versions.  The open versions
    alone will do for ``history``; closed ones are returned as they are.
    """
    idx = run_index(F.col(raw_loaded_at), first_run, runs)
    rows = (raw.where(F.col(raw_loaded_at).isNotNull())
            .select(F.col(raw_loaded_at).alias(LOAD_TIME), key, *attrs, idx.alias("_run"))
            .where(F.col("_run").isNotNull()))
    per_run = _newest_per_group(rows, [key, "_run"], LOAD_TIME, attrs)
    _fail_on_bad_source(per_run, key)
    candidates = per_run.where(F.col(key).isNotNull()).select(LOAD_TIME, key, *attrs)
    if history is None:
        fresh = candidates
        kept = None
    else:
        cols = history.columns
        current = history.where(F.col("valid_to").isNull()).select(key, F.col("valid_from").alias("_open_from"))
        fresh = (candidates.join(current, key, "left")
                 .where(F.col("_open_from").isNull() | (F.col(LOAD_TIME) > F.col("_open_from")))
                 .select(LOAD_TIME, key, *attrs))
        kept = history.select(*cols)
    versions = _as_versions(fresh, key, attrs)
    merged = versions if kept is None else kept.unionByName(versions)
    w = Window.partitionBy(key).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    out = merged.withColumn("valid_to", F.when(F.col("valid_to").isNotNull(), F.col("valid_to"))
                            .otherwise(nxt))
    return out.select(*merged.columns)
