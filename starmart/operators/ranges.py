"""A table stored in ranges of its key, of which an upsert rewrites only those it touches.

Every range is a folder of Parquet files.  A small manifest lists the folder
that holds each range now.  An upsert writes new folders for the ranges that
hold a key of the batch and then publishes a new manifest, so readers see all
changed ranges at once and a failed run changes nothing.  Ranges without a key
of the batch keep their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.clock import ntz
from starmart.operators.upsert import SchemaDriftError, replace_keys, schema_changes
from starmart.storage import TableStore, list_dir

ROWS_PER_RANGE = 5_000_000
_NO_KEY = "none"
# Manifest entry of an empty folder that keeps the table's columns while no range has rows.
_COLUMNS = "columns"


class RangeTable:
    """Table ``name`` of ``store`` in ranges of the integer column ``key``."""

    def __init__(self, store: TableStore, name: str, key: str):
        self.store, self.spark, self.name, self.key = store, store.spark, name, key
        self.manifest = f"{name}_ranges"

    def _range(self, width: int) -> Column:
        return F.coalesce(F.floor(F.col(self.key) / F.lit(width)).cast("string"), F.lit(_NO_KEY))

    def folders(self) -> dict[str, str]:
        """The folder of each range; empty if the table has never been written."""
        manifest = self.store.read(self.manifest)
        return {} if manifest is None else {r["range"]: r["folder"] for r in manifest.collect() if r["range"] != _COLUMNS}

    def _empty(self) -> str:
        return self.store.read(self.manifest).where(F.col("range") == _COLUMNS).first()["folder"]

    def _width(self) -> int:
        return self.store.read(self.manifest).first()["width"]

    def read(self, ranges=None) -> DataFrame:
        folders = self.folders()
        chosen = [folders[r] for r in folders if ranges is None or r in ranges]
        return self.spark.read.parquet(*(chosen or [self._empty()]))

    def _write(self, rows: DataFrame, width: int, dealt: bool = False) -> dict[str, str]:
        """Write each range to a folder of its own; ``dealt`` rows already lie together by range and aren't moved."""
        folder = f"{self.store.root}/{self.name}/write-{uuid.uuid4().hex}"
        rows = rows.withColumn("range", self._range(width))
        rows = rows if dealt else rows.hint("rebalance", "range")
        rows.write.partitionBy("range").parquet(folder)
        return {n.removeprefix("range="): f"{folder}/{n}" for n, is_dir in list_dir(self.spark, folder)
                if is_dir and n.startswith("range=")}

    def _publish(self, folders: dict[str, str], width: int, empty: str | None = None) -> DataFrame:
        rows = [(r, f, width) for r, f in sorted(folders.items())] + [(_COLUMNS, empty or self._empty(), width)]
        self.store.replace(self.manifest, self.spark.createDataFrame(rows, "range string, folder string, width bigint").coalesce(1))
        return self.read()

    def build(self, source: DataFrame, rows_per_range: int = ROWS_PER_RANGE, width: int | None = None,
              dealt: bool = False) -> DataFrame:
        """Write ``source`` as the whole table, in ranges of ``width`` or with about ``rows_per_range`` rows each."""
        empty = f"{self.store.root}/{self.name}/columns-{uuid.uuid4().hex}"
        source.limit(0).write.parquet(empty)
        if width is not None:
            return self._publish(self._write(source, width, dealt), width, empty)
        s = source.agg(F.count(F.lit(1)).alias("rows"), F.min(self.key).alias("low"), F.max(self.key).alias("high")).first()
        ranges = max(1, -(-s["rows"] // rows_per_range))
        width = max(1, -(-((s["high"] or 0) - (s["low"] or 0) + 1) // ranges))
        return self._publish(self._write(source, width, dealt), width, empty)

    def replace(self, rows: DataFrame, keys: DataFrame, dealt: bool = False) -> DataFrame:
        """Put ``rows`` in the place of all stored ranges that a key of ``keys`` falls in; return the whole table."""
        width = self._width()
        touched = {r[0] for r in keys.select(self._range(width)).distinct().collect()}
        kept = {r: f for r, f in self.folders().items() if r not in touched}
        return self._publish(kept | self._write(rows, width, dealt), width)

    def upsert(self, source: DataFrame, loaded_at: str) -> DataFrame:
        """Replace the stored rows of every key loaded since, and return the whole table.

        Follows ``upsert_incremental``: the batch is every source row loaded
        after the newest stored load time, rows of its keys are replaced, and a
        changed schema raises ``SchemaDriftError`` before anything is written.
        """
        folders = self.folders()
        if not folders:
            return self.build(source)
        target, width = self.read(), self._width()
        changes = schema_changes(source.schema, target.schema)
        if changes:
            raise SchemaDriftError(changes)
        cursor = target.agg(F.max(loaded_at)).first()[0]
        newer = F.col(loaded_at) > ntz(cursor) if cursor is not None else F.col(loaded_at).isNotNull()
        batch = source.where(newer).select(*target.columns)
        touched = {r[0] for r in batch.select(self._range(width)).distinct().collect()}
        if not touched:
            return target
        known = touched & set(folders)
        rows = replace_keys(self.read(known), batch, self.key, self.store, self.name) if known else batch
        return self._publish({**{r: f for r, f in folders.items() if r not in touched}, **self._write(rows, width)}, width)
