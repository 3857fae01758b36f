"""A stored type-2 history whose closed versions are written once and never again.

Most versions of a long history are closed, and closed versions don't change.
Each run therefore reads and replaces only the open versions.  It writes one
folder, ``run-<n>``, with the versions that are open after it in ``part=open`` and
those it closed in ``part=closed``.  The history is the open part of the newest run
and the closed parts of all.  A run counts once Spark has put ``_SUCCESS`` into
its folder, so readers see what it closed and opened together, and a failed run
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.storage import TableStore, list_dir, matching_paths


class HistoryTable:
    """History ``name`` of ``store``; open versions have a null ``valid_to``.

    Its columns are those of ``schema`` or, if only read, those stored.
    """

    def __init__(self, store: TableStore, name: str, schema: StructType | None = None):
        self.spark, self.folder, self.schema = store.spark, f"{store.root}/{name}", schema

    def parts(self, kind: str) -> list[str] | None:
        """Folders of the ``open`` or the ``closed`` versions, or None before the first run."""
        found: dict[str, set[str]] = {}
        for path in matching_paths(self.spark, f"{self.folder}/run-*/*"):
            run, _, entry = path.rpartition("/")
            found.setdefault(run, set()).add(entry)
        runs = sorted(run for run, entries in found.items() if "_SUCCESS" in entries)
        if not runs:
            return None
        return [f"{run}/part={kind}" for run in (runs[-1:] if kind == "open" else runs) if f"part={kind}" in found[run]]

    def _load(self, folders: list[str]) -> DataFrame:
        if self.schema is None:
            return self.spark.read.parquet(*folders) if folders else None
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame | None:
        """All versions, or None before the first run."""
        opened = self.parts("open")
        return None if opened is None else self._load(opened + self.parts("closed"))

    def open_versions(self) -> DataFrame | None:
        """The versions that a run may still change, or None before the first run."""
        opened = self.parts("open")
        return None if opened is None else self._load(opened)

    def advance(self, versions: DataFrame) -> DataFrame:
        """Put ``versions`` in the place of the open ones and return the whole history.

        Those of ``versions`` that are closed are added to the closed ones for good.
        """
        taken = [int(name.removeprefix("run-")) for name, _ in list_dir(self.spark, self.folder) if name.startswith("run-")]
        part = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
        versions.withColumn("part", part).write.partitionBy("part").parquet(f"{self.folder}/run-{max(taken, default=0) + 1:08d}")
        return self.read()
