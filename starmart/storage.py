"""Warehouse storage: versioned Parquet tables under one root folder.

Parquet has no MERGE or DELETE and Spark refuses to overwrite a path it is
reading, so every replacing write goes to a fresh version folder
``<root>/<table>/version-<n>``.  A version counts only once Spark's job commit
has written ``_SUCCESS`` into it, so a failed or half-written job can never
become the table: readers always see the newest *complete* version.  Each append
to a version is a folder of its own, ``<root>/<table>/append-<version>-<n>``, and
counts under the same rule.

The root must be a folder every executor can reach (HDFS, object store or a
shared mount).  ``run_folder`` derives one from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^version-(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names directly inside ``path`` with an is-directory flag; empty if missing."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(jpath)]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a glob pattern; empty if none does."""
    fs, jpattern = _fs(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(jpattern) or []]


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _fs(spark, src)
    return bool(fs.rename(jsrc, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """Let reads of many files list them in a few tasks per core.

    Spark starts a task for each file by default, which takes far longer than
    listing them.  Streams keep the setting they are started with.  Enter it
    outside of ``run_concurrently``, as all threads share the session's settings.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


# Rows that one task of ``tasks_by_rows`` gets, and bytes that it reads.
ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 16 << 20


@contextmanager
def tasks_by_rows(spark: SparkSession, rows: int):
    """Let what runs inside read and shuffle ``rows`` rows in as many tasks as they need.

    A task's memory then doesn't grow with the table, whatever number of shuffle
    partitions is set.  Settings are never made coarser.  Enter it outside of
    ``run_concurrently``, as all threads share the session's settings.
    """
    partitions = "spark.sql.shuffle.partitions"
    sizes = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = {name: spark.conf.get(name) for name in (partitions, *sizes)}
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    spark.conf.set(partitions, str(max(int(before[partitions]), -(-rows // ROWS_PER_TASK))))
    for name in sizes:
        spark.conf.set(name, str(min(in_bytes(before[name]), BYTES_PER_TASK)))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, taken from ``spark.checkpoint.dir``.

    On a local master with no checkpoint folder configured, a private
    temporary folder is set as the checkpoint folder so that ``checkpoint()``
    and the jobs' scratch storage work in tests.  On a cluster the setting
    must be provided.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="starmart-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one job run below the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Named Parquet tables with atomic replace, below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[int]:
        out = []
        for entry, is_dir in list_dir(self.spark, f"{self.root}/{name}"):
            m = _VERSION.match(entry)
            if is_dir and m and path_exists(self.spark, f"{self.root}/{name}/{entry}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def _all_versions(self, name: str) -> list[int]:
        return sorted(int(m.group(1)) for e, d in list_dir(self.spark, f"{self.root}/{name}")
                      if d and (m := _VERSION.match(e)))

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/version-{versions[-1]:08d}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def _appends(self, name: str) -> list[str]:
        """Folders appended to the current version, complete or not, oldest first."""
        start = f"append-{(self._versions(name) or [0])[-1]:08d}-"
        return sorted(e for e, is_dir in list_dir(self.spark, f"{self.root}/{name}") if is_dir and e.startswith(start))

    def read(self, name: str) -> DataFrame | None:
        """The stored table or history ``name``; None if there is none."""
        path = self.current_path(name)
        if path is None:
            from starmart.operators.history_table import HistoryTable  # which builds on this module
            return HistoryTable(self, name).read()
        added = [f"{self.root}/{name}/{e}" for e in self._appends(name)]
        return self.spark.read.parquet(path, *(a for a in added if path_exists(self.spark, f"{a}/_SUCCESS")))

    def replace(self, name: str, df: DataFrame, partition_by=()) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the stored table.

        ``df`` may read the current version: the write goes to a new folder,
        and the table switches to it only when the job has committed.
        """
        taken = self._all_versions(name)
        nxt = (taken[-1] + 1) if taken else 1
        path = f"{self.root}/{name}/version-{nxt:08d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def next_versions(self, names: dict[str, str]) -> dict[str, str]:
        """For each key the folder of a new version of table ``names[key]``; keys that share a name follow each other in the order given."""
        stored = {entry for entry, _ in list_dir(self.spark, self.root)}
        last = {name: max(self._all_versions(name), default=0) if name in stored else 0 for name in set(names.values())}
        folders = {}
        for key, name in names.items():
            last[name] += 1
            folders[key] = f"{self.root}/{name}/version-{last[name]:08d}"
        return folders

    def write_versions(self, df: DataFrame, key: str, folders: dict[str, str]) -> None:
        """Store the rows of each ``key`` as the version ``folders[key]`` of its table, all with one write.

        A key without rows gives an empty table.
        """
        staged = f"{self.root}/_staged-{uuid.uuid4().hex[:12]}"
        df.withColumn("_part", F.md5(key)).drop(key).write.partitionBy("_part").parquet(f"{staged}/rows")
        written = {entry for entry, _ in list_dir(self.spark, f"{staged}/rows")}
        parts = {k: f"_part={hashlib.md5(k.encode()).hexdigest()}" for k in folders}
        if not written.issuperset(parts.values()):
            df.drop(key).limit(0).write.parquet(f"{staged}/empty")
        # Java classes are looked up once, as there may be tens of thousands of tables.
        fs, _ = _fs(self.spark, self.root)
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        path, copy = hadoop.Path, hadoop.FileUtil.copy
        for k, folder in folders.items():
            source, target = path(f"{staged}/rows/{parts[k]}"), path(folder)
            if parts[k] not in written:
                copy(fs, path(f"{staged}/empty"), fs, source, False, fs.getConf())
            fs.mkdirs(target.getParent())
            if not fs.rename(source, target):
                raise OSError(f"cannot store {folder}")
            fs.createNewFile(path(target, "_SUCCESS"))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to ``name`` by column name, creating the table if missing."""
        path = self.current_path(name)
        if path is None:
            return self.replace(name, df)
        version, taken = self._versions(name)[-1], self._appends(name)
        number = int(taken[-1].rpartition("-")[2]) + 1 if taken else 1
        df.select(*self.read(name).columns).write.parquet(f"{self.root}/{name}/append-{version:08d}-{number:08d}")
        return self.read(name)


def run_concurrently(fn, items, workers: int = 8) -> list:
    """Apply ``fn`` to every item from a pool of driver threads and return the results in order.

    Each call submits its own Spark jobs; Spark's scheduler runs jobs from
    several threads at once, so many small per-table loads share the cluster
    instead of queueing one after another.
    """
    from concurrent.futures import ThreadPoolExecutor
    items = list(items)
    if len(items) <= 1 or workers <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))
