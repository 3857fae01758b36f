"""Compaction of landed files, in one and in several stages."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from starmart.plans import compaction
from starmart.storage import TableStore, list_dir, run_folder

DAY = dt.datetime(2024, 5, 1)


def _land(root, files):
    """Write ``files`` (path, modified, text) below ``root`` and return their listing."""
    for path, _, text in files:
        full = f"{root.removeprefix('file:')}/{path}"
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as file:
            file.write(text)
    return [(path, modified, len(text.encode())) for path, modified, text in files]


def _compacted(spark, root, stages):
    store, schema = TableStore(spark, run_folder(spark, "test-compacted")), "path string, modified timestamp_ntz, size_bytes bigint"
    for listing in stages:
        tables = compaction.compact(spark, root, spark.createDataFrame(listing, schema), store)
    return store, sorted(map(tuple, compaction.compacted_records(spark, store, tables).collect()))


def test_stages_give_the_same_records_as_one_run(spark):
    rng, root, files = random.Random(4), run_folder(spark, "test-lake"), []
    for i in range(12):
        rows = "".join(f'{rng.randrange(30)},"{i}\n{k}",{rng.choice(["", chr(34) * 2, "NA"])}\n' for k in range(8))
        # Two files share each modification time.
        files.append((f"landing/my.t/f{rng.randrange(10**6)}.csv", DAY + dt.timedelta(hours=i // 2), f"the id,a.b,c\n{rows}"))
    listing = _land(root, files)
    _, at_once = _compacted(spark, root, [listing])
    store, staged = _compacted(spark, root, [listing[:4], listing[:9], listing, listing])
    assert staged == at_once
    newest = {}
    for path, modified, _ in sorted(listing, key=lambda f: (f[1], f[0])):
        newest |= {r[1]: path for r in at_once if r[2] == path}
    assert {r[1]: r[2] for r in at_once} == newest
    assert store.read("my.t").columns == ["the id", "a.b", "c", *compaction.ORIGIN]
    # The last run found nothing new, so it wrote no version.
    assert len([n for n, _ in list_dir(spark, f"{store.root}/my.t") if n.startswith("version-")]) == 3
    assert store.read("my.t").select(F.input_file_name()).distinct().count() == 1


def test_last_record_of_a_file_wins_and_empty_files_add_nothing(spark):
    root = run_folder(spark, "test-lake")
    many = "".join(f"{i % 7},{i}\n" for i in range(5000))
    listing = _land(root, [("landing/t/t.csv", DAY, f"id,v\n{many}"), ("landing/t/new.csv", DAY + dt.timedelta(1), "id,v\n"),
                           ("landing/t/none.csv", DAY, ""), ("landing/t/archive/t.csv", DAY + dt.timedelta(2), "id,v\n0,no\n"),
                           ("landing/u/u.csv", DAY, 'id,v\n0,""\n-3,')])
    _, records = _compacted(spark, root, [listing])
    assert records == [*(("t", i, "landing/t/t.csv", [str(i), str(max(n for n in range(4980, 5000) if n % 7 == i))]) for i in range(7)),
                       ("u", -3, "landing/u/u.csv", ["-3", None]), ("u", 0, "landing/u/u.csv", ["0", ""])]


def test_empty_landing_zone(spark):
    schema = "path string, modified timestamp_ntz, size_bytes bigint"
    store = TableStore(spark, run_folder(spark, "test-compacted"))
    tables = compaction.compact(spark, "nowhere", spark.createDataFrame([], schema), store)
    assert compaction.compacted_records(spark, store, tables).collect() == []


def test_many_files_are_listed_in_few_tasks(spark):
    root, status = run_folder(spark, "test-many"), spark.sparkContext.statusTracker()
    listing = _land(root, [(f"landing/t/f{i}.csv", DAY, f"id\n{i}\n") for i in range(300)])
    assert spark.range(5).count() == 5
    before = max(status.getJobIdsForGroup())
    _, records = _compacted(spark, root, [listing])
    jobs = [status.getJobInfo(job) for job in range(before + 1, max(status.getJobIdsForGroup()))]
    stages = [status.getStageInfo(stage) for job in jobs if job for stage in job.stageIds]
    assert len(records) == 300 and max(s.numTasks for s in stages if s) < 100
