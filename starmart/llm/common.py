"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from starmart.storage import shared_root

# Bits of monotonically_increasing_id() below the partition number.
_ROW_BITS = 33
# Text that a task works on at a time; its arrays take a few times as much memory.
BLOCK_BYTES = 4 << 20
# Rows that Spark sends to Python at a time.
BATCH_ROWS = 1_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back from there.

    Later steps neither repeat its work nor depend on the executors that did it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def utf8(col: str) -> Column:
    """The column's text as UTF-8 bytes; null stays null."""
    return F.col(f"`{col}`").cast("string").cast("binary")


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Number the rows of a stored ``df`` from 0 without gaps, in their stored order; also the count.

    Only one row per partition is gathered: the partition's row count, whose
    running total is where that partition's numbers start.
    """
    place = df.withColumns({"_at": F.monotonically_increasing_id()}).withColumns({
        "_part": F.shiftright("_at", _ROW_BITS), "_at": F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)})
    starts, total = [], 0
    for part, rows in sorted(tuple(r) for r in place.groupBy("_part").count().collect()):
        starts.append((part, total))
        total += rows
    offsets = df.sparkSession.createDataFrame(starts, "_part long, _start long")
    # One row per partition is small enough to send, and the numbered rows stay where they are.
    out = place.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_start") + F.col("_at"))
    return out.select(*df.columns, name), total


def bounded_sample(df: DataFrame, key: Column, rows: int, seed: int = 1) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has no more), chosen by a hash of ``key``.

    The choice depends only on the keys, so it is the same for any
    partitioning and when a lost task is run again.
    """
    total = df.count()
    if total <= rows:
        return df
    span = 1 << 40
    return df.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(span)) < int(span * rows / total))


def in_held_out_fold(key: Column) -> Column:
    """Whether a row belongs to the quarter that no model learns from; a null key doesn't."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def blocks(batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the last column of each block holds about ``size`` bytes, or is one longer row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def replace_last(batches: Iterable[pa.RecordBatch], make, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Replace each block's last column by what ``make`` returns for it: a list of values or an Arrow array."""
    for block in blocks(batches):
        *kept, last = block.columns
        made = make(last)
        made = made if isinstance(made, pa.Array) else pa.array(made, type=schema.field(len(kept)).type)
        yield pa.RecordBatch.from_arrays([*kept, made], schema=schema)


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, after making sure that Spark hands few rows at a time to Python.

    Spark's default of 10,000 rows suits numbers; as many long texts would
    not fit into a worker's memory.  A smaller setting is left as it is.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return df


def with_made(df: DataFrame, source: str, name: str, kind: DataType, prepare) -> DataFrame:
    """``df`` with a new column ``name`` made from column ``source``, a block of rows at a time.

    ``prepare`` runs once in each task and returns the function that turns an
    Arrow array of ``source``'s values into those of the new column.  A column
    of ``df`` that is called ``name`` in any case is replaced.
    """
    put = free_name(df, "_input")
    df = small_batches(df).withColumn(put, F.col(f"`{source}`")).drop(name)
    schema = StructType([*df.schema.fields[:-1], StructField(name, kind)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return replace_last(batches, prepare(), arrow)

    return df.mapInArrow(run, schema)
