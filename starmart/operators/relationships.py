"""Which columns refer to which, found from the values alone.

Every table is read once.  Its values are counted per column before anything is
compared, so a value that fills a third of a table is one row from then on.
Columns that share a value then meet at that value; there are at most as many of
them as the tables have columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, DoubleType, FloatType, MapType, StructType, TimestampType, VariantType

# Longer texts are compared by their digest, which is longer than this and so never equals a short text.
LONGEST_VALUE = 64


def comparable(name: str, kind: DataType) -> Column:
    """The column's value as text that is equal exactly when the values of this type are."""
    value = F.col(f"`{name}`")
    if isinstance(kind, BinaryType):
        value = F.hex(value)
    elif isinstance(kind, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(kind, (FloatType, DoubleType)):
        value = value + F.lit(0).cast(kind)  # -0.0 equals 0.0
    text = value.cast("string")
    return F.when(F.octet_length(text) > LONGEST_VALUE, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)


def shared_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per ordered pair of columns of different tables that have the same type and share a value.

    Columns: ``child_table, child_column, parent_table, parent_column,
    child_values`` (distinct ones), ``matched_values`` (those that the parent has),
    ``orphan_rows`` (child rows whose value the parent lacks) and
    ``parent_unique`` (no parent value stands in two rows).  Nulls are ignored.
    Texts are equal only if identical.  Arrays, maps and structs are left out.
    """
    columns, counted = [], []
    for table, rows in tables.items():
        found = []
        for field in rows.schema:
            if not isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
                found.append(F.struct(F.lit(len(columns)).alias("column"), F.lit(field.dataType.simpleString()).alias("type"),
                                      comparable(field.name, field.dataType).alias("value")))
                columns.append((table, field.name))
        if found:
            counted.append(rows.select(F.inline(F.array(*found))).where("value is not null")
                           .groupBy("type", "value", "column").agg(F.count("*").alias("rows")))
    at_value = reduce(DataFrame.union, counted).groupBy("type", "value").agg(F.collect_list(F.struct("column", "rows")).alias("held"))
    # Each column also meets itself, which counts all its values and rows.
    pairs = (at_value.select(F.explode("held").alias("child"), "held").select("child", F.explode("held").alias("parent"))
             .groupBy(F.col("child.column").alias("child"), F.col("parent.column").alias("parent"))
             .agg(F.count("*").alias("matched"), F.sum("child.rows").alias("rows"), F.max("child.rows").alias("most")))
    itself = F.col("child") == F.col("parent")

    def own(value: str, side: str) -> Column:
        return F.max(F.when(itself, F.col(value))).over(Window.partitionBy(side))

    names = F.array(*[F.struct(F.lit(table).alias("table"), F.lit(column).alias("column")) for table, column in columns])
    described = pairs.select(names[F.col("child")].alias("c"), names[F.col("parent")].alias("p"), own("matched", "child").alias("child_values"),
                             F.col("matched").alias("matched_values"), (own("rows", "child") - F.col("rows")).alias("orphan_rows"),
                             (own("most", "parent") == 1).alias("parent_unique"))
    return described.where("c.table <> p.table").select(
        F.col("c.table").alias("child_table"), F.col("c.column").alias("child_column"), F.col("p.table").alias("parent_table"),
        F.col("p.column").alias("parent_column"), "child_values", "matched_values", "orphan_rows", "parent_unique")
