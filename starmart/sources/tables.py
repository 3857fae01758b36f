"""Raw tables delivered by the outside loader, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables of the sales schema, in the order a full extract lists them.
SALES_SCHEMA_TABLES = ("salesfact", "dimcustomer", "dimproduct", "dimsalesperson", "dimdate",
                       "country_currency", "crew_feeds", "lake_files")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


class RawTables:
    """Lazy access to the raw tables of one folder: ``RawTables(spark, f)["salesfact"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
