"""Static lookup seeds delivered as CSV (UTF-8, possibly with a byte-order mark)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layout of the country-to-currency seed.
COUNTRY_CURRENCY_SCHEMA = "Country string, Currency string, Currency_Code string"


def read_seed(spark: SparkSession, path: str, schema: str | None = COUNTRY_CURRENCY_SCHEMA) -> DataFrame:
    """Read a seed CSV with its header.

    Spark's UTF-8 decoder drops a leading byte-order mark, so the first
    column name comes out clean; text is kept exactly (no trimming).
    """
    reader = spark.read.options(header="true", encoding="UTF-8", multiLine="true", escape='"',
                                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                                mode="FAILFAST")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)
