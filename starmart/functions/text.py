"""Text normalisation for grouping keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Outer white space as Java regular expressions see it.
_OUTER_SPACE = r"^\s+|\s+$"


def trim_lower(c: Column | str) -> Column:
    """Outer white space removed and lower-cased: merges case and padding variants."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, _OUTER_SPACE, ""))


def _name_key(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        return " ".join(unicodedata.normalize("NFC", v).split()).lower()
    return s.map(one)


name_key_udf = F.pandas_udf(_name_key, StringType())


def name_key(c: Column | str) -> Column:
    """A person's or company's name as a matching key.

    Unicode NFC composition, outer white space removed, inner runs of white
    space made one space, full Unicode lower case.  Spark has no Unicode
    normalisation function, so this one step runs as an Arrow-batched pandas
    UDF; everything around it stays in the JVM.
    """
    c = F.col(c) if isinstance(c, str) else c
    return name_key_udf(c)
