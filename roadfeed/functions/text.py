"""Text keys that need Unicode rules Spark SQL lacks (normalisation forms)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def folded_key(text: Column) -> Column:
    """NFC form, trimmed of surrounding white space, lower-cased by Unicode rules.

    Arrow-batched pandas UDF; apply it to distinct texts, not to every row.
    The function is built here so that it ships to Python workers by value
    and needs no import of this package there.
    """
    def fold(s):
        import pandas as pd
        import unicodedata
        return pd.Series([None if v is None else unicodedata.normalize("NFC", v).strip().lower()
                          for v in s], dtype=object)

    return F.pandas_udf(fold, T.StringType())(text)
