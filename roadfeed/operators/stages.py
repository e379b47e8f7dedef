"""Keeping an expensive expression evaluated once per row.

Catalyst moves a filter below the projection that computes the filter's
inputs, substituting the expressions themselves; for a JSON parse that means
parsing again inside the filter, once per field it reads. Passing the rows
through a one-element generator fixes the computed columns: filters above it
read them and cannot be moved below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with every column computed before any later filter."""
    cols = df.columns
    return df.select(F.inline_outer(F.array(F.struct(*[F.col(f"`{c}`") for c in cols]))))
