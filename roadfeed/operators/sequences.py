"""Per-key ordered steps (previous value, running maximum, run numbering) that
stay balanced when one key holds a large share of the rows.

A plain window partitioned by the key sends all rows of a key to one task.
Here each key's rows are cut into buckets of its ordering value; the window
runs per (key, bucket), which bounds every group, and what crosses bucket
boundaries is carried by a second window over one summary row per (key,
bucket), which is small even for the hottest key.

The summary and the window each read the input, so callers stage an input that
is costly to compute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfeed.functions.time import floor_to

_B = "_bucket"


def _bucketed(df: DataFrame, key: str, order: str, width: int) -> DataFrame:
    return df.withColumn(_B, floor_to(F.col(order), width))


def previous_value(df: DataFrame, key: str, order: str, width: int, name: str = "prev",
                   value: str | None = None) -> DataFrame:
    """Add ``name``: ``value`` (``order`` itself by default) of the row before, per key in ``order``.

    Rows must be distinct per key and ``order``.
    """
    value = value or order
    b = _bucketed(df, key, order, width)
    before = F.lag(value).over(Window.partitionBy(key, _B).orderBy(order))
    carried = b.groupBy(key, _B).agg(F.max_by(value, order).alias("_last")) \
        .withColumn("_prev_b", F.lag("_last").over(Window.partitionBy(key).orderBy(_B))).drop("_last")
    out = b.withColumn("_prev_in", before).join(carried, [key, _B])
    return out.withColumn(name, F.coalesce("_prev_in", "_prev_b")).drop("_prev_in", "_prev_b", _B)


def running_sum(df: DataFrame, key: str, order: str, value: Column, width: int, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row, per key in ``order``."""
    return running_sums(df, key, order, {name: value}, width)


def running_sums(df: DataFrame, key: str, order: str, values: dict[str, Column], width: int) -> DataFrame:
    """Add, per entry of ``values``, its sum up to and including each row, per key in ``order``."""
    b = _bucketed(df, key, order, width).select("*", *(v.cast("long").alias(f"_value_{n}") for n, v in values.items()))
    inner = Window.partitionBy(key, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    base = b.groupBy(key, _B).agg(*(F.sum(f"_value_{n}").alias(f"_all_{n}") for n in values)).select(
        key, _B, *(F.coalesce(F.sum(f"_all_{n}").over(before), F.lit(0)).alias(f"_base_{n}") for n in values))
    out = b.select("*", *(F.sum(f"_value_{n}").over(inner).alias(f"_in_{n}") for n in values)).join(base, [key, _B])
    return out.select(*(df[c] for c in df.columns if c not in values), *(
        (F.col(f"_base_{n}") + F.col(f"_in_{n}")).alias(n) for n in values))


def max_before(df: DataFrame, key: str, order: list[str], bucket_of: str, value: str, width: int,
               name: str = "max_before") -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of the same key that come
    strictly earlier in ``order`` (null when there are none).

    ``bucket_of`` is the leading ordering column, which is cut into buckets
    of ``width``.
    """
    b = _bucketed(df, key, bucket_of, width)
    inner = Window.partitionBy(key, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_max_in", F.max(value).over(inner))
    per_bucket = b.groupBy(key, _B).agg(F.max(F.greatest(value, "_max_in")).alias("_bmax"))
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_max_b", F.max("_bmax").over(before)).select(key, _B, "_max_b")
    out = b.join(carried, [key, _B])
    return out.withColumn(name, F.greatest("_max_in", "_max_b")).drop("_max_in", "_max_b", _B)
