"""Exploration over history or current state: filters, rankings, metrics, histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfeed.functions.time import floor_to


def filter_records(df: DataFrame, equals: dict[str, Sequence] | None = None,
                   ranges: dict[str, tuple] | None = None,
                   exists: Sequence[str] = (), text: dict[str, str] | None = None) -> DataFrame:
    """Term, half-open range, presence and case-insensitive substring filters.

    ``ranges`` maps a column to ``(low, high)``: ``low <= x < high``, either
    end may be None. A null in a tested column excludes the row. All
    predicates are plain column comparisons, so they reach the Parquet scan.
    """
    cond: Column = F.lit(True)
    for c, values in (equals or {}).items():
        cond = cond & F.col(c).isin(*values)
    for c, (low, high) in (ranges or {}).items():
        if low is not None:
            cond = cond & (F.col(c) >= F.lit(low))
        if high is not None:
            cond = cond & (F.col(c) < F.lit(high))
    for c in exists:
        cond = cond & F.col(c).isNotNull()
    for c, needle in (text or {}).items():
        cond = cond & F.lower(F.col(c)).contains(needle.lower())
    return df.where(cond)


def ranked(df: DataFrame, order: list[Column], k: int, per: Sequence[str] = (),
           rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by a total ``order``, per group or overall, numbered from 1.

    Spark plans the per-group form with a window group limit, so each task
    keeps at most ``k`` rows per group before the shuffle; the overall form
    is a take-ordered top-k.
    """
    if per:
        w = Window.partitionBy(*per).orderBy(*order)
        return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w))


def top_terms(df: DataFrame, field: str, k: int, per: Sequence[str] = (),
              count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values of ``field``, ties by value (binary order)."""
    counts = df.where(F.col(field).isNotNull()).groupBy(*per, field).agg(F.count("*").alias(count_name))
    return ranked(counts, [F.col(count_name).desc(), F.col(field).asc()], k, per)


def histogram(df: DataFrame, column: str, width: int, name: str = "bucket_start",
              keys: Sequence[str] = (), count_name: str = "count") -> DataFrame:
    """Counts per fixed-width integer bucket; the bucket is ``width * floor(x / width)``."""
    bucket = floor_to(F.col(column), width)
    return (df.where(F.col(column).isNotNull())
            .groupBy(*keys, bucket.alias(name)).agg(F.count("*").alias(count_name)))


def metrics_by(df: DataFrame, keys: Sequence[str], field: str, id_column: str = "id") -> DataFrame:
    """Count, distinct ids, min, max, sum, mean and median of a field per group."""
    x = F.col(field)
    usable = F.when(F.col(id_column).isNotNull() & (F.col(id_column) != ""), F.col(id_column))
    return df.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.count_distinct(usable).alias("distinct_ids"),
        F.min(x).alias("min"), F.max(x).alias("max"), F.sum(x).alias("sum"),
        F.avg(x).alias("mean"), F.percentile(x, 0.5).alias("median"))


def recent_records(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` records by a total order, with a 1-based ``rank``."""
    return ranked(df, order, n)


def congestion_by_city(current_jams: DataFrame) -> DataFrame:
    """Per city over current jams: count, count with a speed, total length and
    delay (a closed road's -1 delay is added as given) and worst severity."""
    return current_jams.groupBy("city").agg(
        F.count("*").alias("jams"),
        F.count("speedKMH").alias("jams_with_speed"),
        F.sum("length").cast("bigint").alias("total_length"),
        F.sum("delay").cast("bigint").alias("total_delay"),
        F.max("severity").alias("max_severity"))
