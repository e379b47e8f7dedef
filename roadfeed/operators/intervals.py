"""What happened within a fixed time after each of many moments, without pairing the two sides.

Time is cut into slots as wide as the span asked for. A span that starts in one
slot then ends in the next, so it is the rest of the first slot and the beginning of the
second, and both are running aggregates. Work grows with the rows, not
with the pairs that fall together, and a busy key is spread over its slots.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slot_of(time: Column, width: int) -> Column:
    return F.floor(time / F.lit(width))


def with_what_follows(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, width: int,
                      measures: dict[str, tuple[Callable[[Column], Column], str]]) -> DataFrame:
    """Adds ``measures`` of the rows of ``right`` with equal ``keys`` that lie 0 to ``width`` after a row of ``left``.

    ``time`` is an integer column of both. A measure is an aggregate that can be
    applied to its own results (sum, min, max) and a column of ``right``; it is null
    where nothing follows. Null keys and times match nothing. The rows of ``left`` must be distinct.
    """
    def usable() -> Column:
        whole = F.col(time).isNotNull()
        for k in keys:
            whole = whole & F.col(k).isNotNull()
        return whole

    at = F.col(time)
    nothing = [F.lit(None).cast(right.schema[c].dataType).alias(n) for n, (_, c) in measures.items()]
    events = right.where(usable()).select(
        *keys, slot_of(at, width).alias("_slot"), at.alias("_at"), F.lit(None).cast(left.schema).alias("_row"),
        F.lit(None).cast("boolean").alias("_starts"), *(F.col(c).alias(n) for n, (_, c) in measures.items()))
    # A row that can't match still goes through, dealt out by its hash.
    row = F.struct(*left.columns)
    probes = left.select(*keys, row.alias("_row"), at.alias("_t"), F.when(usable(), slot_of(at, width)).alias("_s"),
                         F.explode(F.array(F.lit(True), F.lit(False))).alias("_starts")).select(
        *keys, F.when(F.col("_starts"), F.col("_s")).when(F.col("_s").isNotNull(), F.col("_s") + 1).otherwise(
            F.xxhash64("_row")).alias("_slot"),
        F.when(F.col("_starts"), F.col("_t")).otherwise(F.col("_t") + width).alias("_at"), "_row", "_starts", *nothing)
    slots = Window.partitionBy(*keys, "_slot")
    upto = slots.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = slots.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = events.unionByName(probes).select("_row", *(
        F.when(F.col("_starts"), agg(F.col(n)).over(since)).otherwise(agg(F.col(n)).over(upto)).alias(n)
        for n, (agg, _) in measures.items()))
    return seen.where("_row IS NOT NULL").groupBy("_row").agg(
        *(agg(F.col(n)).alias(n) for n, (agg, _) in measures.items())).select("_row.*", *measures)
