"""Cuts documents into shards of near equal bytes, equal texts together.

Texts are ordered by hash and counted in ``CELLS`` ranges of it; a cell is the
atomic group, and equal texts always share one. The smallest capacity with
which the ordered cells fit into the shards is found by binary search, each
guess checked by filling greedily. A document's cell alone then names its shard.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELLS = 1 << 16
SLOT_GROUPS = 1024  # groups in which the documents of a shard are numbered side by side


def smallest_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends of ``shards`` contiguous runs of ``sizes`` whose largest sum is as small as possible.

    Among such cuts, each run also comes as near to an equal share as it can.
    """
    n, before = len(sizes), [0, *accumulate(sizes)]

    def fill(start: int, capacity: int) -> int:
        return bisect_right(before, before[start] + capacity) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = fill(at, capacity)
        return at >= n

    low, high = max([*sizes, -(-before[n] // shards)]), before[n]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    runs = [0] * (n + 1)  # shards that the sizes from here on need at this capacity
    for i in range(n - 1, -1, -1):
        runs[i] = 1 + runs[fill(i, low)] if sizes[i] or runs[i + 1] else 0
    ends, at = [], 0
    for left in range(shards, 0, -1):
        share = before[at] + (before[n] - before[at]) / left
        latest = fill(at, low)
        stop = min(latest, max(at, bisect_right(before, share) - 1))
        if stop < latest and before[stop + 1] - share < share - before[stop]:
            stop += 1
        while runs[stop] > left - 1:
            stop += 1
        ends.append(stop)
        at = stop
    return ends


def assign_shards(docs: DataFrame, size: Column, shards: int) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, size, text_crc32, shard and slot.

    ``size`` is what to balance, as a column over ``docs``. ``slot`` numbers a
    shard's documents from 0 without gaps. A null text is placed like an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", size.cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.shiftrightunsigned(F.xxhash64(text), 48).cast("int").alias("cell"))
    sizes = [0] * CELLS
    for r in rows.groupBy("cell").agg(F.sum("size").alias("size")).collect():  # CELLS rows at most
        sizes[r["cell"]] = r["size"]
    shard = F.lit(0)
    for end in smallest_cuts(sizes, shards)[:-1]:
        shard = shard + (F.col("cell") >= end).cast("int")
    placed = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_GROUPS)).cast("int").alias("part"))

    # Numbered in small groups, which start where the groups before them end.
    counts = placed.groupBy("shard", "part").count()
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    own = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("place", F.row_number().over(own) - 1)
    return numbered.join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"))


def shard_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shards of near equal bytes, each document counting its UTF-8 bytes plus one."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return assign_shards(docs, size, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
