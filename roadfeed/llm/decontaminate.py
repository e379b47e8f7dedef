"""Finds benchmark passages in documents by a prefix-filtered set join.

Each benchmark item is cut into windows of ``WINDOW`` words (an item that is
shorter is one window), and each window is a set of placed shingles. All of a
window's shingles must stand in a document for the window to occur there, so
one shingle, the rarest over all documents, is enough to find every candidate.
From each of its places the words that a window would cover are cut out, and
kept if they are a window, word by word.

Documents are read once. Only places of shingles that the benchmark also has
leave that pass, with the words around them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.session import work_dir

WINDOW = 13
SHINGLE = 3
MAX_BROADCAST_KEYS = 2_000_000  # about 100 MB as a hash table; more keys are joined in blocks of this size
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_END = "\n"  # no word holds a line feed


def words_of(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    # For text in ASCII alone, lower() changes the same letters and is much faster.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _key(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(words, at + i) for i in range(size)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row per item and window: item_id, and the window's words. Items without words have none."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - WINDOW, F.lit(0)))
    return words.select("item_id", "w", F.explode(starts).alias("at")).select(
        "item_id", F.slice("w", F.col("at") + 1, F.lit(WINDOW)).alias("window")).distinct()


def _placed_shingles(windows: DataFrame) -> DataFrame:
    """Each distinct window with its shingles: key, offset in the window, and words in the shingle."""
    size = F.least(F.size("window"), F.lit(SHINGLE))
    placed = windows.select("window").distinct().withColumn("size", size).select(
        "window", "size", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("size"))).alias("offset"))
    key = _key(F.col("window"), F.col("offset"), SHINGLE)
    for n in range(1, SHINGLE):
        key = F.when(F.col("size") == n, _key(F.col("window"), F.col("offset"), n)).otherwise(key)
    return placed.withColumn("key", key)


def _places(docs: DataFrame, keys: DataFrame, sizes: list[int]) -> DataFrame:
    """Places in ``docs`` (row, doc_id, text) of shingles in ``keys``: row, doc_id, at, key, first, around.

    ``around`` holds the words from place ``first`` on that a window with this
    shingle can cover. Every document also has a place just after its last word.
    """
    words = docs.select("row", "doc_id",
                        F.concat(words_of(F.col("text")), F.array(F.lit(_END))).alias("w"))
    # No list is empty; the outer form keeps Spark from splitting each text once more to test that.
    at = words.select("row", "doc_id", "w", F.posexplode_outer("w").alias("at", "word"))
    probes = F.array(*(_key(F.col("w"), F.col("at"), n) for n in sizes))
    probed = at.withColumn("key", F.explode(probes) if len(sizes) > 1 else probes[0])
    first = F.greatest(F.col("at") - WINDOW + 1, F.lit(0))
    return probed.join(F.broadcast(keys), "key").select(
        "row", "doc_id", "at", "key", first.alias("first"),
        F.slice("w", first + 1, F.lit(2 * WINDOW - 1)).alias("around"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Written and reread, so that it is worked out once and its size is known to later joins."""
    folder = work_dir(df.sparkSession, name)
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def find_places(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Writes and rereads the places of benchmark shingles in ``docs``, one pass for each block of keys."""
    spark = docs.sparkSession
    keys = shingles.select("key").distinct()
    counted = shingles.agg(F.approx_count_distinct("key").alias("n"), F.collect_set("size").alias("sizes")).first()
    sizes = sorted(counted["sizes"]) or [1]
    blocks = max(1, math.ceil(1.1 * counted["n"] / MAX_BROADCAST_KEYS))
    folder = work_dir(spark, "benchmark_places")
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if blocks > 1:  # numbered anew in each pass, rows could change places
        docs = _stored(docs, "numbered_documents")
    end = spark.range(1).select(F.xxhash64(F.lit(_END)).alias("key"))
    for block in range(blocks):
        own = keys.where(F.pmod("key", F.lit(blocks)) == block) if blocks > 1 else keys
        _places(docs, own if block else own.union(end), sizes).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with what it shares with ``benchmark`` (item_id, text).

    ``n_hit`` counts the words inside any occurring window, ``items`` lists the
    items with occurring windows as sorted text. A null or empty text has no
    words; rows that share a doc_id are judged one by one.
    """
    windows = _stored(benchmark_windows(benchmark), "benchmark_windows")
    shingles = _placed_shingles(windows)
    places = find_places(docs, shingles)
    is_end = F.col("around")[F.col("at") - F.col("first")] == _END
    ends = places.where(is_end).groupBy("row", "doc_id").agg(F.max("at").cast("long").alias("n_words"))
    hits = places.where(~is_end)

    rarity = hits.groupBy("key").count()
    rarest = shingles.join(rarity, "key", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "key", "offset")).alias("r"))
    # However many windows share their rarest shingle, it has few offsets in them.
    prefixes = _stored(rarest.where("r.n > 0").groupBy(F.col("r.key").alias("key")).agg(
        F.collect_set(F.struct(F.col("r.offset").alias("offset"), F.size("window").alias("size"))).alias("spans")),
        "benchmark_prefixes")

    start = F.col("at") - F.col("span.offset")
    skipped = start - F.col("first")  # words of ``around`` before the span
    found = hits.join(prefixes, "key").select("row", "at", "first", "around", F.explode("spans").alias("span")).where(
        (skipped >= 0) & (skipped + F.col("span.size") <= F.size("around"))).select(
        "row", start.alias("start"), (start + F.col("span.size")).alias("stop"),
        F.slice("around", skipped + 1, F.col("span.size")).alias("window")).join(
        windows.select("window"), "window", "left_semi")
    stretch = F.struct("start", "stop")
    covered = found.groupBy("row").agg(F.sort_array(F.collect_set(stretch)).alias("s")).select(
        "row", F.aggregate("s", F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop")),
                           lambda a, s: F.struct(
                               (a["n"] + F.greatest(s["stop"] - F.greatest(s["start"], a["stop"]), F.lit(0))).alias("n"),
                               F.greatest(a["stop"], s["stop"]).alias("stop")),
                           lambda a: a["n"].cast("long")).alias("n_hit"))
    items = found.select("row", "window").distinct().join(windows, "window").groupBy(
        "row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return ends.join(covered, "row", "left").join(items, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """At least one word in twenty is inside a benchmark window."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``contamination`` with the number and digest of the items, and the verdict."""
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
