"""Draws documents that resemble a target collection, by importance resampling over hashed n-grams.

Every run of up to ``longest`` words is a feature and falls into one of ``buckets``
by its checksum. A bucket's gain is the logarithm of how much more often the target
uses it than the source; a document's weight is the sum over its features. Adding
Gumbel noise to the weights and taking the highest draws without replacement, each
document in proportion to its likelihood ratio.

Texts are handled a batch at a time with Arrow's kernels: one call splits all texts,
equal words share one number, and only distinct runs are hashed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from roadfeed.session import work_dir

BUCKETS = 10_000
LONGEST = 1
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BATCH = 2000  # texts split at once
WEIGHED = StructType([StructField("n_features", LongType()), StructField("weight", LongType())])


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: each run's text, by its place in ``texts``, and its bucket."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    coded, owner = pc.list_flatten(split).dictionary_encode(), pc.list_parent_indices(split).to_numpy()
    words = coded.indices.to_numpy().astype(np.int64)
    vocabulary = [w.encode() for w in coded.dictionary.to_pylist()]
    if b"" in vocabulary:  # what lies before a leading separator and after a trailing one
        real = words != vocabulary.index(b"")
        words, owner = words[real], owner[real]
    crcs = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
    runs = words
    yield owner, crcs[runs] % buckets
    for size in range(2, longest + 1):
        # A run is the run before it and one more word; its checksum carries on from there.
        longer = pa.array(runs[:-1] * len(vocabulary) + words[size - 1:]).dictionary_encode()
        before, last = np.divmod(longer.dictionary.to_numpy(), max(1, len(vocabulary)))
        crcs = np.fromiter((zlib.crc32(b" " + vocabulary[w], int(c)) for w, c in zip(last, crcs[before])),
                           np.int64, len(last))
        runs = longer.indices.to_numpy().astype(np.int64)
        whole = owner[:len(runs)] == owner[size - 1:]
        yield owner[:len(runs)][whole], crcs[runs[whole]] % buckets


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts.slice(at, _BATCH) for at in range(0, len(texts), _BATCH))


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of ``texts`` (text) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _slices(batch["text"]):
                for _, bucket in features(part, longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        at = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], ["bucket", "n"])

    rows = texts.select("text").where("text IS NOT NULL").mapInArrow(count, "bucket int, n long").groupBy(
        "bucket").agg(F.sum("n").alias("n")).toArrow()  # at most one row per bucket
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of target to source frequency per bucket, one added to each count."""
    s, t, k = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + k) / ((s + 1) * (t.sum() + k)))).astype(np.int64)


def weigh(docs: DataFrame, text: Column, gains: np.ndarray, longest: int = LONGEST) -> Column:
    """A text's n_features and weight, as a struct. A null text has no features and weight 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @arrow_udf(WEIGHED)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, fields = shared.value, list(to_arrow_type(WEIGHED))
        for batch in batches:
            found = np.zeros((2, len(batch)), np.int64)
            for at, part in enumerate(_slices(batch)):
                place = found[:, at * _BATCH:(at + 1) * _BATCH]
                for owner, bucket in features(part, longest, len(own)):
                    place[0] += np.bincount(owner, minlength=len(part))
                    place[1] += np.bincount(owner, own[bucket], len(part)).astype(np.int64)
            yield pa.StructArray.from_arrays(list(map(pa.array, found)), fields=fields)

    return apply(F.coalesce(text, F.lit("")))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, which ``key`` and ``seed`` alone decide."""
    drawn = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(drawn, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def rank_highest(scored: DataFrame, among: str, percent: int) -> DataFrame:
    """Adds ``rank`` to the ``percent`` highest scores of the rows where ``among`` is true; null for all others.

    Ties go to the smaller doc_id. The rows are sorted over all tasks and
    numbered in each; a task's first rank follows from the sizes of those before it.
    """
    path = work_dir(scored.sparkSession, "resampling_order")
    scored.orderBy(F.desc(among), F.desc("score"), "doc_id").withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(path)
    placed = scored.sparkSession.read.parquet(path).withColumn("task", F.shiftright("place", 33))
    tasks = placed.groupBy("task").agg(F.count("*").alias("rows"), F.count_if(among).alias("candidates"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select("task", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"),
                          F.floor(percent * F.sum("candidates").over(Window.partitionBy()) / 100).alias("drawn"))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), "task").select(  # one row per task
        *scored.columns, F.when(rank <= F.col("drawn"), rank).alias("rank"))


def resampling_report(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                      seed: int = 2024) -> DataFrame:
    """Weight, score and rank of every row of ``docs`` (doc_id, text), drawn to resemble ``target`` (text).

    Only documents of ``min_words`` words or more can be drawn. A null doc_id draws noise like an empty one.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    path = work_dir(docs.sparkSession, "resampling_weights")
    docs.select("doc_id", weigh(docs, docs["text"], gains).alias("w")).select("doc_id", "w.*").write.parquet(path)
    weighed = docs.sparkSession.read.parquet(path)
    scored = weighed.select("*", (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
                            (F.col("n_features") >= min_words).alias("candidate"))
    return rank_highest(scored, "candidate", percent).drop("candidate")
