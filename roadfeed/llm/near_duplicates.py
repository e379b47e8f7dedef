"""Groups near-duplicate documents with a chosen-path similarity join.

A document is its set of word shingles, and equal sets count as one. In each of
several independent trees a set goes to the node of its minwise shingle, the one
that comes first in a random order; similar sets mostly choose the same. Nodes
with too many sets branch again, each set following two further minwise
shingles, so that a pair just similar enough is expected to meet in at least
one child. In small nodes every pair is compared, and links are confirmed on the full sets.

Sets in nodes that stay large are first compared with the most central sets of
their node, which connects most copies of one text. What is still apart is joined
exactly: two sets that are similar enough share one of their rarest shingles, so
all sets that have such a shingle in common are compared.

A pair of similarity s misses the same root in all of k trees with probability
(1 - s) ** k, so k is chosen to find a pair that is just similar enough with
probability ``RECALL``.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from roadfeed.llm.words import per_text
from roadfeed.session import checkpoint_root, work_dir

SHINGLE = 3
MIN_PERCENT = 85  # shared shingles, of all shingles of a pair
RECALL = 0.9999
ORDERS = 16  # random orders from which trees take their minwise shingles
MAX_DEPTH = 5
NODE_SETS, NODE_SHINGLES = 2000, 2_000_000  # up to here all pairs of a node are compared
PIVOTS = 200
ALL_TRIED = 50  # sets of a node up to which every pair is counted
RANKED = 1e-6  # share of all shingles from which one is ranked by its count; rarer ones count as equally rare
BINS = 256

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, 2 * k + 3, 1 << 64)) for k in range(ORDERS)]
SKETCH = StructType([StructField("n", LongType()), StructField("digest", BinaryType()),
                     StructField("minwise", ArrayType(LongType()))])
RAREST = StructType([StructField("central", LongType()), StructField("rarest", ArrayType(LongType()))])


def shingle_set(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes; a shorter text is one shingle.

    Spark gives all Python workers the same hash seed, so equal words agree everywhere.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = min(size, len(words)) or 1
    mixed = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _sketch(text: bytes, size: int) -> dict:
    shingles = shingle_set(text, size)
    # The order's first shingle, itself mixed so that its high bits can be compared.
    minwise = [int(((shingles * f) ^ (shingles >> np.uint64(31))).min()) - (1 << 63) for f in _FACTORS
               ] if len(shingles) else []
    return {"n": len(shingles), "digest": hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
            "minwise": minwise}


def _choose(tree, depth: int, branch: int):
    """Place in ``minwise`` of the shingle followed at this depth; none repeats along a path."""
    return F.pmod(3 * tree + (2 * depth - 1 + branch if depth else 0), F.lit(ORDERS)) + 1


def _nodes(sets: DataFrame, trees: int, folder: str) -> tuple[DataFrame, DataFrame | None]:
    """Rows (node, id) of the small nodes that hold two sets or more, and the rows of nodes that stay large."""
    spark = sets.sparkSession
    tree = sets.select("id", "n", "minwise", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    level = tree.select("id", "n", "tree", F.xxhash64(
        "tree", F.element_at("minwise", _choose(F.col("tree"), 0, 0))).alias("node"))
    small = (F.col("sets") <= NODE_SETS) & ((F.col("shingles") <= NODE_SHINGLES) | (F.col("sets") <= 20))
    leaves = []
    for depth in range(MAX_DEPTH + 1):
        sizes = level.groupBy("node").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"))
        level.join(sizes.where("sets > 1"), "node").write.parquet(f"{folder}/level={depth}")
        sized = spark.read.parquet(f"{folder}/level={depth}")
        leaves.append(sized.where(small).select("node", "id"))
        large = sized.where(~small)
        crowded = not large.isEmpty()
        if depth == MAX_DEPTH or not crowded:
            break
        # Every set of a large node follows two more of its minwise shingles.
        followed = large.select("node", "tree", "id", "n").join(sets.select("id", "minwise"), "id")
        children = F.array(*(F.xxhash64("node", F.lit(b), F.element_at(
            "minwise", _choose(F.col("tree"), depth + 1, b))) for b in (0, 1)))
        level = followed.select("id", "n", "tree", F.explode(children).alias("node"))
    found = leaves[0]
    for leaf in leaves[1:]:
        found = found.union(leaf)
    return found, large if crowded else None


def _blocks():
    """Parts of a group of ``sets`` with ``shingles`` in all, so that two parts can be compared whole."""
    return F.least(F.col("sets"), F.ceil(F.greatest(
        2 * F.col("sets") / NODE_SETS, 2 * F.col("shingles") / NODE_SHINGLES))).cast("int")


def _rarest(text: bytes, size: int, percent: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    """The rarest shingles, of which similar sets share one, and how central the set is among those like it."""
    shingles = shingle_set(text, size)
    n = np.zeros(len(shingles), np.int64)
    if len(keys):
        at = np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)
        n = np.where(keys[at] == shingles, counts[at], 0)
    # A similar set lacks at most this many, so one more must hold a shared shingle.
    lacking = len(shingles) - -(-percent * len(shingles) // 100)
    first = np.lexsort((shingles, n))[:lacking + 1]
    # Highest for the set with the fewest differences from all others.
    return {"central": int(2 * n.sum() - n.max(initial=0) * len(n)), "rarest": shingles[first].view(np.int64).tolist()}


def _rank(crowded: DataFrame, texts: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Rows (id, n, central, rarest) of the sets in ``crowded``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.zeros(0, np.uint64), *(shingle_set(text.as_py(), size) for text in batch["text"])]
            key, n = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n, pa.int64())], ["key", "n"])

    spark = crowded.sparkSession
    crowded.groupBy("id").agg(F.max("n").alias("n")).join(texts, "id").write.parquet(f"{folder}/crowded")
    own = spark.read.parquet(f"{folder}/crowded")
    least = max(2, RANKED * own.agg(F.sum("n")).first()[0])
    often = own.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least).toArrow()  # at most 1 / RANKED rows
    keys = often["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((keys[order], often["n"].to_numpy()[order]))
    ranked = per_text(RAREST, lambda: lambda raw: _rarest(raw, size, percent, *shared.value))
    own.select("id", "n", ranked(own["text"]).alias("r")).select("id", "n", "r.*").write.parquet(f"{folder}/ranked")
    return spark.read.parquet(f"{folder}/ranked")


def _around_pivots(crowded: DataFrame, ranked: DataFrame) -> DataFrame:
    """Rows (node, id): each large node in blocks, with its most central sets in all of them."""
    part = F.pmod(F.xxhash64("id", "node"), F.lit(PIVOTS))
    placed = crowded.join(ranked.groupBy("id").agg(F.max("central").alias("central")), "id")
    pivots = placed.groupBy("node", part.alias("part")).agg(
        F.max(F.struct("central", "id")).alias("best"), F.first(_blocks()).alias("blocks"))
    everywhere = pivots.select("node", "best.id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    own = crowded.select("node", "id", F.pmod(F.xxhash64("id", "node"), _blocks()).cast("int").alias("block"))
    return own.union(everywhere).distinct().select(F.xxhash64("node", "block", F.lit("block")).alias("node"), "id")


def _sharing_rarest(ranked: DataFrame, components: DataFrame) -> DataFrame:
    """Rows (node, id) in which every two sets meet that share one of their rarest shingles and may be unconnected."""
    placed = ranked.join(components, "id", "left").select(
        "id", "n", F.coalesce("component", "id").alias("component"), F.explode("rarest").alias("shingle"))
    code = F.xxhash64("id")
    groups = placed.groupBy("shingle").agg(
        F.count("*").alias("sets"), F.sum("n").alias("shingles"), F.min("component").alias("low"),
        F.max("component").alias("high"), F.sum(F.shiftrightunsigned(code, 32)).alias("a"),
        F.sum(code.bitwiseAND(0xFFFFFFFF)).alias("b")).where("low < high")
    # Shingles shared by the same sets need one comparison.
    groups = groups.groupBy("sets", "shingles", "a", "b").agg(F.min("shingle").alias("shingle")).select(
        "shingle", F.when((F.col("sets") <= NODE_SETS) & (F.col("shingles") <= NODE_SHINGLES), 1).otherwise(
            _blocks()).alias("blocks"))
    # In a large group each set meets every block, its own included, in a node for the two.
    own = F.pmod(F.xxhash64("id", "shingle"), F.col("blocks")).cast("int")
    met = placed.join(groups, "shingle").select("shingle", "id", own.alias("own"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "blocks").where("own <> other OR blocks = 1")
    return met.select(F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "id")


def link_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first set it is connected with by links of ``percent`` similarity or more.

    A link is tried if the sets' sizes let it be and, among more than ``ALL_TRIED`` sets, the
    agreement of their bin minima (seven standard deviations allowed), and confirmed by counting shared shingles.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    minima = np.zeros((len(sets), BINS), np.uint32)
    for row, i in enumerate(order):  # a sorted set's first value in each bin
        bins, first = np.unique(sets[i] >> np.uint64(56), return_index=True)
        minima[row, bins.astype(np.int64)] = (sets[i][first] & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    filled = minima > 0
    sizes = np.array([len(sets[i]) for i in order])
    least, parent = percent / 100, list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def shared_by(row: int, other: int) -> int:
        few, many = sets[order[row]], sets[order[other]]
        return int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())

    for row in range(len(order) - 1):
        stop = np.searchsorted(sizes, sizes[row] / least + 1e-6, "right")
        if stop <= row + 1:
            continue
        agree = ((minima[row + 1:stop] == minima[row]) & filled[row]).sum(axis=1)
        either = (filled[row + 1:stop] | filled[row]).sum(axis=1)
        slack = 7 * np.sqrt(least * (1 - least) / either) if len(sets) > ALL_TRIED else 1.0
        for other in (agree >= (least - slack) * either).nonzero()[0] + row + 1:
            a, b = root(order[row]), root(order[other])
            if a != b:
                shared = shared_by(row, other)
                if 100 * shared >= percent * (sizes[row] + sizes[other] - shared):
                    parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(sets))]


def _link_nodes(size: int, percent: int):
    """Links the sets of each node; rows come sorted by node, and one node is held at a time."""
    def linked(ids: list[int], texts: list[bytes]) -> Iterator[tuple[int, int]]:
        first = link_sets([shingle_set(t, size) for t in texts], percent)
        return ((ids[i], ids[f]) for i, f in enumerate(first) if ids[i] != ids[f])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(links):
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)],
                                              ["id", "other"])
        node, ids, texts = None, [], []
        for batch in batches:
            links = []
            for at, i, text in zip(batch["node"].to_pylist(), batch["id"].to_pylist(), batch["text"]):
                if at != node:
                    links += linked(ids, texts) if len(ids) > 1 else ()
                    node, ids, texts = at, [], []
                ids.append(i)
                texts.append(text.as_py())
            yield out(links)
        yield out(list(linked(ids, texts)) if len(ids) > 1 else [])
    return each


def connect(links: DataFrame) -> DataFrame:
    """Rows (id, component): the smallest id that each id in ``links`` (id, other) can reach.

    Labels spread over the links and jump to their own label's label, so the
    number of rounds grows with the logarithm of a chain's length. Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    both = links.union(links.select("other", "id")).distinct().checkpoint()
    labels = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("id").alias("other"), "component"), "other").groupBy("id").agg(
            F.min("component").alias("near"))
        far = labels.select(F.col("id").alias("component"), F.col("component").alias("far"))
        labels = labels.join(near, "id").join(far, "component").select(
            "id", F.col("component").alias("old"), F.least("component", "near", "far").alias("component")).checkpoint()
        changed, labels = labels.where("component < old"), labels.drop("old")
        if changed.isEmpty():
            return labels


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over pairs that share
    ``percent`` of their shingles of ``size`` words; the document with that id is ``kept``. A
    null text or one without words has no shingles and no links. Rows that
    repeat a doc_id count as one document.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "near_duplicates")
    sketched = docs.select("doc_id", per_text(SKETCH, lambda: lambda raw: _sketch(raw, size))(
        docs["text"]).alias("s")).select("doc_id", "s.*")
    sketched.write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    filled = sketches.where("n > 0")
    distinct = filled.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("minwise").alias("minwise"))
    distinct.where("id IS NOT NULL").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    texts = docs.select(F.col("doc_id").alias("id"), docs["text"].cast("binary").alias("text"))
    trees = math.ceil(math.log(1 - RECALL) / math.log(1 - percent / 100))

    def link(nodes: DataFrame) -> DataFrame:
        nodes.join(texts, "id").select("node", "id", "text").repartition("node").sortWithinPartitions(
            "node").mapInArrow(_link_nodes(size, percent), "id long, other long").write.mode("append").parquet(
            f"{folder}/links")
        return connect(spark.read.parquet(f"{folder}/links"))

    nodes, crowded = _nodes(sets, trees, f"{folder}/nodes")
    if crowded is None:
        components = link(nodes)
    else:
        ranked = _rank(crowded, texts, size, percent, folder)
        components = link(nodes.union(_around_pivots(crowded, ranked)))
        components = link(_sharing_rarest(ranked, components))
    found = filled.select("doc_id", "n", "digest").join(sets.select("digest", "id"), "digest", "left").join(
        components, "id", "left").select("doc_id", "n", F.coalesce("component", "id", "doc_id").alias("component"))
    alone = sketches.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component"))
    return found.union(alone).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))
