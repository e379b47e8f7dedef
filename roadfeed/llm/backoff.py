"""A Katz back-off language model over whole texts.

Counts of runs of two and three words up to ``MAX_DISCOUNTED`` are discounted by Good-Turing, and what that frees
in a context goes to the words not seen there, in proportion to their probability in the context without its
first word, so that each context's probabilities add up to one. Single words have one added to their counts, and
so has the class of words never seen.

Nearly all runs of three words are rare, so counting them costs far more than the texts themselves if each travels as
a row of keys. Here every place of a text, with the two words before it, goes once to the group of the word in the
middle. All runs of three and two words that bear on each other meet there, and the group returns
sums per text. Words are told apart by a hash; frequent ones travel as a short code.
A word too busy for one group is split by the word before it, and its counts of pairs are sent to each part.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.session import work_dir

ORDER = 3
FREQUENT = 1e-6  # share of all training tokens from which a word has a short code, so at most 1 / FREQUENT words
GROUP = 1_000_000  # places that are worked on together; a word with a quarter of that is split
MAX_DISCOUNTED = 5
_CHUNK = 1_000_000  # tokens sent out at once
_WORD_BIT = np.int64(-1 << 63)  # set in hashes of words, clear in codes
_END = _WORD_BIT  # the end of a text, which also stands before it
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SENT = "part long, kind string, chunk long, body binary"
_FOUND = "kind string, a long, b long, n long, x double, body binary"


def words_of(text: bytes) -> np.ndarray:
    """Hashes of the words of a text, with its end once behind and twice before them.

    All Python workers share a hash seed.
    """
    words = text.lower().split()
    framed = np.full(len(words) + ORDER, _END)
    framed[ORDER - 1:-1] = np.fromiter(map(hash, words), np.int64, len(words)) | _WORD_BIT
    return framed


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One key for each pair of keys."""
    first, second = first.view(np.uint64), second.view(np.uint64)
    mixed = ((first ^ (first >> np.uint64(29))) * _ODD + second) * _ODD
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def dealt(keys: np.ndarray, parts: int | np.ndarray) -> np.ndarray:
    return (((keys.view(np.uint64) * _ODD) >> np.uint64(20)) % np.asarray(parts, np.uint64)).astype(np.int64)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, a place of each, and for each place the number of its key."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], order[new], which


def pack(columns: list[np.ndarray]) -> bytes:
    """Whole numbers as compressed bytes; those from 0 to 16 million take three bytes before compression."""
    packed = []
    for c in columns:
        short = (c >= 0) & (c < 0xFFFFFF)
        code = np.where(short, c + 1, 0).astype("<u4").view(np.uint8).reshape(-1, 4)
        packed.append((np.ascontiguousarray(code[:, :3].T), c[~short]))
    return zstandard.compress(pickle.dumps(packed), 1)


def unpack(body: bytes) -> list[np.ndarray]:
    columns = []
    for code, rest in pickle.loads(zstandard.decompress(body)):
        wide = np.zeros((code.shape[1], 4), np.uint8)
        wide[:, :3] = code.T
        column = wide.view("<u4").ravel().astype(np.int64) - 1
        column[column < 0] = rest
        columns.append(column)
    return columns


def discounts(seen: dict[int, int]) -> list[float]:
    """Good-Turing discounts of the counts 1 to ``MAX_DISCOUNTED``; ``seen[r]`` n-grams were counted r times.

    Where the counts of counts are too thin for the formula, half an observation is taken off.
    """
    k, n = MAX_DISCOUNTED, lambda r: seen.get(r, 0)
    plain = [(r - 0.5) / r for r in range(1, k + 1)]
    if not all(n(r) for r in range(1, k + 2)):
        return plain
    common = (k + 1) * n(k + 1) / n(1)
    found = [((r + 1) * n(r + 1) / (r * n(r)) - common) / (1 - common) if common < 1 else 0 for r in range(1, k + 1)]
    return found if all(0 < d < 1 for d in found) else plain


@dataclass
class Vocabulary:
    """Frequent words, and how many tokens and distinct words were learned from."""

    keys: np.ndarray  # hashes in order
    codes: np.ndarray  # the code of each hash: its place by falling count
    counts: np.ndarray  # by code
    tokens: int
    distinct: int
    group: int

    def __post_init__(self) -> None:
        self.parts = max(1, -(-self.tokens // self.group))
        self.splits = np.minimum(1 + self.counts // max(1, self.group // 4), self.parts)

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Codes of frequent words, hashes of others."""
        if not len(self.keys):
            return keys
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.codes[at], keys)

    def of(self, ids: np.ndarray, values: np.ndarray, other: float) -> np.ndarray:
        """``values`` by code, and ``other`` for words without a code."""
        return np.where(ids >= 0, values[np.maximum(ids, 0)], other) if len(values) else np.full(len(ids), other)

    def p(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities of single words."""
        return (counts + 1) / (self.tokens + self.distinct + 1)

    def part(self, middle: np.ndarray, before: np.ndarray) -> np.ndarray:
        return (dealt(middle, self.parts) + dealt(before, self.of(middle, self.splits, 1))) % self.parts


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray], np.ndarray, np.ndarray]]:
    """Number, texts, rows and weights of the texts that are sent out together."""
    chunk, texts, rows, weights, tokens = TaskContext.get().partitionId() << 32, [], [], [], 0
    for batch in batches:
        for row, text, weight in zip(batch["row"].to_pylist(), batch["text"], batch["weight"].to_pylist()):
            texts.append(words_of(text.as_py()))
            rows.append(row)
            weights.append(weight)
            tokens += len(texts[-1])
            if tokens >= _CHUNK:
                yield chunk, texts, np.array(rows), np.array(weights)
                chunk, texts, rows, weights, tokens = chunk + 1, [], [], [], 0
    if texts:
        yield chunk, texts, np.array(rows), np.array(weights)


def _send(kind: str, chunk: int, part: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The rows of ``columns``, packed by part; equal values of the first column lie together, which makes them small."""
    order = np.argsort((part << 40) + dealt(columns[0], 1 << 40))
    part, columns = part[order], [c[order] for c in columns]
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield pa.RecordBatch.from_pylist([{
                "part": int(part[start]), "kind": kind, "chunk": chunk, "body": pack([c[start:end] for c in columns])}],
                pa.schema([("part", pa.int64()), ("kind", pa.string()), ("chunk", pa.int64()), ("body", pa.binary())]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts, _, weights in _chunks(batches):
        learned = [t[ORDER - 1:] for t, weight in zip(texts, weights) if weight]
        if learned:
            key, n = np.unique(np.concatenate(learned), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])


def _places(texts: list[np.ndarray], weights: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, ...]:
    """For each place of the texts: the word two before, the one before, the word, and its text's number and weight."""
    sizes = [len(t) - ORDER + 1 for t in texts]
    ids = words.ids(np.concatenate(texts))
    text = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(text)) + text * (ORDER - 1)
    return ids[at], ids[at + 1], ids[at + 2], text * 2 + np.repeat(weights, sizes)


def _send_to_learn(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[pa.RecordBatch]:
    """What single words add to a text; places of rare words; runs to count; counts of pairs after split words."""
    logs = np.log10(words.counts + 1.0)
    for chunk, texts, rows, weights in _chunks(batches):
        before, middle, word, text = _places(texts, weights, words)
        sums = np.bincount(text >> 1, words.of(word, logs, 0.0), len(texts))
        known = np.bincount(text >> 1, word >= 0, len(texts)).astype(np.int64)
        yield from _send("text", chunk, np.full(len(rows), chunk % words.parts), [
            np.arange(len(rows)), rows, np.bincount(text >> 1, minlength=len(texts)), known, sums.view(np.int64)])
        rare = word < 0
        yield from _send("rare", chunk, dealt(word[rare], -(-words.parts // 4)), [word[rare], middle[rare], text[rare]])
        learned = (text & 1).astype(bool)
        before, middle, word = before[learned], middle[learned], word[learned]
        yield from _send("run", chunk, words.part(middle, before), [middle, before, word])
        split = words.of(middle, words.splits, 1) > 1
        pair, first, n = np.unique(joined(middle[split], word[split]), return_index=True, return_counts=True)
        yield from _send("pair", chunk, dealt(pair, words.parts), [middle[split][first], word[split][first], n])


def _send_to_score(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[pa.RecordBatch]:
    for chunk, texts, rows, weights in _chunks(batches):
        before, middle, word, text = _places(texts, weights, words)
        yield from _send("text", chunk, np.full(len(rows), -1 - chunk % words.parts), [np.arange(len(rows)), rows])
        yield from _send("run", chunk, words.part(middle, before), [middle, before, word, text])


def _send_learned(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Counts of pairs (a, b) and the weight of rare words after a word a, to each part of that word."""
    for batch in batches:
        a, b, n = (batch[c].to_numpy() for c in ("a", "b", "n"))
        times = words.of(a, words.splits, 1)
        which = np.repeat(np.arange(len(a)), times)
        turn = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
        part = (dealt(a, words.parts)[which] + turn) % words.parts
        if len(a):
            x = batch["x"].to_numpy().view(np.int64)
            for kind, own in (("pair", n[which] > 0), ("rare", n[which] == 0)):
                yield from _send(kind, 0, part[own], [c[which][own] for c in (a, b, n, x)])


def _bodies(table: pa.Table, kind: str, columns: int) -> tuple[list[np.ndarray], list[int], np.ndarray]:
    """The unpacked columns of one kind, and the chunk and length of each body."""
    chunks, found = [], []
    for k, chunk, body in zip(table["kind"].to_pylist(), table["chunk"].to_pylist(), table["body"]):
        if k == kind:
            chunks.append(chunk)
            found.append(unpack(body.as_py()))
    if not found:
        return [np.zeros(0, np.int64)] * columns, [], np.zeros(0, np.int64)
    return [np.concatenate(c) for c in zip(*found)], chunks, np.array([len(f[0]) for f in found])


def _numbered(text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the texts of all chunks together, and where each chunk's begin."""
    if not len(lengths):
        return text, np.zeros(1, np.int64)
    most = np.maximum.reduceat(text, np.cumsum(lengths) - lengths) + 1
    begin = np.concatenate([[0], np.cumsum(most)])
    return text + np.repeat(begin[:-1], lengths), begin


def _found(kind: str, **columns: np.ndarray | list[bytes]) -> pa.Table:
    size = len(next(iter(columns.values())))
    kinds = {"a": pa.int64(), "b": pa.int64(), "n": pa.int64(), "x": pa.float64(), "body": pa.binary()}
    return pa.table({"kind": pa.array([kind] * size, pa.string()), **{
        name: pa.array(columns[name], of) if name in columns else pa.array([0] * size, of) if name != "body"
        else pa.nulls(size, of) for name, of in kinds.items()}})


def _text_sums(chunks: list[int], begin: np.ndarray, text: np.ndarray, *values: np.ndarray) -> pa.Table:
    """Sums of ``values`` per text, for the texts of each chunk that occur."""
    some = np.flatnonzero(np.bincount(text, minlength=begin[-1]))
    sums = [np.bincount(text, v, begin[-1])[some].view(np.int64) for v in values]
    cuts = np.searchsorted(some, begin)
    return _found("sum", a=np.array(chunks, np.int64), body=[
        pack([c[i:j] for c in (some - start, *sums)]) for start, i, j in zip(begin, cuts, cuts[1:])])


def _sum_texts(table: pa.Table) -> pa.Table:
    """What all groups found about the texts of one chunk: its rows, and the sum of each value."""
    texts = {kind: [unpack(b.as_py()) for k, b in zip(table["kind"].to_pylist(), table["body"]) if k == kind]
             for kind in ("text", "sum")}
    (number, rows, *facts), = texts["text"]
    totals = np.zeros((3, len(rows)))
    for text, *values in texts["sum"]:
        for total, value in zip(totals, values):
            total[text] += value.view(np.float64)
    totals = totals[:, number]
    tokens, known, logs = facts or [np.zeros(len(rows), np.int64)] * 3
    return pa.table({"row": rows, "tokens": tokens, "p": totals[0], "n": totals[1] + known,
                     "x": totals[2] + logs.view(np.float64)})


def _counts_seen(size: int, counts: np.ndarray) -> pa.Table:
    few = np.bincount(counts[counts <= MAX_DISCOUNTED + 1], minlength=1)
    r = np.flatnonzero(few)
    return _found("seen", a=np.full(len(r), size), b=r, n=few[r])


def _texts(table: pa.Table) -> pa.Table:
    return _found("text", a=table["chunk"].to_numpy(), body=table["body"].to_pylist())


def _learn(table: pa.Table, words: Vocabulary) -> pa.Table:
    """Sums and counts of one group, which holds one kind of rows."""
    kind = table["kind"][0].as_py()
    if kind == "text":
        return _texts(table)
    (first, second, third), chunks, lengths = _bodies(table, kind, 3)
    if kind == "pair":
        pair, at, which = distinct(joined(first, second))
        n = np.bincount(which, third).astype(np.int64)
        return pa.concat_tables([_counts_seen(2, n), _found("pair", a=first[at], b=second[at], n=n)])
    if kind == "run":
        pair = joined(first, third)
        whole = words.of(first, words.splits, 1) == 1
        return pa.concat_tables([_counts_seen(2, np.unique(pair[whole], return_counts=True)[1]),
                                 _counts_seen(3, np.unique(joined(second, pair), return_counts=True)[1])])
    # Rare words: all their places are here, so their counts are, alone and after each word.
    word, before, weight = first, second, third & 1
    text, begin = _numbered(third >> 1, lengths)
    _, _, which = distinct(word)
    n = np.bincount(which, weight)[which]
    _, at, pair = distinct(joined(before, word))
    seen = np.bincount(pair, weight) > 0
    p = words.p(n)
    after, _, place = distinct(before[at[seen]])
    return pa.concat_tables([
        _text_sums(chunks, begin, text, np.where(seen[pair], 0.0, np.log10(p)), n > 0, np.log10(n + 1)),
        _found("rare", a=after, x=np.bincount(place, p[at[seen]], len(after)))])


def _contexts(context: np.ndarray, n: np.ndarray, kept: np.ndarray, shorter: np.ndarray, size: int,
              more: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Total of each context, and the factor for words not seen there.

    One more observation in each context leaves something for these words.
    """
    total = np.bincount(context, n, size) + 1
    seen = np.bincount(context, np.where(n > 0, shorter, 0.0), size) + more
    return total, (1 - np.bincount(context, kept, size) / total) / np.maximum(1 - seen, 1e-12)


def _score(table: pa.Table, words: Vocabulary, cuts: list[list[float]]) -> pa.Table:
    """Log-probability that one group's places add to each text.

    The probability of a rare word by itself has been added before, where the word is not seen after the one before it.
    """
    if table["part"][0].as_py() < 0:
        return _texts(table)

    def kept(n: np.ndarray, size: int) -> np.ndarray:
        factor = np.array([0.0, *cuts[size - 2], 1.0])
        return n * factor[np.minimum(n, MAX_DISCOUNTED + 1).astype(np.int64)]

    (middle, before, word, text), chunks, lengths = _bodies(table, "run", 4)
    weight = text & 1
    text, begin = _numbered(text >> 1, lengths)

    key, at, pair = distinct(joined(middle, word))
    n, after, last = np.bincount(pair, weight, len(key)), middle[at], word[at]
    # Pairs that start with a split word were counted over all its parts.
    (sent_after, sent_last, sent_n, _), _, _ = _bodies(table, "pair", 4)
    split = words.of(after, words.splits, 1) > 1
    sent_key = joined(sent_after, sent_last)
    order = np.argsort(sent_key)
    if len(order):
        place = np.minimum(np.searchsorted(sent_key, key, sorter=order), len(order) - 1)
        n = np.where(split, np.where(sent_key[order][place] == key, sent_n[order][place], 0), n)
    all_after = np.concatenate([after[~split], sent_after])
    all_last, all_n = np.concatenate([last[~split], sent_last]), np.concatenate([n[~split], sent_n])
    contexts, _, context = distinct(np.concatenate([all_after, after]))
    (rare_after, _, _, rare), _, _ = _bodies(table, "rare", 4)
    more = np.zeros(len(contexts))
    if len(contexts) and len(rare_after):
        place = np.minimum(np.searchsorted(contexts, rare_after), len(contexts) - 1)
        hit = contexts[place] == rare_after
        more[place[hit]] = rare.view(np.float64)[hit]
    single = words.p(words.counts)
    total, spare = _contexts(context[:len(all_after)], all_n, kept(all_n, 2), words.of(all_last, single, 0.0),
                             len(contexts), more)
    context = context[len(all_after):]
    p = np.where(n > 0, kept(n, 2) / total[context], spare[context] * words.of(last, single, 1.0))

    _, at, run = distinct(joined(before, key[pair]))
    n, shorter = np.bincount(run, weight, len(at)), p[pair[at]]
    contexts, _, context = distinct(joined(before[at], middle[at]))
    total, spare = _contexts(context, n, kept(n, 3), shorter, len(contexts))
    p = np.where(n > 0, kept(n, 3) / total[context], spare[context] * shorter)
    return _text_sums(chunks, begin, text, np.log10(p)[run])


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Writes a table and frees the disk that its shuffles took, which matters more here than a second use of them."""
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)


def _vocabulary(texts: DataFrame, folder: str) -> Vocabulary:
    counts = _stored(texts.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(
        F.sum("n").alias("n")), f"{folder}/words")
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    tokens = total["n"] or 0
    often = counts.where(F.col("n") >= F.lit(max(1.0, FREQUENT * tokens))).toArrow()  # at most 1 / FREQUENT rows
    keys, n = often["key"].to_numpy(), often["n"].to_numpy()
    by_count, by_key = np.lexsort((keys, -n)), np.argsort(keys)
    codes = np.empty(len(keys), np.int64)
    codes[by_count] = np.arange(len(keys))
    return Vocabulary(keys[by_key], codes[by_key], n[by_count], tokens, total["v"], GROUP)


def score_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Scores of the rows of ``docs`` (doc_id, text, held_out), learned from those not held out; and the tokens learned from.

    ``score`` is the log10 probability of the whole text and its end;
    ``base_score`` that of single words with one added to each count. A null text counts as empty, and a row
    whose ``held_out`` is null is not learned from. Needs no rows to learn from.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "backoff_model")
    row = F.xxhash64("doc_id", "text", "held_out")
    texts = docs.select(row.alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                        F.when(~F.col("held_out"), 1).otherwise(0).alias("weight"))
    words = _vocabulary(texts, folder)
    shared = spark.sparkContext.broadcast(words)

    def sent(df: DataFrame, send: Callable) -> DataFrame:
        return df.mapInArrow(lambda batches: send(batches, shared.value), _SENT)

    learned = _stored(sent(texts, _send_to_learn).groupBy("kind", "part").applyInArrow(
        lambda table: _learn(table, shared.value), _FOUND), f"{folder}/learned")
    seen: dict[int, dict[int, int]] = {2: {}, 3: {}}
    for r in learned.where("kind = 'seen'").groupBy("a", "b").agg(F.sum("n").alias("n")).collect():
        seen[r["a"]][r["b"]] = r["n"]
    cuts = [discounts(seen[2]), discounts(seen[3])]
    rare = learned.where("kind = 'rare'").groupBy("a").agg(F.sum("x").alias("x")).selectExpr(
        "a", "0L AS b", "0L AS n", "x")
    pairs = learned.where("kind = 'pair'").select("a", "b", "n", "x")
    scored = sent(texts, _send_to_score).union(sent(rare.union(pairs), _send_learned)).groupBy("part").applyInArrow(
        lambda table: _score(table, shared.value, cuts), _FOUND)

    def by_row(found: DataFrame) -> DataFrame:
        """Equal rows have equal sums."""
        return found.where("kind IN ('text', 'sum')").groupBy("a").applyInArrow(
            _sum_texts, "row long, tokens long, p double, n double, x double").groupBy("row").agg(
            *(F.first(c).alias(c) for c in ("tokens", "p", "n", "x")))

    base = F.col("x") - F.col("tokens") * float(np.log10(words.tokens + words.distinct + 1))
    found = by_row(learned).join(by_row(scored).select("row", F.col("p").alias("more")), "row").select(
        F.col("row").alias("_row"), F.col("tokens").alias("n_tokens"), F.col("n").cast("long").alias("n_known"),
        base.alias("base_score"), (F.col("p") + F.col("more")).alias("score"))
    own = docs.select(*(c for c in docs.columns if c != "text"), row.alias("_row"))
    return own.join(found, "_row").drop("_row"), words.tokens


def language_model_report(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text) with a model of the rows not ``held_out``."""
    scored, tokens = score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
