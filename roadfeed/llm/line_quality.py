"""Document quality from a conditional random field over lines.

Every line is good or bad. Its odds depend on its own features and those of the lines before
and after it, and neighbouring lines pull each other towards the same label. The
forward-backward pass gives each line's probability of being good, and their mean,
weighted by length, is the document's score.

Lines learn from the label of their document. The model is fitted on a bounded sample of
labelled documents, of which only the lines' features reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

SAMPLE_DOCUMENTS = 5000  # most labelled documents that the model learns from
SYMBOLS = str.maketrans("", "", "#*$%&|<>")
FEATURES = 10
_STEPS, _RATE, _DECAY = 150, 0.1, 1e-3
_TEXTS = 1000  # texts scored at once
_MAX_ODDS = 30.0  # log-odds of a line beyond which nothing changes


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that has a word, and the lines' lengths. A text without words is one empty line."""
    lines = [line for line in text.split("\n") if line and not line.isspace()] or [""]
    rows, lengths, seen, before = [], [], set(), set()
    for line in lines:
        words = line.split()
        own, n, size = set(words), len(words) or 1, len(line) or 1
        rows.append((
            1.0, np.log1p(len(words)), len(own) / n, (len(line) - len(line.translate(SYMBOLS))) / n,
            sum(map(str.isupper, words)) / n, sum(map(str.isalpha, line)) / size, min(size / n, 50.0) / 10,
            sum(map(eq, words, words[1:])) / n, len(own & before) / n, line in seen))
        lengths.append(size)
        seen.add(line)
        before = own
    return np.array(rows, np.float32), np.array(lengths, np.int64)


def with_neighbours(rows: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it, zero at the ends of the text."""
    edge = np.zeros((1, rows.shape[1]), rows.dtype)
    return np.hstack([rows, np.vstack([edge, rows[:-1]]), np.vstack([rows[1:], edge])])


@dataclass
class Chains:
    """Lines of many documents, ordered by their place in the document, longest documents first.

    The documents that have a line at some place are then the first ones of those
    that have one at the place before, so each step of a pass handles all documents at once.
    """

    lines: np.ndarray  # each line's number when documents stand one after another
    starts: list[int]  # where each place begins, and the end

    @classmethod
    def of(cls, counts: np.ndarray) -> Chains:
        place = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        return cls(np.lexsort((np.repeat(rank, counts), place)), [0, *np.bincount(place).cumsum().tolist()])

    def pass_messages(self, odds: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Messages to each line from those before and after it, for bad and good.

        ``odds`` are the lines' own odds of being good, ``follow[a, b]`` the weight of b after a.
        """
        own = np.stack([np.ones_like(odds), odds], axis=1)
        forward, backward = np.empty_like(own), np.ones_like(own)
        spans = list(zip(self.starts, self.starts[1:]))
        for i, (low, high) in enumerate(spans):
            new = own[low:high]
            if i:
                at = spans[i - 1][0]
                new = new * (forward[at:at + high - low] @ follow)
            forward[low:high] = new / new.sum(axis=1, keepdims=True)
        for i in range(len(spans) - 2, -1, -1):
            (at, _), (low, high) = spans[i], spans[i + 1]
            new = (own[low:high] * backward[low:high]) @ follow.T
            backward[at:at + high - low] = new / new.sum(axis=1, keepdims=True)
        return forward, backward


@dataclass
class LineModel:
    """Weights of a line's features, and the log-weight of each label after each other."""

    weights: np.ndarray
    follow: np.ndarray

    def _odds(self, lines: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(lines @ self.weights, -_MAX_ODDS, _MAX_ODDS))

    def good_lines(self, lines: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Each line's probability of being good; ``counts`` are the documents' numbers of lines."""
        chains = Chains.of(counts)
        forward, backward = chains.pass_messages(self._odds(lines)[chains.lines], np.exp(self.follow))
        both = forward * backward
        good = np.empty(len(lines))
        good[chains.lines] = both[:, 1] / both.sum(axis=1)
        return good

    def score(self, texts: list[str]) -> np.ndarray:
        """The share of each text that lies in good lines."""
        found = [line_features(t) for t in texts]
        counts = np.array([len(n) for _, n in found])
        good = self.good_lines(np.vstack([with_neighbours(rows) for rows, _ in found]), counts)
        lengths, starts = np.concatenate([n for _, n in found]), counts.cumsum() - counts
        return np.clip(np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts), 0.0, 1.0)


def fit(lines: np.ndarray, counts: np.ndarray, good: np.ndarray) -> LineModel:
    """Maximises the likelihood of every line having its document's label, by gradient steps.

    Without documents, every line is as likely good as bad.
    """
    values = np.zeros(lines.shape[1] + 4)
    if not len(counts):
        return LineModel(values[:-4], np.zeros((2, 2)))
    chains = Chains.of(counts)
    ordered, label = lines[chains.lines].astype(float), np.repeat(good, counts)[chains.lines].astype(int)
    later = np.arange(chains.starts[1], len(ordered))  # all but first lines, and the line before each
    before = np.concatenate([np.arange(low, low + stop - start) for low, start, stop in zip(
        chains.starts, chains.starts[1:], chains.starts[2:])] or [later])
    seen = np.bincount(3 * label[later], minlength=4).reshape(2, 2)  # both lines of a pair have the same label
    mean, speed = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, _STEPS + 1):
        model = LineModel(values[:-4], values[-4:].reshape(2, 2))
        odds, follow = model._odds(ordered), np.exp(model.follow)
        forward, backward = chains.pass_messages(odds, follow)
        both = forward * backward
        off = label - both[:, 1] / both.sum(axis=1)
        pairs = forward[before][:, :, None] * follow * (
            backward[later] * np.stack([np.ones(len(later)), odds[later]], axis=1))[:, None, :]
        expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        slope = np.concatenate([off @ ordered, (seen - expected).ravel()]) / len(counts) - _DECAY * values
        mean, speed = 0.9 * mean + 0.1 * slope, 0.99 * speed + 0.01 * slope ** 2
        values = values + _RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(values[:-4], values[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineModel:
    """Fits on at most ``sample`` rows of ``labels`` (doc_id, quality), chosen by a hash of the id.

    Rows without an id or a label are left out; null texts count as empty.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(t.as_py())[0] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["good"], pa.array([rows.tobytes() for rows in found], pa.binary())], ["good", "lines"])

    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        "doc_id", (F.col("quality") == 1).alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("good", "text").mapInArrow(
        measure, "good boolean, lines binary").toArrow()
    found = [np.frombuffer(r, np.float32).reshape(-1, FEATURES) for r in rows["lines"].to_pylist()]
    return fit(np.vstack([np.zeros((0, 3 * FEATURES)), *map(with_neighbours, found)]),
               np.array([len(r) for r in found], np.int64), np.array(rows["good"].to_pylist(), bool))


def text_quality(docs: DataFrame, text: Column, model: LineModel) -> Column:
    """The quality of a text column from 0 to 1. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(DoubleType())
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [shared.value.score(batch.slice(at, _TEXTS).to_pylist()) for at in range(0, len(batch), _TEXTS)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return apply(F.coalesce(text, F.lit("")))


def line_quality_report(docs: DataFrame, labels: DataFrame, held_out: Column, least: float = 0.3) -> DataFrame:
    """Score of every row of ``docs`` (doc_id, text), learned from ``labels`` not ``held_out``.

    ``predicted`` is 1 from a score of ``least`` on.
    """
    model = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), text_quality(docs, docs["text"], model).alias("score"))
    return scored.select("*", (F.col("score") >= least).cast("int").alias("predicted"))
