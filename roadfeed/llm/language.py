"""Language identification: naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in the tasks that read them
and sums one number per language and bucket. The matrix of log-probabilities
(``BUCKETS`` rows, one column per language) is broadcast. Each text becomes a sparse
row of counts per bucket, which is multiplied with the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from roadfeed.llm.words import per_text

BUCKETS = 1 << 15
UNKNOWN = "und"
_PIECE = 1 << 20  # characters turned into n-grams at once
_ODD = np.uint64(0x9E3779B97F4A7C15)
PREDICTED = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def ngram_counts(text: str) -> np.ndarray:
    """How many of the text's 1-, 2- and 3-character n-grams fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), _PIECE):
        before = text[max(0, start - 2):start].lower()  # begins n-grams that end in this piece
        piece = before + text[start:start + _PIECE].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        grams = codes * _ODD
        for n in range(3):
            if n:
                grams = (grams[:-1] + codes[n:] + np.uint64(n)) * _ODD
            new = grams[max(0, len(before) - n):]
            counts += np.bincount((new >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)
            if len(grams) < 2:
                break
    return counts


@dataclass
class LanguageModel:
    """Languages in order, their log-probability per bucket, and their log-prior."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """The most probable language and its share of the probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = ngram_counts(text)
        filled = counts.nonzero()[0]
        total = self.log_prior + counts[filled] @ self.log_probability[filled].astype(np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            own = counts.setdefault(lang.as_py(), np.zeros(BUCKETS + 1, np.int64))
            own[BUCKETS] += 1  # the last place counts texts
            own[:BUCKETS] += ngram_counts(text.as_py())
    for lang, own in counts.items():
        at = own.nonzero()[0]
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(at), pa.string()),
                                          "bucket": at.astype(np.int32), "n": own[at]})


def train(docs: DataFrame) -> LanguageModel:
    """Fits the model on every row of ``docs`` (text, lang) that has both.

    Only one number per language and bucket reaches the driver. Without such
    rows the model has no languages and predicts ``und``.
    """
    labelled = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counted = labelled.mapInArrow(_count, "lang string, bucket int, n long")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((BUCKETS + 1, len(languages)))
    columns = np.searchsorted(np.array(languages, dtype=object), rows["lang"].to_numpy())
    counts[rows["bucket"].to_numpy(), columns] = rows["n"].to_numpy()
    grams = counts[:BUCKETS] + 0.5
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         np.log(counts[BUCKETS] / max(1.0, counts[BUCKETS].sum())))


def detect_language(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """The language of a text column and its score from 0 to 1, as a struct.

    A text that is null or has no letter gets ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def load():
        predict = shared.value.predict
        return lambda raw: dict(zip(("lang", "score"), predict(raw.decode("utf-8", "replace"))))

    return per_text(PREDICTED, load)(text)


def language_report(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predicts every row of ``docs`` (doc_id, text, lang), learning only from rows not ``held_out``."""
    marked = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train(marked.where("NOT held_out"))
    found = marked.select("doc_id", "held_out", detect_language(docs, F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
