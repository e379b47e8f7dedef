"""Quality rules applied as a short-circuit cascade.

Every rule can reject a text. Their cost and how often they reject are measured
on a sample first; the cascade then tries the rules with most rejections per
second first and stops at the first that rejects. The order changes the time
taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from roadfeed.llm.words import per_text

WINDOW = 8
SAMPLE_ROWS = 500
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
JUDGED = StructType([StructField(m, LongType()) for m in MEASURES] + [StructField("kept", BooleanType())])
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in range(1, WINDOW + 1)]


class Text:
    """One text with its measures, each computed when first asked for."""

    def __init__(self, raw: bytes):
        self.raw = raw

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.raw.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of ``WINDOW`` words that the text holds twice or more."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        words = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)
        windows = sum(words[k:n + k] * f for k, f in enumerate(_FACTORS))
        ordered = np.sort(windows)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(again):
            return 0
        starts = np.isin(windows, again).nonzero()[0]
        edges = np.zeros(self.n_words + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + WINDOW, -1)
        return int((edges.cumsum() > 0).sum())


def _few_words(t: Text) -> bool:
    return t.n_words < 20


def _repeats(t: Text) -> bool:
    return 100 * t.n_repeat_words > 30 * t.n_words


def _symbols(t: Text) -> bool:
    return 10 * t.n_symbols > t.n_words


def _repeated_lines(t: Text) -> bool:
    return 2 * t.n_dup_lines > t.raw.count(b"\n") + 1


def _shouting(t: Text) -> bool:
    """Over half of the words are in capitals and longer than a letter."""
    return 2 * sum(w.isupper() and len(w) > 1 for w in t.raw.decode("utf-8", "replace").split()) > t.n_words


def _word_length(t: Text) -> bool:
    return not 2 * t.n_words <= t.word_chars <= 20 * t.n_words


def _few_letters(t: Text) -> bool:
    """Under half of the characters in words are letters."""
    return 2 * sum(map(str.isalpha, t.raw.decode("utf-8", "replace"))) < t.word_chars


RULES: dict[str, Callable[[Text], bool]] = {
    "few_words": _few_words, "repeats": _repeats, "symbols": _symbols, "repeated_lines": _repeated_lines,
    "shouting": _shouting, "word_length": _word_length, "few_letters": _few_letters,
}


def _try_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = {name: [0, 0] for name in RULES}
    for batch in batches:
        for raw in batch["raw"]:
            for name, rejects in RULES.items():
                text, began = Text(raw.as_py()), time.perf_counter_ns()
                rows[name][0] += rejects(text)
                rows[name][1] += time.perf_counter_ns() - began
    yield pa.RecordBatch.from_pydict({"rule": list(rows), "rejected": [r for r, _ in rows.values()],
                                      "ns": [ns for _, ns in rows.values()]})


def order_rules(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names, most rejections per time first, as measured on ``sample_rows`` rows of ``docs``."""
    sample = docs.select(F.col("text").cast("binary").alias("raw")).where("raw IS NOT NULL").limit(sample_rows)
    tried = sample.mapInArrow(_try_rules, "rule string, rejected long, ns long")
    totals = {r["rule"]: r for r in tried.groupBy("rule").agg(F.sum("rejected").alias("rejected"),
                                                              F.sum("ns").alias("ns")).collect()}
    gain = {name: totals[name]["rejected"] / max(1, totals[name]["ns"]) if name in totals else 0 for name in RULES}
    return sorted(RULES, key=lambda name: -gain[name])


def passes(text: Column, order: list[str]) -> Column:
    """Whether a text passes every rule, tried in the given order. A null or empty text doesn't."""
    return per_text(BooleanType(), lambda: lambda raw: _passes(Text(raw), order))(text)


def _passes(text: Text, order: list[str]) -> bool:
    return not any(RULES[name](text) for name in order)


def judge(text: Column, order: list[str]) -> Column:
    """All measures of a text and the cascade's verdict, as a struct."""
    def load():
        def one(raw: bytes) -> dict:
            t = Text(raw)
            return {"kept": _passes(t, order)} | {m: getattr(t, m) for m in MEASURES}
        return one

    return per_text(JUDGED, load)(text)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): measures, the two basic rules, and the whole verdict.

    A null text has no words, so it fails.
    """
    judged = docs.select("doc_id", judge(F.col("text"), order_rules(docs)).alias("j")).select("doc_id", "j.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *MEASURES, failed.alias("base_failed"), "kept")
