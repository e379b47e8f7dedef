"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

Cuts fall between characters, while texts are held as UTF-8 bytes. A learned index
turns a character's number into its byte offset: straight lines fitted to all
boundaries predict the offset, and the stored distance from the line corrects it exactly.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
MAX_RESIDUAL = 127  # farthest that a boundary may lie from its line, so that a residual is one byte
_BLOCK = 1 << 20  # bytes whose boundaries are fitted at once
EXAMPLE = StructType([StructField("n", LongType()), StructField("form", StringType()),
                      StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
                      StructField("output", BinaryType())])


class BoundaryIndex:
    """Byte offsets of all character boundaries of a UTF-8 text, the end of the text included."""

    def __init__(self, text: bytes):
        self.first: list[int] = []  # each line's first boundary
        self.lines: list[tuple[int, int, int]] = []  # its offset, and the line's rise over its run
        self.residuals: np.ndarray | None = None
        if text.isascii():
            self.first, self.lines, self.n = [0], [(0, 1, 1)], len(text)
            return
        residuals, self.n = [], 0
        for start in range(0, len(text), _BLOCK):
            block = np.frombuffer(text, np.uint8, min(_BLOCK, len(text) - start), start)
            offsets = np.flatnonzero((block & 0xC0) != 0x80) + start
            if start + _BLOCK >= len(text):
                offsets = np.append(offsets, len(text))
            residuals.append(self._fit(offsets))
            self.n += len(offsets)
        self.n -= 1
        self.residuals = np.concatenate(residuals)

    def _fit(self, offsets: np.ndarray) -> np.ndarray:
        """Adds lines for the next boundaries, halving a run until its line is near enough to all of them."""
        residuals, open_runs = np.zeros(len(offsets), np.int8), [(0, len(offsets))] if len(offsets) else []
        while open_runs:
            low, high = open_runs.pop()
            rise, run = int(offsets[high - 1] - offsets[low]), max(1, high - 1 - low)
            away = offsets[low:high] - offsets[low] - np.arange(high - low) * rise // run
            if np.abs(away).max() > MAX_RESIDUAL:
                middle = (low + high) // 2
                open_runs += [(middle, high), (low, middle)]
                continue
            residuals[low:high] = away
            self.first.append(self.n + low)
            self.lines.append((int(offsets[low]), rise, run))
        return residuals

    def offset(self, boundary: int) -> int:
        """The byte offset of the boundary before character number ``boundary``."""
        at = bisect_right(self.first, boundary) - 1
        start, rise, run = self.lines[at]
        predicted = start + (boundary - self.first[at]) * rise // run
        return predicted if self.residuals is None else predicted + int(self.residuals[boundary])


def rearrange(text: bytes, key: str, seed: int, moved_percent: int, suffix_first_percent: int) -> dict:
    """One text's example; ``key`` and ``seed`` alone decide cuts and form."""
    drawn = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    a, b, moved, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    index = BoundaryIndex(text)
    n = index.n
    if not n or moved % 100 >= moved_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return {"n": n, "form": PLAIN, "prefix_chars": None, "middle_chars": None, "output": text}
    low, high = sorted((a % (n + 1), b % (n + 1)))
    i, j = index.offset(low), index.offset(high)
    prefix, suffix, middle = PREFIX + text[:i], SUFFIX + text[j:], MIDDLE + text[i:j]
    form = SPM if order % 100 < suffix_first_percent else PSM
    return {"n": n, "form": form, "prefix_chars": low, "middle_chars": high - low,
            "output": (suffix + prefix if form == SPM else prefix + suffix) + middle}


def infilling_example(text: Column, key: Column, seed: int = 1, moved_percent: int = 90,
                      suffix_first_percent: int = 20) -> Column:
    """A text as a training example: n (its characters), form, prefix_chars, middle_chars and output.

    ``plain`` leaves the text as it is, for texts that are empty, hold one of the
    marks, or are not among the ``moved_percent``. ``psm`` is prefix, suffix, middle;
    ``spm`` has the suffix first. A null text counts as empty, a null key as an empty one.
    """
    @arrow_udf(EXAMPLE)
    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = to_arrow_type(EXAMPLE)
        for texts, keys in batches:
            yield pa.array((rearrange(t.as_py(), k.as_py(), seed, moved_percent, suffix_first_percent)
                            for t, k in zip(texts, keys)), kind)

    return apply(F.coalesce(text, F.lit("")).cast("binary"), F.coalesce(key.cast("string"), F.lit("")))


def restored(output: Column, form: Column) -> Column:
    """The original text, from an example's output and form."""
    output = output.cast("string")

    def part(mark: bytes, end: bytes | None) -> Column:
        rest = F.split_part(output, F.lit(mark.decode()), F.lit(2))
        return F.split_part(rest, F.lit(end.decode()), F.lit(1)) if end else rest

    return F.when(form == PSM, F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE))).when(
        form == SPM, F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX))).otherwise(output)


def infilling_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its example's cuts, and digests of output and restored text."""
    made = docs.select("doc_id", infilling_example(F.col("text"), F.col("doc_id")).alias("e")).select("doc_id", "e.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
