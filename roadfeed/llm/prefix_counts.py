"""Exact token counts at every prefix of a text, by dynamic programming.

For a vocabulary with ranked pieces, the encoding of a prefix ends in exactly
one piece that can follow the encoding of what stands before it. So the count
at each prefix is one more than the count at that piece's start, and questions
such as "how much of this text fits in a budget" need no further encoding.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadfeed.llm.bpe import Merges
from roadfeed.llm.words import per_text

CACHED_WORDS = 1_000_000  # per Python worker: about 150 MB
SPACE = "▁"
# No piece reaches over the end of a word: it holds spaces only at its start, and no line feed.
_WORDS = re.compile(r" *[^ \n]+| +|\n")

COUNTED = StructType([StructField("n_tokens", LongType()), StructField("fitting_chars", LongType())])


class PrefixCounter:
    """Counts tokens at prefixes with a sentencepiece BPE model's content."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(sp.id_to_piece(i), i) for i in range(sp.get_piece_size())
                  if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = dict(pieces)
        rank = {i: r for r, (_, i) in enumerate(sorted(pieces, key=lambda p: -sp.get_score(p[1])))}
        self.merges = Merges({(self.ids[p[:k]], self.ids[p[k:]]): rank[i] for p, i in pieces
                              for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids},
                             {r: i for i, r in rank.items()})
        alone = {i for p, i in pieces if self._merged(p) == [i]}  # others never come out of an encoding
        self.letters = {i: [self.ids[c] for c in p] for p, i in pieces if i in alone}
        # Lengths of the pieces that end in the same two letters: what may end at a given place.
        self.pieces = {p: i for p, i in pieces if i in alone}
        self.lengths = {}
        for p in self.pieces:
            self.lengths.setdefault(p[-2:], set()).add(len(p))
        self.lengths = {end: sorted(n) for end, n in self.lengths.items()}
        self._follows: dict[int, bool] = {}
        self._words: dict[str, bytes | tuple[int, ...]] = {}

    def _merged(self, piece: str) -> list[int]:
        return self.merges.apply([self.ids[c] for c in piece]) if all(c in self.ids for c in piece) else []

    def _can_follow(self, before: int, piece: int) -> bool:
        """Whether two pieces stay as they are when encoded together."""
        if len(self._follows) >= CACHED_WORDS:
            self._follows.clear()
        merged = self.merges.apply(self.letters[before] + self.letters[piece])
        found = self._follows[before << 20 | piece] = merged == [before, piece]
        return found

    def word(self, word: str) -> Sequence[int]:
        """The count at each prefix of one word, the empty one included."""
        pieces, lengths, follows = self.pieces, self.lengths, self._follows
        counts, last = [0], [-1]
        for stop, letter in enumerate(word, 1):
            for n in lengths.get(word[stop - 2:stop], ()) if stop > 1 else ():
                start = stop - n
                piece = pieces.get(word[start:stop]) if start >= 0 else None
                if piece is not None:
                    before = last[start]
                    ok = before < 0 or follows.get(before << 20 | piece)
                    if ok or ok is None and self._can_follow(before, piece):
                        counts.append(counts[start] + 1)
                        last.append(piece)
                        break
            else:  # none fits, so the letter stands alone: a piece of its own, or its bytes
                single = pieces.get(letter)
                counts.append(counts[-1] + (1 if single is not None else len(letter.encode())))
                last.append(-1 if single is None else single)
        return bytes(counts) if counts[-1] < 256 else tuple(counts)

    def _words_of(self, text: str):
        known = self._words
        for word in _WORDS.findall(" " + text.replace(SPACE, " ")) if text else ():
            counts = known.get(word)
            if counts is None:
                counts = self.word(word.replace(" ", SPACE))
                if len(word) < 100:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    known[word] = counts
            yield counts

    def prefixes(self, text: str) -> list[int]:
        """Tokens of every prefix of ``text``: ``prefixes(text)[n]`` counts ``text[:n]``."""
        counts = [0]
        for word in self._words_of(text):
            base = counts[-1]
            counts += [base + n for n in word[1:]]
        return [0, *counts[2:]]  # the model puts one space before a text that isn't empty

    def count(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of the text, and the characters of its longest prefix within ``budget`` tokens."""
        total, length, fits = 0, 0, 0
        for word in self._words_of(text):
            if total <= budget:
                if total + word[-1] <= budget:
                    fits = length + len(word) - 1
                else:
                    fits = max(fits, length + max(i for i, n in enumerate(word) if total + n <= budget))
            total += word[-1]
            length += len(word) - 1
        return total, max(0, fits - 1)


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def count_tokens(text: Column, model_path: str, budget: int) -> Column:
    """Tokens of a text column and the characters that fit in ``budget`` tokens, as a struct.

    ``model_path`` is a sentencepiece BPE model, read where the job is
    planned. A null or empty text has no tokens.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def load() -> Callable[[bytes], dict]:
        counter = _counter(model)

        def count(raw: bytes) -> dict:
            total, fits = counter.count(raw.decode("utf-8", "replace"), budget)
            return {"n_tokens": total, "fitting_chars": fits}
        return count

    return per_text(COUNTED, load)(text)


def token_count_report(docs: DataFrame, model_path: str, budget: int = 4096) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): bytes, tokens, and whether the text exceeds ``budget``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"),
                          count_tokens(F.col("text"), model_path, budget).alias("c"))
    return counted.select("doc_id", "n_bytes", "c.n_tokens",
                          (F.col("c.n_tokens") > budget).alias("over_limit"), "c.fitting_chars")
