"""Byte-level BPE: text to token ids and back, from a vocabulary file.

Each short word keeps its part boundaries and the merge rank of every pair of
neighbouring parts in two contiguous lists. The lowest rank is found by a scan,
its boundary is deleted, and the two neighbouring ranks are refreshed, until
no pair can merge.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from roadfeed.llm.words import per_text

NO_MERGE = 1 << 40  # above every rank
# The split pattern published with byte-level BPE vocabularies.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Where white space meets white space or the end, a text can't be cut at its spaces.
_RUNS = re.compile(r"[\s\x1c-\x1f\x85](?:[\s\x1c-\x1f\x85]|\Z)")
CACHED_WORDS = 200_000  # words, and as many pieces, per Python worker: about 60 MB
SHORT_WORD = 200  # bytes up to which scanning for the lowest rank is fastest

ENCODED = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                      StructField("decoded_sha256", StringType())])


class Merges:
    """Merges neighbouring parts in rank order, the leftmost of equals first.

    Parts are numbers below 2**20. ``pairs`` gives the rank at which two parts
    merge and ``merged`` the part made at each rank.
    """

    def __init__(self, pairs: dict[tuple[int, int], int], merged: dict[int, int]):
        self.ranks = {a << 20 | b: rank for (a, b), rank in pairs.items()}
        self.merged = merged

    def apply(self, parts: list[int]) -> list[int]:
        """The parts that are left when no neighbours merge any more; changes the list given.

        What a merge makes never ranks before the merge itself, so all places
        of the lowest rank merge in one sweep from the left.
        """
        if len(parts) > SHORT_WORD:
            return self._apply_long(parts)
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(a << 20 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NO_MERGE:
            part, i = merged[lowest], ranks.index(lowest)
            while True:
                parts[i] = part
                del parts[i + 1], ranks[i]
                if i:
                    ranks[i - 1] = rank_of(parts[i - 1] << 20 | part, NO_MERGE)
                if i < len(ranks):
                    ranks[i] = rank_of(part << 20 | parts[i + 1], NO_MERGE)
                if lowest not in ranks:
                    break
                i = ranks.index(lowest)
        return parts

    def _apply_long(self, parts: list[int | None]) -> list[int]:
        """The same for a long run of parts: ranks wait in a heap, and parts know their neighbours."""
        rank_of, n = self.ranks.get, len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = [(rank_of(a << 20 | b, NO_MERGE), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        heap = [r for r in ranks if r[0] < NO_MERGE]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if parts[i] is None or j == n or rank_of(parts[i] << 20 | parts[j]) != rank:
                continue  # one of the two has merged since
            parts[i], parts[j], after[i] = self.merged[rank], None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (new := rank_of(parts[k] << 20 | parts[after[k]])) is not None:
                    heappush(heap, (new, k))
        return [p for p in parts if p is not None]


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabulary files write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteCodec:
    """Encodes and decodes text with the vocabulary and merges of a tokenizer file's content."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.ids = {raw(token): i for token, i in spec["model"]["vocab"].items()
                    if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        for token in self.special:
            self.ids.pop(token.encode(), None)
        self.bytes = {i: token for token, i in self.ids.items()}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        pairs = [(raw(a), raw(b)) for a, b in pairs]
        self.merges = Merges({(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)},
                             {rank: self.ids[a + b] for rank, (a, b) in enumerate(pairs)})
        self._bytes = [self.ids[bytes([b])] for b in range(256)]
        self._at_special = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of one word of the split pattern."""
        ids = self._words.get(word)
        if ids is None:
            ids = tuple(self.merges.apply([self._bytes[b] for b in word.encode()]))
            if len(word) < 100:
                if len(self._words) >= CACHED_WORDS:
                    self._words.clear()
                self._words[word] = ids
        return ids

    def _piece(self, piece: str) -> tuple[int, ...]:
        """Ids of a space-led piece, which the split pattern may cut further."""
        words = PATTERN.findall(piece)
        ids = self._word(piece) if len(words) == 1 else tuple(i for word in words for i in self._word(word))
        if len(words) > 1 and len(piece) < 100:
            if len(self._pieces) >= CACHED_WORDS:
                self._pieces.clear()
            self._pieces[piece] = ids
        return ids

    def _plain(self, text: str, ids: array) -> None:
        if _RUNS.search(text):
            for word in PATTERN.findall(text):
                ids.extend(self._word(word))
            return
        words, known, first = self._words, self._pieces, True
        for piece in text.split(" "):
            if not first:
                piece = " " + piece
            first = False
            ids.extend(words.get(piece) or known.get(piece) or self._piece(piece))

    def encode(self, text: str) -> array:
        """Token ids; special strings inside the text become their own token."""
        ids, at = array("I"), 0
        for m in self._at_special.finditer(text) if self._at_special else ():
            self._plain(text[at:m.start()], ids)
            ids.append(self.special[m[0]])
            at = m.end()
        self._plain(text[at:] if at else text, ids)
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """The text of token ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(content: bytes) -> ByteCodec:
    return ByteCodec(content)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_text(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column as an array of ints; ``vocabulary`` is a tokenizer file's path.

    The file is read where the job is planned and travels with the task. A
    null or empty text has no tokens.
    """
    content = _read(vocabulary)

    def load():
        codec = _codec(content)
        return lambda raw: codec.encode(raw.decode("utf-8", "replace"))

    return per_text(ArrayType(IntegerType()), load)(text)


def encoding_digest(text: Column, vocabulary: str) -> Column:
    """Encodes each text, decodes its ids again, and returns the count and both digests as a struct.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8. A null text counts as empty.
    """
    content = _read(vocabulary)

    def load():
        codec = _codec(content)

        def digest(raw: bytes) -> dict:
            ids = codec.encode(raw.decode("utf-8", "replace"))
            decoded = codec.decode(ids)
            return {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(ids.tobytes()).hexdigest(),
                    "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest()}
        return digest

    return per_text(ENCODED, load)(text)


def encoding_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): tokens, and digests of the ids and of the decoded text."""
    return docs.select("doc_id", encoding_digest(F.col("text"), vocabulary).alias("e")).select("doc_id", "e.*")
