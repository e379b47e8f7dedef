"""Finds licence wording with a suffix automaton over known notices.

One automaton holds every word sequence of every notice. A text is streamed
through it once, which gives at each word the longest run ending there that
some notice contains (the matching statistics). Runs that cannot be extended
are placed back on their notices, runs that keep the notice's order are
chained into spans, and a span covering enough of a notice labels the text,
unless another notice accounts for more of the same words.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from roadfeed.llm.license_texts import NOTICES, PHRASES
from roadfeed.llm.words import alnum_words, per_text

SPAN = StructType([StructField("label", StringType()), StructField("start", LongType()),
                   StructField("stop", LongType()), StructField("coverage", DoubleType())])
FOUND = StructType([
    StructField("n_words", LongType()), StructField("n_phrases", LongType()),
    StructField("first_word", LongType()), StructField("last_word", LongType()),
    StructField("phrase_labels", ArrayType(StringType())), StructField("labels", ArrayType(StringType())),
    StructField("score", DoubleType()), StructField("spans", ArrayType(SPAN))])


@dataclass
class _State:
    length: int = 0
    link: int = -1
    next: dict[bytes, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # notice -> word index where its first such run ends


class LicenseAutomaton:
    """A generalised suffix automaton of notices and phrases, in words.

    ``min_run`` is the shortest run of words kept as evidence, ``min_coverage``
    the share of a notice's words that a span must cover to label a text. Between
    two runs of a span, ``max_gap`` foreign words are allowed, or as many as the
    notice has if that is more, so that an added clause does not break it.
    """

    def __init__(self, notices: dict[str, list[str]], phrases: dict[str, str],
                 min_run: int = 4, min_coverage: float = 0.8, max_gap: int = 10):
        self.min_run, self.min_coverage, self.max_gap = min_run, min_coverage, max_gap
        self.states = [_State()]
        self.notices = [(label, alnum_words(t.encode())) for label, texts in notices.items() for t in texts]
        for number, (_, words) in enumerate(self.notices):
            self._add(words, number)
        phrase_words = [(alnum_words(p.encode()), label) for p, label in phrases.items()]
        for words, _ in phrase_words:
            self._add(words, None)
        for s in sorted(self.states[1:], key=lambda s: -s.length):
            for notice, end in s.ends.items():
                up = self.states[s.link].ends
                up[notice] = min(end, up.get(notice, end))
        self.phrases: dict[int, list[tuple[int, str]]] = {}
        own = {}
        for words, label in phrase_words:
            at = 0
            for w in words:
                at = self.states[at].next[w]
            own.setdefault(at, []).append((len(words), label))
        for number in range(1, len(self.states)):  # phrases that are suffixes of what a state stands for
            up, found = number, []
            while up > 0:
                found += own.get(up, [])
                up = self.states[up].link
            if found:
                self.phrases[number] = found

    def _add(self, words: list[bytes], notice: int | None) -> None:
        states, last = self.states, 0
        for i, w in enumerate(words):
            last = self._extend(last, w)
            if notice is not None:
                states[last].ends.setdefault(notice, i)

    def _extend(self, last: int, w: bytes) -> int:
        states = self.states
        if w in states[last].next:
            q = states[last].next[w]
            return q if states[q].length == states[last].length + 1 else self._split(last, w, q)
        states.append(_State(states[last].length + 1))
        new, p = len(states) - 1, last
        while p >= 0 and w not in states[p].next:
            states[p].next[w] = new
            p = states[p].link
        if p < 0:
            states[new].link = 0
        else:
            q = states[p].next[w]
            states[new].link = q if states[q].length == states[p].length + 1 else self._split(p, w, q)
        return new

    def _split(self, p: int, w: bytes, q: int) -> int:
        states = self.states
        old = states[q]
        states.append(_State(states[p].length + 1, old.link, dict(old.next), dict(old.ends)))
        old.link = copy = len(states) - 1
        while p >= 0 and states[p].next.get(w) == q:
            states[p].next[w] = copy
            p = states[p].link
        return copy

    def runs(self, words: list[bytes]) -> tuple[list[tuple[int, int, int]], list[tuple[int, str]]]:
        """Maximal runs (start, length, state) of ``min_run`` words or more, and phrases (start, label)."""
        states, root, phrases = self.states, self.states[0].next, self.phrases
        runs, said = [], []
        state = length = 0
        for i, w in enumerate(words):
            if not length:
                if w in root:
                    state, length = root[w], 1
            elif w in states[state].next:
                state, length = states[state].next[w], length + 1
            else:
                if length >= self.min_run:
                    runs.append((i - length, length, state))
                while state and w not in states[state].next:
                    state = states[state].link
                if w in states[state].next:
                    length = states[state].length + 1
                    state = states[state].next[w]
                else:
                    state = length = 0
            if length and state in phrases:
                said += [(i + 1 - n, label) for n, label in phrases[state] if n <= length]
        if length >= self.min_run:
            runs.append((len(words) - length, length, state))
        return runs, said

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, float, list[tuple[int, int]]]]:
        """Chains runs that follow each other in a text and in a notice: (label, coverage, covered word ranges)."""
        found = []
        open_chains: dict[int, tuple[int, list[tuple[int, int]], int]] = {}  # words covered, ranges, place in the notice
        for start, length, state in runs:
            for notice, end in self.states[state].ends.items():
                at, chain = end + 1 - length, open_chains.get(notice)
                if chain:
                    covered, ranges, place = chain
                    stop = ranges[-1][1]
                    over = max(stop - start, place - at, 0)
                    # A chain that would cost the run more words than it has is better left.
                    if over < length and over <= covered and at + length > place and start - stop <= max(
                            self.max_gap, len(self.notices[notice][1])):
                        ranges.append((max(start, stop), start + length))
                        open_chains[notice] = covered + length - over, ranges, at + length
                        continue
                    found.append((notice, *chain[:2]))
                open_chains[notice] = length, [(start, start + length)], at + length
        found += [(notice, *chain[:2]) for notice, chain in open_chains.items()]
        return [(self.notices[n][0], min(1.0, covered / len(self.notices[n][1])), ranges)
                for n, covered, ranges in found]

    def best(self, spans: list[tuple[str, float, list[tuple[int, int]]]]) -> list[tuple[str, int, int, float]]:
        """Spans that cover enough of a notice, as (label, start, stop, coverage).

        Notices share wording, so a span goes if most of its words belong to one that covers more.
        """
        kept, taken = [], set()
        enough = [(label, coverage, ranges, {i for r in ranges for i in range(*r)})
                  for label, coverage, ranges in spans if coverage >= self.min_coverage]
        for label, coverage, ranges, words in sorted(enough, key=lambda s: (-len(s[3]), -s[1], s[0], s[2])):
            if 2 * len(words & taken) <= len(words):
                kept.append((label, ranges[0][0], ranges[-1][1], coverage))
                taken |= words
        return sorted(kept)

    def scan(self, text: bytes) -> dict:
        """What the text says about licences, as one record of ``FOUND``."""
        words = alnum_words(text)
        runs, said = self.runs(words)
        spans = self.spans(runs) if runs else []
        kept = self.best(spans)
        by_phrase = sorted({label for _, label in said})
        starts = [start for start, _ in said]
        return {"n_words": len(words), "n_phrases": len(said),
                "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                "phrase_labels": by_phrase, "labels": sorted({*by_phrase, *(s[0] for s in kept)}),
                "score": 1.0 if said else max((s[1] for s in spans), default=0.0),
                "spans": [dict(zip(("label", "start", "stop", "coverage"), s)) for s in kept]}


@lru_cache(maxsize=1)
def default_automaton() -> LicenseAutomaton:
    return LicenseAutomaton(NOTICES, PHRASES)


def find_licenses(text: Column) -> Column:
    """Licence findings of a text column, as a struct.

    ``labels`` joins the labels of fixed phrases and of covered notices;
    ``spans`` holds the covered word ranges; ``score`` is 1 for a phrase and
    else the best share of a notice found. A null or empty text has no words,
    no labels and score 0.
    """
    return per_text(FOUND, lambda: default_automaton().scan)(text)


def license_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): labels as sorted, comma-joined text, places and score."""
    found = docs.select("doc_id", find_licenses(F.col("text")).alias("found"))
    return found.select(
        "doc_id", "found.n_words", F.col("found.n_phrases").alias("n_base"),
        "found.first_word", "found.last_word",
        F.array_join("found.phrase_labels", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"), "found.score", "found.spans")
