"""The back-off model against counts and probabilities worked out in plain Python."""

import math
import re
from collections import Counter

import pytest

from roadfeed.llm import backoff

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*SPACED.findall((text or "").translate(UPPER)), None]


def katz(texts):
    """log10 probability of a text under the same definition, one token at a time."""
    words = Counter(w for t in texts for w in tokens(t))
    total, order = sum(words.values()), backoff.ORDER
    framed = lambda t: [None] * (order - 1) + tokens(t)
    levels = {}
    for k in range(2, order + 1):
        runs = Counter(tuple(line[i - k + 1:i + 1]) for line in map(framed, texts) for i in range(order - 1, len(line)))
        d = backoff.discounts(Counter(runs.values()))
        after = {}
        for run, n in runs.items():
            after.setdefault(run[:-1], {})[run[-1]] = n * (d[n - 1] if n <= len(d) else 1)
        size = Counter()
        for run, n in runs.items():
            size[run[:-1]] += n
        levels[k] = after, size
    alphas = {}

    def p(word, before):
        if not before:
            return (words[word] + 1) / (total + len(words) + 1)
        after, size = levels[len(before) + 1]
        seen = after.get(before, {})
        if word in seen:
            return seen[word] / (size[before] + 1)
        if before not in alphas:
            alphas[before] = (1 - sum(seen.values()) / (size[before] + 1)) / max(
                1e-12, 1 - sum(p(w, before[1:]) for w in seen))
        return alphas[before] * p(word, before[1:])

    for before in [*levels[order][0]][:20]:  # a context's probabilities add up to one, with a word never seen
        assert sum(p(w, before) for w in [*words, "never seen"]) == pytest.approx(1)

    def score(text):
        line = framed(text)
        return sum(math.log10(p(line[i], tuple(line[i - order + 1:i]))) for i in range(order - 1, len(line)))
    return words, total, score


@pytest.mark.parametrize("frequent, group", [(1e-6, 2_000_000), (0.004, 700), (0.5, 700)])
def test_scores(spark, tiny, odd_docs, monkeypatch, frequent, group):
    monkeypatch.setattr(backoff, "FREQUENT", frequent)
    monkeypatch.setattr(backoff, "GROUP", group)
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.read.parquet(f"{tiny}/documents.parquet").selectExpr("doc_id + 1000 AS doc_id", "text").where(
            "doc_id < 1040"))
    rows = docs.collect()
    words, total, score = katz([r.text for r in rows if r.doc_id % 7 != 2])
    expected = {r.doc_id: r.text for r in rows}
    report = backoff.language_model_report(docs, docs.doc_id % 7 == 2).collect()
    assert len(report) == len(rows)
    for r in report:
        line = tokens(expected[r.doc_id])
        base = sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in line)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(line), sum(words[w] > 0 for w in line), total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score(expected[r.doc_id]))


def test_held_out_texts_are_less_surprising_than_to_single_words(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    report = backoff.language_model_report(docs, docs.doc_id % 7 == 2).where("held_out")
    better = report.selectExpr("sum(score) > sum(base_score)").first()[0]
    assert better


def test_rare_words_keep_their_contexts(spark, monkeypatch):
    monkeypatch.setattr(backoff, "FREQUENT", 0.2)
    lines = ["amber heron sings", "cobalt otter swims", "amber heron sings", "cobalt otter swims"]
    asked = ["amber heron sings", "amber heron swims"]
    docs = spark.createDataFrame([*enumerate(lines + asked)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in backoff.language_model_report(docs, docs.doc_id >= 4).collect()}
    assert score[4] > score[5] + 0.3


def test_nothing_to_learn_from(odd_docs, no_docs):
    assert backoff.language_model_report(no_docs, no_docs.doc_id > 0).collect() == []
    report = backoff.language_model_report(odd_docs, odd_docs.doc_id >= 0).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in report)
