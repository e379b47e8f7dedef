"""Line quality, fill-in-the-middle examples and importance resampling against plain Python."""

import hashlib
import itertools
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadfeed.llm import infilling, line_quality, queries, resampling

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("text", [
    "", "plain", "é", "aé" * 5000, "日本語" * 3000 + "a" * 5000 + "é" * 700, "x" * 70_000 + "é", "🙂a" * 600_000])
def test_boundary_index_gives_every_offset(text):
    index, raw = infilling.BoundaryIndex(text.encode()), text.encode()
    assert index.n == len(text)
    places = range(len(text) + 1) if len(text) < 20_000 else (*range(0, len(text), 9973), len(text))
    sizes = np.concatenate([[0], np.cumsum([len(c.encode()) for c in text])]) if text else [0]
    assert [index.offset(k) for k in places] == [sizes[k] for k in places]
    assert index.offset(len(text)) == len(raw)


def example(doc_id, text):
    """The expected row, from slices of the text."""
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    i, j = sorted((a % (n + 1), b % (n + 1)))
    if not text or c % 100 >= 90 or re.search("<[PSM]>", text):
        form, out, i, j = "plain", text, None, None
    elif d % 100 < 20:
        form, out = "spm", f"<S>{text[j:]}<P>{text[:i]}<M>{text[i:j]}"
    else:
        form, out = "psm", f"<P>{text[:i]}<S>{text[j:]}<M>{text[i:j]}"
    return (doc_id, n, form, i, None if i is None else j - i, hashlib.sha256(out.encode()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest())


def test_infilling_examples(spark, tiny, odd_docs, no_docs):
    table = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    # Made up: texts that hold marks, or parts of them where a cut may fall.
    marked = spark.createDataFrame([(None, "no id"), (5001, "a <M> b"), *((5100 + k, "<P<S<M>"[:6] * 3) for k in range(
        40))], table.schema)
    docs = table.union(odd_docs.select(F.col("doc_id") + 9000, "text")).union(marked)
    found = rows_of(infilling.infilling_report(docs))
    assert found == sorted((example(r.doc_id, r.text) for r in docs.collect()), key=repr)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert infilling.infilling_report(no_docs).count() == 0


def drawn(docs, target, percent, min_words, longest=1, buckets=10_000):
    """Expected rows of the resampling report, counted one feature at a time."""
    def features(text):
        words = WORD.findall((text or "").translate(UPPER))
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = np.zeros(buckets), np.zeros(buckets)
    for counts, texts in ((s, (r.text for r in docs)), (t, (r.text for r in target))):
        for text in texts:
            for bucket in features(text):
                counts[bucket] += 1
    rows = []
    for r in docs:
        own = features(r.text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.sum() + buckets) / ((s[b] + 1) * (
            t.sum() + buckets)))) for b in own)
        h = int(hashlib.sha256(f"2024:{r.doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((r.doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    candidates = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(candidates[:percent * len(candidates) // 100], 1)}
    return sorted(((*r, ranks.get(r[0])) for r in rows), key=repr)


def test_importance_resampling(spark, tiny, odd_docs, no_docs):
    table = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    docs = table.union(odd_docs.distinct().select(F.col("doc_id") + 9000, "text"))
    target = spark.read.parquet(f"{tiny}/benchmark.parquet")
    expected = drawn(docs.collect(), target.collect(), 10, 20)
    assert rows_of(resampling.resampling_report(docs, target)) == expected
    assert sum(r[-1] is not None for r in expected) > 10
    assert resampling.resampling_report(no_docs, target).count() == 0
    assert resampling.resampling_report(docs, no_docs).where("rank IS NOT NULL").count() > 10
    assert resampling.resampling_report(docs.withColumn("doc_id", F.lit(None).cast("long")), target).count() == len(expected)


def test_features_of_several_words():
    import pyarrow as pa

    texts = ["One two, one TWO three", "", "é one", "--", "one two"]
    found = [sorted(zip(owner.tolist(), bucket.tolist())) for owner, bucket in resampling.features(
        pa.array(texts), 3, 1 << 32)]
    for n, pairs in enumerate(found, 1):
        expected = []
        for at, text in enumerate(texts):
            words = WORD.findall(text.translate(UPPER))
            expected += [(at, zlib.crc32(" ".join(words[i:i + n]).encode())) for i in range(len(words) - n + 1)]
        assert pairs == sorted(expected)


def test_line_probabilities_match_all_labellings():
    rng = np.random.default_rng(5)
    counts, lines = np.array([3, 1, 4, 2]), rng.normal(size=(10, 6))
    model = line_quality.LineModel(rng.normal(size=6), rng.normal(size=(2, 2)))
    found, at = model.good_lines(lines, counts), 0
    for n in counts:
        total, good = 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = math.exp(sum(lines[at + i] @ model.weights for i in range(n) if labels[i])
                              + sum(model.follow[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
        assert np.allclose(found[at:at + n], good / total)
        at += n


def test_fitted_model_tells_unseen_documents_apart(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = queries.rate_documents(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) >= 5
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_line_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality").union(
        spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int"))
    held_out = F.col("doc_id") % 5 == 0
    scored = line_quality.line_quality_report(odd_docs, labels, held_out)
    assert scored.count() == odd_docs.count()
    assert scored.where("score IS NULL OR score < 0 OR score > 1 OR predicted <> CAST(score >= 0.3 AS INT)").count() == 0
    assert line_quality.line_quality_report(no_docs, labels, held_out).count() == 0
    unlearned = line_quality.line_quality_report(odd_docs, labels.limit(0), held_out)
    assert {r.score for r in unlearned.collect()} == {0.5}
