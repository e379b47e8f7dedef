"""Per-document operators against plain Python over the same rows."""

import hashlib
import os
import re
from collections import Counter

import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from roadfeed.llm import bpe, decontaminate, language, licenses, prefix_counts, quality, sharding
from roadfeed.llm.license_texts import NOTICES, PHRASES

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def documents(spark, tiny, odd_docs):
    """The odd rows and a whole table."""
    table = spark.read.parquet(f"{tiny}/documents.parquet")
    return odd_docs.select("doc_id", "text", "lang").unionByName(
        table.selectExpr("doc_id + 1000 AS doc_id", "text", "lang"))


def alnum(text):
    return ALNUM.findall((text or "").translate(UPPER))


def test_license_places(spark, tiny, odd_docs):
    docs = documents(spark, tiny, odd_docs)
    expected = []
    for r in docs.collect():
        words, found = alnum(r.text), []
        for phrase, label in PHRASES.items():
            p = phrase.split()
            found += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
        expected.append((r.doc_id, len(words), len(found), min((i for i, _ in found), default=None),
                         max((i for i, _ in found), default=None), ",".join(sorted({x for _, x in found}))))
    report = licenses.license_report(docs)
    assert rows_of(report.drop("labels", "score", "spans")) == sorted(expected, key=repr)
    assert report.where("score < 0 OR score > 1 OR NOT (n_base = 0 OR labels LIKE '%' || base_labels || '%')"
                        ).count() == 0


def test_license_notices_are_found_and_plain_text_is_not():
    automaton = licenses.default_automaton()
    for label, texts in NOTICES.items():
        for text in texts:
            found = automaton.scan(f"some words first {text} and some after".encode())
            assert label in found["labels"]
            # One word changed in a long notice leaves most of it covered.
            if len(text.split()) > 30:
                assert label in automaton.scan(text.replace(" and ", " und ", 1).encode())["labels"]
    assert automaton.scan(b"You may use the software for any purpose and tell others.")["labels"] == []


def test_license_variants_get_their_own_label_only():
    automaton = licenses.default_automaton()
    for label, texts in NOTICES.items():
        for text in texts:
            assert {s["label"] for s in automaton.scan(text.encode())["spans"]} == {label}
    share_alike = "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."
    assert automaton.scan(share_alike.encode())["labels"] == ["cc-by-sa"]
    # The clause on names, and one made up for the test that no notice has.
    for clause in ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                   "promote products derived from this software without specific prior written permission. ",
                   " ".join(f"clause{i}" for i in range(40)) + " "):
        at = NOTICES["bsd"][0].index("This software is provided")
        text = NOTICES["bsd"][0][:at] + clause + NOTICES["bsd"][0][at:]
        assert automaton.scan(text.encode())["labels"] == ["bsd"]


def test_matching_statistics_are_the_longest_runs():
    notices = {"x": ["a b c d a b e", "b c d f"], "y": ["c d a b c"]}
    automaton = licenses.LicenseAutomaton(notices, {"c d": "p"}, min_run=1)
    texts = [t.split() for ts in notices.values() for t in ts]
    runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    words = "a b c d a b c z d f b c d f e a".split()
    expected = []
    for stop in range(1, len(words) + 1):
        n = max((n for n in range(stop + 1) if n and tuple(words[stop - n:stop]) in runs), default=0)
        if n and (stop == len(words) or tuple(words[stop - n:stop + 1]) not in runs):
            expected.append((stop - n, n))
    found, said = automaton.runs([w.encode() for w in words])
    assert [(start, n) for start, n, _ in found] == expected
    assert said == [(2, "p"), (11, "p")]


def test_encoding_matches_the_library(spark, tiny, odd_docs, vocabularies):
    docs = documents(spark, tiny, odd_docs)
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    expected = []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        expected.append((r.doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
    assert rows_of(bpe.encoding_report(docs, path)) == sorted(expected, key=repr)
    ids = odd_docs.where("doc_id = 12").select(bpe.encode_text(odd_docs.text, path)).first()[0]
    assert library.decode(ids) == odd_docs.where("doc_id = 12").first().text


def test_token_counts_match_the_library(spark, tiny, odd_docs, vocabularies):
    docs = documents(spark, tiny, odd_docs)
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = []
    for r in docs.collect():
        n = len(library.encode(r.text or ""))
        expected.append((r.doc_id, len((r.text or "").encode()), n, n > 100))
    report = prefix_counts.token_count_report(docs, path, budget=100)
    assert rows_of(report.drop("fitting_chars")) == sorted(expected, key=repr)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in report.where("doc_id < 1000").collect():
        text, n = texts[r.doc_id], r.fitting_chars
        assert len(library.encode(text[:n])) <= 100
        assert all(len(library.encode(text[:m])) > 100 for m in range(n + 1, min(len(text), n + 20) + 1))


def test_every_prefix_is_counted_exactly(vocabularies):
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        counter = prefix_counts.PrefixCounter(f.read())
    for text in ["", " ", "Internationally  renowned\n\nwords ", "日本 ▁x ééé", "aaaaaaaaaaaa bbbb", "It's 12345!"]:
        assert counter.prefixes(text) == [len(library.encode(text[:n])) for n in range(len(text) + 1)]


def test_quality_measures(spark, tiny, odd_docs):
    docs = documents(spark, tiny, odd_docs)
    expected = []
    for r in docs.collect():
        text = r.text or ""
        words, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        expected.append((r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated),
                         len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    report = quality.quality_report(docs)
    assert rows_of(report.drop("kept")) == sorted(expected, key=repr)
    assert report.where("base_failed AND kept").count() == 0


def test_rule_order_never_changes_the_verdict(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    order = quality.order_rules(docs)
    assert sorted(order) == sorted(quality.RULES)
    one, other = (rows_of(docs.select("doc_id", quality.passes(docs.text, o))) for o in (order, order[::-1]))
    assert one == other
    labels = spark.read.parquet(f"{tiny}/labels.parquet").join(
        docs.select("doc_id", quality.passes(docs.text, order).alias("kept")), "doc_id")
    assert labels.where("quality = 0 AND kept").count() <= 0.1 * labels.where("quality = 0").count()


def test_languages_held_out(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = docs.doc_id % 4 == 2
    report = language.language_report(docs, held_out).join(docs.select("doc_id", "lang"), "doc_id")
    assert report.where("held_out AND lang = lang_pred").count() >= 0.98 * report.where("held_out").count()
    found = {r.doc_id: r for r in language.language_report(odd_docs, odd_docs.doc_id < 0).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (0, 1, 2, 3, 8))
    assert {r.lang_pred for r in found.values()} <= {"en", "fr", "und"}


def test_languages_without_labels(odd_docs):
    report = language.language_report(odd_docs, odd_docs.doc_id >= 0)
    assert {(r.lang_pred, r.score) for r in report.collect()} == {("und", 0.0)}


def leaks(text, items):
    words, hit, found = alnum(text), set(), set()
    for item, passage in items:
        p = alnum(passage)
        for i in range(max(1, len(p) - 12) if p else 0):
            w = p[i:i + 13]
            for at in range(len(words) - len(w) + 1):
                if words[at:at + len(w)] == w:
                    hit |= set(range(at, at + len(w)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_leaks(spark, tiny, odd_docs):
    docs = documents(spark, tiny, odd_docs)
    long_item = "the quick brown fox jumps over the lazy dog while seven wise owls watch from a tall old oak"
    made_up = [(-1, long_item), (-2, "one two"), (-3, "word " * 20), (-4, None), (-5, "!"), (-6, long_item),
               (-7, "Dog"), (-7, "tall old oak tree")]
    items = spark.createDataFrame(made_up, "item_id long, text string").unionByName(
        spark.read.parquet(f"{tiny}/benchmark.parquet").select("item_id", "text"))
    known = [(r.item_id, r.text) for r in items.collect()]
    expected = []
    for r in docs.collect():
        n_words, n_hit, found = leaks(r.text, known)
        expected.append((r.doc_id, n_words, n_hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(),
                         n_hit > 0 and 20 * n_hit >= n_words))
    assert rows_of(decontaminate.contamination_report(docs, items)) == sorted(expected, key=repr)


def test_benchmark_leaks_in_blocks(spark, odd_docs, monkeypatch):
    items = spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog"), (2, "one two three")],
                                  "item_id long, text string")
    whole = rows_of(decontaminate.contamination_report(odd_docs, items))
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_KEYS", 3)
    assert rows_of(decontaminate.contamination_report(odd_docs, items)) == whole


def test_benchmark_leaks_in_blocks_of_rows_without_a_fixed_order(spark, odd_docs, monkeypatch):
    items = spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog"), (2, "one two three")],
                                  "item_id long, text string")
    whole = rows_of(decontaminate.contamination_report(odd_docs, items))
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_KEYS", 3)
    chance = F.udf(lambda: int.from_bytes(os.urandom(4)), "long").asNondeterministic()
    shuffled = odd_docs.withColumn("place", chance()).orderBy("place").drop("place")
    assert rows_of(decontaminate.contamination_report(shuffled, items)) == whole


def test_shards(spark, tiny, odd_docs):
    docs = documents(spark, tiny, odd_docs)
    rows = sharding.shard_report(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    shards, of_text = {}, {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
        of_text.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    assert all(len(s) == 1 for s in of_text.values()) and set(shards) <= set(range(16))
    sizes = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(sizes) <= sum(sizes) / 16 + max(r["size"] for r in rows)


def test_cuts_are_the_best_possible():
    def best(sizes, shards):
        if shards == 1 or not sizes:
            return sum(sizes)
        return min(max(sum(sizes[:i]), best(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))

    for sizes in ([5, 1, 1, 1, 9, 2], [0, 0, 3], [1] * 8, [10, 1, 1], [], [0, 0], [3, 0, 7, 0, 0, 2, 8]):
        for shards in (1, 2, 3, 5):
            ends = sharding.smallest_cuts(sizes, shards)
            runs = [sum(sizes[a:b]) for a, b in zip([0, *ends], ends)]
            assert ends == sorted(ends) and ends[-1] == len(sizes) and len(ends) == shards
            assert max(runs) == best(sizes, shards)


def test_no_rows(no_docs, vocabularies):
    empty = no_docs.selectExpr("doc_id AS item_id", "text")
    for report in (licenses.license_report(no_docs), language.language_report(no_docs, no_docs.doc_id > 0),
                   quality.quality_report(no_docs), sharding.shard_report(no_docs),
                   decontaminate.contamination_report(no_docs, empty),
                   bpe.encoding_report(no_docs, os.path.join(vocabularies, "byte_bpe_50k.json")),
                   prefix_counts.token_count_report(no_docs, os.path.join(vocabularies, "piece_bpe_32k.model"))):
        assert report.collect() == []


def test_very_long_words_encode_as_the_library_does(vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    codec, library = bpe.ByteCodec(open(path, "rb").read()), tokenizers.Tokenizer.from_file(path)
    # Made-up words without a space, from repeated letters to a million of mixed ones.
    for word in ("a" * 5000, "abcab" * 3001, "thequickbrown" * 400, "é" * 999 + "ß" * 500):
        assert codec.encode(word).tolist() == library.encode(word, add_special_tokens=False).ids
    mixed = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(1_000_000))
    ids = codec.encode(mixed)
    assert codec.decode(ids) == mixed and len(ids) < 700_000


def test_language_counts_cover_long_texts_once():
    text = "Ab cİd é" * 40_000
    counts = language.ngram_counts(text)
    whole, language._PIECE, kept = None, 1000, language._PIECE
    try:
        whole = language.ngram_counts(text)
    finally:
        language._PIECE = kept
    assert (counts == whole).all()
    n = len(text.lower())
    assert counts.sum() == 3 * n - 3


def test_language_matches_a_dense_count(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = language.train(docs.where("doc_id % 4 <> 2"))
    rows = {r.doc_id: r for r in docs.collect()}
    report = language.language_report(docs, docs.doc_id % 4 == 2).collect()
    for r in report[:60]:
        text = rows[r.doc_id].text
        if text and any(map(str.isalpha, text)):
            total = model.log_prior + language.ngram_counts(text) @ model.log_probability.astype(float)
            assert r.lang_pred == model.languages[int(total.argmax())]
        else:
            assert (r.lang_pred, r.score) == ("und", 0)
    known = [r for r in report if r.held_out and rows[r.doc_id].lang and r.lang_pred != "und"]
    assert sum(r.lang_pred == rows[r.doc_id].lang for r in known) > 0.97 * len(known)
