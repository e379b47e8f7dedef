"""All stages over rows made up for the test."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("rows", [None, 0])
def test_stages(spark, odd_docs, tmp_path, rows):
    docs = odd_docs if rows is None else odd_docs.limit(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    item = "word " * 13 + "the quick brown fox jumps over the lazy dog while seven wise owls watch from a tall"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "ids", "n_tokens"]
    # Missing, short and repetitive texts go, and so do those with the benchmark's words.
    assert {r.doc_id for r in found.collect()} <= ({27} if rows is None else set())


def test_rows_with_missing_or_repeated_ids_are_judged_one_by_one(spark, tmp_path):
    # Made-up texts; ``leak`` stands for a benchmark item found in a document.
    one, clean, leak = (" ".join(f"{name}{i}" for i in range(40)) for name in ("one", "clean", "leak"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(
        [(0, None, one), (1, None, one), (2, 7, leak), (3, 7, clean), (4, 7, clean), (5, None, f"{leak} and more")],
        "row_id long, doc_id long, text string")
    unique = corpus_pipeline.remove_near_duplicates(spark, docs, str(tmp_path))
    assert {r.row_id for r in unique.collect()} == {0, 2, 3}
    left = corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path))
    assert {r.row_id for r in left.collect()} == {0, 1, 3, 4}
