"""From raw documents to training tokens, in stages.

``documents`` (doc_id, text, lang, ...) pass language identification, quality
rules, near-duplicate removal and decontamination against ``benchmark``; what
is left is encoded. Every stage is written as Parquet under the folder named
by ``spark.checkpoint.dir`` and read again, so a lost executor costs at most one stage.
The first stage gives each row a ``row_id``, by which later ones drop rows: a ``doc_id`` can
be missing or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.llm.bpe import encode_text
from roadfeed.llm.decontaminate import contamination, is_contaminated
from roadfeed.llm.language import UNKNOWN, detect_language, train
from roadfeed.llm.near_duplicates import near_duplicates
from roadfeed.llm.quality import order_rules, passes
from roadfeed.session import work_dir

MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter and those whose language stays open."""
    found = detect_language(docs, docs["text"], train(docs))
    known = docs.where((found["lang"] != UNKNOWN) & (found["score"] >= MIN_LANGUAGE_SCORE))
    return known.withColumn("row_id", F.monotonically_increasing_id())


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that any quality rule rejects."""
    return docs.where(passes(docs["text"], order_rules(docs)))


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts with their row's own id in place of the document's."""
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not in ``rejected``, which comes from ``_by_row``."""
    return docs.join(rejected.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    copies = near_duplicates(_by_row(docs), size=5, percent=80).where("NOT kept")
    return _without(docs, copies)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share a twentieth of their words or more with benchmark windows."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, contamination(_by_row(docs), benchmark).where(is_contaminated()))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = docs.select("doc_id", encode_text(docs["text"], vocabulary).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir`` and returns the encoded ones."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
