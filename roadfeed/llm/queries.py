"""The corpus jobs: each reads its whole table under ``root`` and returns one row per document or conversation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.llm.backoff import language_model_report
from roadfeed.llm.bpe import encoding_report
from roadfeed.llm.decontaminate import contamination_report
from roadfeed.llm.infilling import infilling_report
from roadfeed.llm.language import language_report
from roadfeed.llm.licenses import license_report
from roadfeed.llm.line_quality import line_quality_report
from roadfeed.llm.near_duplicates import near_duplicates
from roadfeed.llm.prefix_counts import token_count_report
from roadfeed.llm.quality import quality_report
from roadfeed.llm.resampling import resampling_report
from roadfeed.llm.sharding import shard_report


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _fold(of: int, rest: int = 2) -> Column:
    """Documents set aside from learning: one in ``of``, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == rest


def find_document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the places of fixed phrases."""
    return license_report(_documents(spark, root))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is taken from benchmark items."""
    return contamination_report(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE tokens of every document, encoded and decoded again."""
    return encoding_report(_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language_report(_documents(spark, root), _fold(4))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    return language_model_report(_documents(spark, root), _fold(7))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, and the one of each group to keep."""
    return near_duplicates(_documents(spark, root))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and those over a context of 4,096 tokens."""
    return token_count_report(_documents(spark, root),
                              os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def judge_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(_documents(spark, root))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    return shard_report(_documents(spark, root))


def rate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from 0 to 1, learned from four fifths of the labels."""
    return line_quality_report(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"), _fold(5, 0))


def make_infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """A fill-in-the-middle example of every document, restored from its output."""
    return infilling_report(_documents(spark, root))


def draw_documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resampling_report(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
