"""Batch and stream readers over landed Parquet tables and topic sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed import schemas


# Most that one micro-batch takes from a source unless a reader says otherwise.
BATCH_BYTES = 64 << 30
BATCH_OFFSETS = 50_000_000


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path the streaming file source accepts.

    The file source watches a folder; a single landed file is addressed by a
    glob that matches only that file.
    """
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan over all cores before CPU-heavy parsing.

    A scan of a few large row groups yields fewer tasks than the cluster
    has cores; round-robin redistribution then lets every core parse. A
    scan that already has enough tasks (any large input) is left as it is,
    so the extra shuffle never happens at scale.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named Parquet table from a data folder."""
    return spark.read.parquet(table_path(root, name))


def read_snapshots(spark: SparkSession, path: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed responses ``(url, fetched_at, body)``, in batch or as a stream.

    The stream form picks up new Parquet files as they land. ``max_files_per_trigger``
    bounds each micro-batch in files; without it, its bytes are bounded.
    """
    if not streaming:
        return spark.read.schema(schemas.SNAPSHOT_SCHEMA).parquet(path)
    reader = spark.readStream.schema(schemas.SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(stream_path(path))


def read_body_files(spark: SparkSession, path: str) -> DataFrame:
    """Feed responses saved as one file each: ``body``, the file's whole text, and its ``folder`` and ``file`` name.

    Small files are read together, many to a task.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    parts = F.split(F.col("_metadata.file_path"), "/")
    return text.select(F.element_at(parts, -2).alias("folder"), F.element_at(parts, -1).alias("file"),
                       F.col("value").alias("body"))


def read_topics(spark: SparkSession, source: dict, topics: tuple[str, ...] = schemas.RECORD_TOPICS,
                streaming: bool = True, starting: str = "earliest",
                fail_on_data_loss: bool = False, max_per_trigger: int | None = None) -> DataFrame:
    """Both record topics through one subscription.

    ``source`` is either ``{"kafka": {"kafka.bootstrap.servers": ...}}`` for a
    broker, or ``{"path": folder}`` for landed message files with the Kafka
    source's columns. Messages start at the earliest retained offset and
    reading carries on past offsets that are gone. Topics are matched
    exactly; the file form prunes other topics at the scan. ``max_per_trigger``
    bounds a micro-batch in messages of a broker or in files.
    """
    if "kafka" in source:
        fmt = (spark.readStream if streaming else spark.read).format("kafka")
        fmt = fmt.options(**source["kafka"]).option("subscribe", ",".join(topics))
        fmt = fmt.option("startingOffsets", starting).option("failOnDataLoss", str(fail_on_data_loss).lower())
        if streaming:
            fmt = fmt.option("maxOffsetsPerTrigger", max_per_trigger or BATCH_OFFSETS)
        df = fmt.load()
        return df.select("topic", "partition", "offset", "timestamp", "key", "value")
    path = source["path"]
    if streaming:
        reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        df = reader.option("ignoreMissingFiles", "true").parquet(stream_path(path))
    else:
        df = spark.read.schema(schemas.MESSAGE_SCHEMA).option("ignoreMissingFiles", "true").parquet(path)
    return df.where(df.topic.isin(*topics)) if topics else df
