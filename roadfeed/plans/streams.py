"""Streaming jobs run to completion over what has landed, then read back.

Each runs a checkpointed query with ``availableNow`` under its own run
folder and returns the final state of its output. In production the same
functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadfeed.session import work_dir
from roadfeed.sinks import audit
from roadfeed.sources import catalog
from roadfeed.sources.tables import read_table, read_topics, table_path, read_snapshots
from roadfeed.streaming import aggregates, ingest, pipeline
from roadfeed.streaming.cleared import ClearedJams
from roadfeed.streaming.microbatch import await_all


def _message_stream(spark: SparkSession, root: str, topics=None) -> DataFrame:
    source = {"path": table_path(root, "messages")}
    if topics is None:
        return read_topics(spark, source, topics=(), streaming=True)
    return read_topics(spark, source, topics=topics, streaming=True)


def replay_topics_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every retained message of the two record topics, read as a stream from
    the earliest offset and carrying on past missing ones, landed with the
    exactly-once file sink and read back."""
    out = work_dir(spark, "replay_topics_from_earliest")
    stream = read_topics(spark, {"path": table_path(root, "messages")}, streaming=True,
                         starting="earliest", fail_on_data_loss=False)
    q = stream.writeStream.format("parquet").option("path", f"{out}/messages") \
        .option("checkpointLocation", f"{out}/_checkpoint").queryName("roadfeed_replay_topics") \
        .trigger(availableNow=True).start()
    await_all(spark, [q])
    return spark.read.parquet(f"{out}/messages").select(
        "topic", "partition", "offset", "timestamp", "key", "value")


def ingest_snapshot_stream(spark: SparkSession, root: str) -> DataFrame:
    """Landed snapshot files to keyed messages, one bounded batch per trigger."""
    targets = ingest.IngestTargets(work_dir(spark, "ingest_snapshot_stream"))
    primary = catalog.primary_regions(read_table(spark, root, "region_urls"))
    ingest.ingest_snapshots(spark, table_path(root, "snapshots"), primary, targets, available_now=True)
    return ingest.read_messages(spark, targets)


def stream_topics_to_stores(spark: SparkSession, root: str) -> DataFrame:
    """Both topics from the earliest offset into history and current state; rows per store."""
    targets = pipeline.StoreTargets(work_dir(spark, "stream_topics_to_stores"))
    pipeline.run_pipeline(spark, {"path": table_path(root, "messages")}, targets, available_now=True)
    return pipeline.store_counts(spark, targets)


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of a topics-to-stores run: rows and outcome per batch, topic and sink."""
    targets = pipeline.StoreTargets(work_dir(spark, "delivery_audit"))
    pipeline.run_pipeline(spark, {"path": table_path(root, "messages")}, targets, available_now=True)
    return audit.read_audit(spark, targets.audit)


def streaming_congestion_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per-city congestion over current jams, maintained as jam messages arrive."""
    congestion = aggregates.CityCongestion(spark, work_dir(spark, "streaming_congestion_by_city"))
    congestion.run(_message_stream(spark, root, ("jams",)), available_now=True)
    return congestion.read()


def streaming_jam_counts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Jam messages per arrival minute, kept current as the topic is consumed."""
    out = work_dir(spark, "streaming_jam_counts_per_minute")
    agg = aggregates.jam_counts_per_minute(_message_stream(spark, root, ("jams",)))
    aggregates.run_totals(agg, ["minute_start"], f"{out}/result", f"{out}/_checkpoint",
                          "roadfeed_jam_counts_per_minute", available_now=True)
    return aggregates.read_totals(spark, f"{out}/result")


def streaming_incident_counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Running count of incident sightings per type."""
    out = work_dir(spark, "streaming_incident_counts_by_type")
    agg = aggregates.incident_counts_by_type(_message_stream(spark, root, ("incidents",)))
    aggregates.run_totals(agg, ["type"], f"{out}/result", f"{out}/_checkpoint",
                          "roadfeed_incident_counts_by_type", available_now=True)
    return aggregates.read_totals(spark, f"{out}/result")


def streaming_dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """The first arrival of each distinct message, all topics kept."""
    out = work_dir(spark, "streaming_dedup_messages")
    aggregates.run_dedup(spark, _message_stream(spark, root), out, available_now=True)
    return aggregates.read_dedup(spark, out).select(
        "topic", "partition", "offset", "timestamp", "key", "value")


def streaming_last_fetch_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Feed freshness per polled URL: region, snapshots landed, latest fetch."""
    out = work_dir(spark, "streaming_last_fetch_per_region")
    primary = catalog.primary_regions(read_table(spark, root, "region_urls"))
    # Each batch costs the catalogue and a task per state partition, so batches follow volume, not files.
    snaps = read_snapshots(spark, table_path(root, "snapshots"), streaming=True)
    agg = aggregates.last_fetch_per_url(snaps, primary)
    aggregates.run_totals(agg, ["url", "region"], f"{out}/result", f"{out}/_checkpoint",
                          "roadfeed_last_fetch_per_region", available_now=True)
    return aggregates.read_totals(spark, f"{out}/result").select(
        "url", "region", "snapshots", "last_fetch")


def streaming_cleared_jams(spark: SparkSession, root: str) -> DataFrame:
    """Jams that no message has arrived about for ten minutes, reported as the topic is consumed."""
    cleared = ClearedJams(spark, work_dir(spark, "streaming_cleared_jams"))
    cleared.run(_message_stream(spark, root, ("jams",)), available_now=True)
    return cleared.read()
