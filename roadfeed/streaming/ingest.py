"""Snapshots to messages as they land.

Each micro-batch of landed snapshot files is tagged with its region, parsed,
and turned into keyed incident and jam messages, landed in a folder
partitioned by topic beside their arrival order (fetch time, URL, position).
Bad bodies and elements go to a quarantine with a reason. The catalogue is
broadcast and every step is per row; only a batch of few files is spread over
the cores before it is parsed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadfeed import schemas
from roadfeed.operators import feed, joins
from roadfeed.sinks import connectors, files
from roadfeed.sources.tables import read_snapshots, spread
from roadfeed.streaming.microbatch import Sink, await_all, fan_out, make_up, run_microbatches

KEEP = ["url", "fetched_at", "region"]
# Most files that one micro-batch takes unless a caller says otherwise.
BATCH_FILES = 100


@dataclass
class IngestTargets:
    """Output folders under one root. With ``kafka`` (``{"servers": ...}``)
    messages go to their topics on a broker instead of the messages folder;
    rejects and the audit stay in files. A broker write is at least once: a
    replayed batch sends its messages again."""

    root: str
    kafka: dict | None = None

    @property
    def outputs(self) -> str:
        return f"{self.root.rstrip('/')}/outputs"

    @property
    def audit(self) -> str:
        return f"{self.root.rstrip('/')}/_audit"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"


def ingest_handler(spark: SparkSession, primary: DataFrame, targets: IngestTargets,
                   query_id: str, on_error: str = "raise"):
    """The ``foreachBatch`` callback: messages and rejects in one write, audited.

    Both land in one folder partitioned by batch, outcome (``kind``) and
    topic, so each body of the batch is parsed once.
    """
    def outcomes(b: DataFrame) -> DataFrame:
        tagged = joins.tag_region(b, primary, schemas.UNKNOWN_REGION, checked=True)
        return feed.crawl_outputs(feed.snapshot_outcomes(feed.parse_snapshots(tagged), KEEP), KEEP)

    def sinks_of(batch_id: int) -> list[Sink]:
        def land(df: DataFrame) -> None:
            files.write_batch(df, targets.outputs, query_id, batch_id, partition_by=("kind", "topic"))

        if targets.kafka:
            return [
                Sink("kafka", "*", lambda b: outcomes(b).where(F.col("kind") == "message"),
                     lambda df: connectors.kafka_writer(df, targets.kafka["servers"]).save()),
                Sink("rejects", "*", lambda b: outcomes(b).where(F.col("kind") == "reject"), land),
            ]
        return [Sink("messages+rejects", "*", outcomes, land)]

    def handle(batch: DataFrame, batch_id: int) -> None:
        make_up(spark, query_id, sinks_of, targets.audit)
        fan_out(spark, spread(batch), query_id, batch_id, sinks_of(batch_id), targets.audit, on_error)

    make_up(spark, query_id, sinks_of, targets.audit)
    return handle


def ingest_snapshots(spark: SparkSession, snapshot_path: str, primary: DataFrame,
                     targets: IngestTargets, name: str = "roadfeed_ingest_snapshots",
                     max_files_per_trigger: int | None = BATCH_FILES, available_now: bool = False,
                     wait: bool = True, on_error: str = "raise") -> StreamingQuery:
    """Process landed snapshot files continuously into messages.

    A record still active in the feed is emitted again on every poll. The
    checkpoint makes a restart carry on with files not yet processed, and a
    replayed batch replaces its own earlier output.
    """
    stream = read_snapshots(spark, snapshot_path, streaming=True,
                            max_files_per_trigger=max_files_per_trigger)
    primary = joins.checked_broadcast(primary.select("url", "region"))
    handler = ingest_handler(spark, primary, targets, name, on_error)
    q = run_microbatches(stream, handler, targets.checkpoint, name, available_now=available_now)
    if wait:
        await_all(spark, [q])
    return q


def read_messages(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """Landed messages ``(url, fetched_at, region, topic, position, key, value)``."""
    df = files.read_batches(spark, targets.outputs).where(F.col("kind") == "message")
    return df.select("url", "fetched_at", "region", "topic", F.col("position").cast("int"), "key", "value")


def read_rejects(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """Quarantined bodies, arrays and elements with their reason."""
    df = files.read_batches(spark, targets.outputs).where(F.col("kind") == "reject")
    return df.select("url", "fetched_at", "region", "array", F.col("position").cast("int"), "reason")
