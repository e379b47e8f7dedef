"""Reports each jam as cleared once its topic has been silent about it for a while.

A jam's messages form spells, cut where it was silent for too long. After every batch,
the spells that are still open are kept for the next one, and those that
have been silent long enough are reported, so a batch costs what it brings and what is open.
Both are written under the batch's number: a batch that is run again after a restart replaces its own report.

Time is arrival time, and its clock stands at the topic's latest message. Messages that come
late belong to spells that may have been reported; merging spells is
free of order, so reading the reports puts them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadfeed import schemas
from roadfeed.operators import messages as M
from roadfeed.operators import state
from roadfeed.sinks import files, fs
from roadfeed.streaming.microbatch import await_all, run_microbatches

SILENCE_US = 600_000_000
SPELL = ["id", "first_us", "last_us", "messages", "latest"]


def merge_spells(spells: DataFrame, silence_us: int = SILENCE_US) -> DataFrame:
    """Joins the spells of a jam that are at most ``silence_us`` apart."""
    # Windows that touch are joined.
    lasts = (F.col("last_us") - F.col("first_us") + silence_us) / F.lit(1_000_000).cast("decimal(7,0)")
    window = F.session_window(F.timestamp_micros("first_us"), F.make_interval(secs=lasts.cast("decimal(18,6)")))
    return spells.groupBy("id", window).agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("messages").alias("messages"),
        F.max("latest").alias("latest")).select(*SPELL)


def message_spells(jams: DataFrame) -> DataFrame:
    """Each jam message with a usable id as a spell of its own; ``at`` is its arrival in microseconds."""
    decoded = M.decode_jams(jams, ["partition", "offset", "at"]).where(state.usable_id())
    return decoded.select("id", F.col("at").alias("first_us"), F.col("at").alias("last_us"), F.lit(1).cast("long").alias(
        "messages"), F.struct("at", "offset", "partition", "city", "street", "delay").alias("latest"))


class ClearedJams:
    """The reports of one stream, and what it needs to carry on, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "roadfeed_cleared_jams"):
        self.spark, self.root, self.name = spark, root.rstrip("/"), name

    def _clock(self, batch_id: int) -> int | None:
        text = fs.read_text(self.spark, f"{self.root}/clock/{batch_id}")
        return int(text) if text else None

    def _written(self, kind: str) -> DataFrame:
        return files.read_stamped(self.spark, f"{self.root}/{kind}")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` callback."""
        jams = M.route_by_topic(batch, schemas.JAM_TOPIC).withColumn("at", F.unix_micros("timestamp"))
        spells, before = message_spells(jams), self._clock(batch_id - 1)
        if before is not None:
            spells = spells.union(self._written("open").where(F.col("batch") == batch_id - 1).select(*SPELL))
        clock = max((t for t in (before, jams.agg(F.max("at")).first()[0]) if t is not None), default=None)
        if clock is None:
            return
        merged = merge_spells(spells).persist()
        over = F.col("last_us") < clock - SILENCE_US
        files.write_batch(merged.where(over), f"{self.root}/cleared", self.name, batch_id)
        files.write_batch(merged.where(~over), f"{self.root}/open", self.name, batch_id)
        merged.unpersist()
        fs.write_text(self.spark, f"{self.root}/clock/{batch_id}", str(clock))
        fs.write_text(self.spark, f"{self.root}/last_batch", str(batch_id))

    def run(self, messages: DataFrame, available_now: bool = False, wait: bool = True) -> StreamingQuery:
        """Watches a stream of messages; a restart carries on after the last finished batch."""
        query = run_microbatches(messages, self.handle, f"{self.root}/_checkpoint", self.name, available_now=available_now)
        if wait:
            await_all(self.spark, [query])
        return query

    def read(self) -> DataFrame:
        """One row per spell that has been silent for long enough by now."""
        last = fs.read_text(self.spark, f"{self.root}/last_batch")
        if last is None:
            spells, clock = message_spells(self.spark.createDataFrame([], schemas.MESSAGE_SCHEMA).withColumn(
                "at", F.unix_micros("timestamp"))), 0
        else:
            spells = self._written("cleared").select(*SPELL).union(
                self._written("open").where(F.col("batch") == int(last)).select(*SPELL))
            clock = self._clock(int(last))
        return merge_spells(spells).where(F.col("last_us") < clock - SILENCE_US).select(
            "id", F.timestamp_micros("first_us").alias("first_seen"), F.timestamp_micros("last_us").alias("last_seen"),
            "messages", "latest.city", "latest.street", "latest.delay")
