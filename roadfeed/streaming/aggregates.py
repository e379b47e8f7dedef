"""Continuously maintained summaries over the message and snapshot streams.

Counting summaries are Structured Streaming aggregations in update mode:
Spark keeps one state row per group, and no watermark is set, because a
late message must still count. Each batch writes only the groups it changed.
In summaries over *current* records (the last arrival per id) a record can
move between groups, so each batch takes its records' earlier rows out of
the totals and adds the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadfeed import schemas
from roadfeed.functions import json as J
from roadfeed.functions.time import minute_start
from roadfeed.operators import joins, state
from roadfeed.operators import messages as M
from roadfeed.sinks import files
from roadfeed.streaming.microbatch import await_all, run_microbatches


def jam_counts_per_minute(messages: DataFrame) -> DataFrame:
    """Jam messages per arrival minute, and how many carry a usable id."""
    jams = M.with_id_probe(M.route_by_topic(messages, schemas.JAM_TOPIC))
    with_id = F.col("_readable") & state.usable_id("_rid")
    return jams.groupBy(minute_start(F.col("timestamp")).alias("minute_start")).agg(
        F.count("*").alias("messages"), F.count(F.when(with_id, 1)).alias("with_id"))


def incident_counts_by_type(messages: DataFrame) -> DataFrame:
    """Incident messages per incident type (null type is a group).

    Only ``type`` is read from each value; the lenient reader skips the rest.
    """
    inc = M.route_by_topic(messages, schemas.INCIDENT_TOPIC)
    only_type = T.StructType([T.StructField("type", T.StringType())])
    kind = J.lenient_record(J.binary_text("value"), only_type)["type"]
    return inc.groupBy(kind.alias("type")).agg(F.count("*").alias("sightings"))


def last_fetch_per_url(snapshots: DataFrame, primary: DataFrame) -> DataFrame:
    """Per polled URL: its region, snapshots landed and the latest fetch time."""
    tagged = joins.tag_region(snapshots, primary, schemas.UNKNOWN_REGION)
    return tagged.groupBy("url", "region").agg(
        F.count("*").alias("snapshots"), F.max("fetched_at").alias("last_fetch"))


def _totals(spark: SparkSession, path: str) -> files.KeyedTable:
    """A table of totals per ``_group``, in which the latest ``_batch`` holds."""
    return files.KeyedTable(spark, path, "_group", ("_batch",), require_usable_key=False)


def run_totals(aggregated: DataFrame, by: list[str], out: str, checkpoint: str, name: str,
               available_now: bool = False, wait: bool = True, compact_every: int = 50) -> StreamingQuery:
    """Keep a streaming aggregation, grouped by the columns ``by``, as a table that follows each batch."""
    table = _totals(aggregated.sparkSession, out)

    def write(changed: DataFrame, batch_id: int) -> None:
        stamped = changed.withColumn("_group", F.struct(*by)).withColumn("_batch", F.lit(batch_id).cast("long"))
        table.write_latest(stamped, name, batch_id)  # a batch holds each group once
        table.mark_applied(batch_id)
        table.compact_after(compact_every)

    w = aggregated.writeStream.queryName(name).outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if wait:
        await_all(aggregated.sparkSession, [q])
    return q


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current result kept by :func:`run_totals`."""
    return _totals(spark, out).read().drop("_group", "_batch")


class CityCongestion:
    """Per-city congestion over current jams, under ``root``.

    Two tables are kept: what counts of each current jam, and totals per city and severity.
    A batch looks up the earlier rows of its own jams only, and changes only the totals these touch.
    A batch that failed half-way is worked out again from the tables as it found them.
    """

    SUMS = ["jams", "with_speed", "with_length", "with_delay", "length", "delay"]

    def __init__(self, spark: SparkSession, root: str, name: str = "roadfeed_congestion_by_city",
                 compact_every: int = 50):
        self.spark, self.root, self.name, self.compact_every = spark, root.rstrip("/"), name, compact_every
        self.jams = files.KeyedTable(spark, f"{self.root}/jam_current", "id", ("offset", "partition"))
        self.totals = _totals(spark, f"{self.root}/totals")

    def _sums(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("_group").agg(*(F.sum(c).alias(c) for c in self.SUMS))

    def _counted(self, jams: DataFrame, sign: int) -> DataFrame:
        """Each jam's share in the totals, added or taken out."""
        has = lambda c: F.col(c).isNotNull().cast("long")
        shares = [F.lit(1).cast("long"), has("speedKMH"), has("length"), has("delay"),
                  *(F.coalesce(c, F.lit(0).cast("long")) for c in ("length", "delay"))]
        return jams.select(F.struct("city", "severity").alias("_group"),
                           *((sign * share).alias(c) for share, c in zip(shares, self.SUMS)))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` callback."""
        done = self.jams.progress()["last_batch"]
        if done is not None and done >= batch_id:
            return
        this = (self.name, batch_id)
        decoded = M.decode_topic(batch, schemas.JAM_TOPIC, keep=["partition", "offset"])
        arrived = self.jams.latest(decoded.select(
            "id", "partition", "offset", "city", "severity", "speedKMH", "length", "delay")).persist()
        try:
            before = self.jams.read(arrived.select("id"), this)
            after, change = arrived, self._counted(arrived, 1)
            if before is not None:
                after = self.jams.latest(arrived.unionByName(before))
                change = self._counted(after, 1).union(self._counted(before, -1))
            change, known = self._sums(change), self.totals.read(without=this)
            if known is not None:
                # A null city or severity is a group of its own, so groups are matched null-safe.
                touched = change.select(F.col("_group").alias("_touched"))
                known = known.join(touched, F.col("_group").eqNullSafe(F.col("_touched")), "left_semi")
                change = self._sums(change.unionByName(known.select("_group", *self.SUMS)))
            self.totals.write_latest(change.withColumn("_batch", F.lit(batch_id).cast("long")), *this)
            self.jams.write_latest(arrived, *this)
        finally:
            arrived.unpersist()
        for table in (self.totals, self.jams):
            table.mark_applied(batch_id)
        for table in (self.totals, self.jams):
            table.compact_after(self.compact_every)

    def run(self, messages: DataFrame, available_now: bool = False, wait: bool = True) -> StreamingQuery:
        """Follow a stream of messages; a restart carries on after the last finished batch."""
        q = run_microbatches(messages, self.handle, f"{self.root}/_checkpoint", self.name, available_now=available_now)
        if wait:
            await_all(self.spark, [q])
        return q

    def read(self) -> DataFrame:
        """One row per city, as :func:`roadfeed.operators.explore.congestion_by_city` states it."""
        known = lambda c: F.when(F.sum(f"with_{c}") > 0, F.sum(c)).alias(f"total_{c}")
        return self.totals.read().where("jams > 0").groupBy(F.col("_group.city").alias("city")).agg(
            F.sum("jams").alias("jams"), F.sum("with_speed").alias("jams_with_speed"), known("length"), known("delay"),
            F.max("_group.severity").alias("max_severity"))


def _first_copies(spark: SparkSession, root: str) -> files.KeyedTable:
    """The first arrival (least offset, then partition) of each distinct message, keyed by ``_copy``."""
    return files.KeyedTable(spark, f"{root}/first_copies", "_copy",
                            (-F.col("offset"), -F.col("partition")), require_usable_key=False)


def run_dedup(spark: SparkSession, messages_stream: DataFrame, root: str,
              name: str = "roadfeed_dedup_messages", available_now: bool = False,
              wait: bool = True, compact_every: int = 50) -> StreamingQuery:
    """Keep the first arrival of each distinct (topic, key, value).

    Copies are told by digests of key and value. Merging is order-free, so batch
    boundaries and replays do not change the result.
    """
    table = _first_copies(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        copy = F.struct("topic", F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value"))
        table.merge(batch.withColumn("_copy", copy), name, batch_id)
        table.mark_applied(batch_id)
        table.compact_after(compact_every)

    q = run_microbatches(messages_stream, handle, f"{root}/_checkpoint", name,
                         available_now=available_now)
    if wait:
        await_all(spark, [q])
    return q


def read_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The messages kept by :func:`run_dedup`."""
    return _first_copies(spark, root).read().drop("_copy")
