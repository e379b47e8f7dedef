"""Topics to stores: every sighting to history, the latest record per id to current state.

One subscription reads both record topics; each micro-batch is read once,
split by topic, decoded, and fanned out to four sinks (incident and jam
history, incident and jam current state). Other topics go nowhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadfeed import schemas
from roadfeed.operators import messages as M
from roadfeed.operators import state
from roadfeed.operators.stages import evaluate_once
from roadfeed.sinks import connectors, files
from roadfeed.sources.tables import read_topics, spread
from roadfeed.streaming.microbatch import Sink, await_all, fan_out, make_up, run_microbatches

STORES = ("incident_history", "jam_history", "incident_current", "jam_current")
ARRIVAL = ("offset", "partition")


@dataclass
class StoreTargets:
    """Where the stores, the audit and the stream checkpoint live, under one root.

    ``search`` (``{"nodes": ..., "port": ..., "index_prefix": ...}``) also sends
    history to a search index, one document per message keyed by partition
    and offset, so a replayed batch rewrites its documents. ``keyed``
    (``{"keyspace": ...}``) also upserts current rows, in the keyed table's
    shape, into ``<keyspace>.incidents`` and ``<keyspace>.jams``. Both need
    their Spark connector on the classpath and are audited like the rest.
    """

    root: str
    search: dict | None = None
    keyed: dict | None = None

    def path(self, store: str) -> str:
        return f"{self.root.rstrip('/')}/{store}"

    @property
    def audit(self) -> str:
        return self.path("_audit")

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def current_table(spark: SparkSession, targets: StoreTargets, store: str) -> files.KeyedTable:
    return files.KeyedTable(spark, targets.path(store), "id", ARRIVAL)


def decode_both(batch: DataFrame) -> DataFrame:
    """Decode both record topics in one pass: ``incident`` / ``jam`` structs,
    each filled only for its own topic.

    One ``from_json`` with the union of both schemas reads every message
    once (fields sharing a name share a type, and each field is read on its
    own, so a bad field never affects another); the two record structs are
    then cut from it by name.
    """
    union = T.StructType(list(schemas.INCIDENT_SCHEMA.fields) + [
        f for f in schemas.JAM_SCHEMA.fields if f.name not in schemas.INCIDENT_SCHEMA.fieldNames()])
    parsed, fields = M.read_records(batch, union, ["topic", "partition", "offset"])

    def record(topic: str, schema: T.StructType) -> Column:
        return F.when(F.col("topic") == topic, F.struct(*[fields[f.name].alias(f.name) for f in schema.fields]))

    # Compiled in one piece with the parse, the two records exceed what the JVM optimises.
    return evaluate_once(parsed).select(
        "topic", "partition", "offset",
        record(schemas.INCIDENT_TOPIC, schemas.INCIDENT_SCHEMA).alias("incident"),
        record(schemas.JAM_TOPIC, schemas.JAM_SCHEMA).alias("jam"))


def store_tables(spark: SparkSession, targets: StoreTargets) -> dict[str, files.HistoryTable | files.KeyedTable]:
    """The four stores by name."""
    return {store: files.HistoryTable(spark, targets.path(store)) if store.endswith("history")
            else current_table(spark, targets, store) for store in STORES}


def store_sinks(tables: dict[str, files.HistoryTable | files.KeyedTable], targets: StoreTargets, query_id: str,
                batch_id: int, wrap=None) -> list[Sink]:
    """The writes of one batch to ``tables`` and other stores, over the output of :func:`decode_both`.
    ``wrap`` may decorate each write function."""
    wrap = wrap or (lambda name, fn: fn)
    out = []
    for topic, kind in ((schemas.INCIDENT_TOPIC, "incident"), (schemas.JAM_TOPIC, "jam")):
        def decoded(batch: DataFrame, topic=topic, kind=kind) -> DataFrame:
            return batch.where(F.col("topic") == topic).select("partition", "offset", f"{kind}.*")

        hist = f"{kind}_history"
        cur = f"{kind}_current"
        table = tables[cur]
        out.append(Sink(hist, topic, decoded, wrap(hist, lambda df, t=tables[hist]: t.append(df, query_id, batch_id))))
        # Reduced before the write, so that the audit counts the rows written.
        out.append(Sink(cur, topic, lambda batch, t=table, d=decoded: t.latest(d(batch)), wrap(
            cur, lambda df, t=table: t.write_latest(df, query_id, batch_id))))
        if targets.search:
            name = f"{kind}_search"
            index = f"{targets.search.get('index_prefix', 'roadfeed')}-{topic}"
            out.append(Sink(name, topic, decoded, wrap(name, lambda df, i=index: connectors.search_index_writer(
                df.withColumn("doc_id", F.concat_ws("-", "partition", "offset")),
                targets.search["nodes"], i, int(targets.search.get("port", 9200)), "doc_id").save())))
        if targets.keyed:
            name = f"{kind}_keyed"
            out.append(Sink(name, topic, decoded, wrap(name, lambda df, t=topic: connectors.keyed_store_writer(
                state.keyed_store_shape(state.latest_by_key(df, "id", ARRIVAL), ["partition", "offset"])[0]
                .drop("partition", "offset"), targets.keyed["keyspace"], t).save())))
    return out


def topics_to_stores_handler(spark: SparkSession, targets: StoreTargets, query_id: str,
                             on_error: str = "raise", wrap=None, compact_every: int = 50):
    """The ``foreachBatch`` callback of the topics-to-stores stream.

    The batch is spread over the cores, decoded once and kept in memory;
    the four sinks read that copy, so the source is read once per batch. Each store is
    compacted whenever ``compact_every`` batches have gathered in it.
    """
    tables = store_tables(spark, targets)

    def sinks_of(batch_id: int) -> list[Sink]:
        return store_sinks(tables, targets, query_id, batch_id, wrap)

    def handle(batch: DataFrame, batch_id: int) -> None:
        make_up(spark, query_id, sinks_of, targets.audit)
        fan_out(spark, decode_both(spread(batch)), query_id, batch_id, sinks_of(batch_id), targets.audit, on_error)
        for table in tables.values():
            if isinstance(table, files.KeyedTable):
                table.mark_applied(batch_id)
            if compact_every and table.batches_since_compaction() >= compact_every:
                table.compact()

    make_up(spark, query_id, sinks_of, targets.audit)
    return handle


def run_pipeline(spark: SparkSession, source: dict, targets: StoreTargets,
                 name: str = "roadfeed_topics_to_stores", available_now: bool = False,
                 max_per_trigger: int | None = None, on_error: str = "raise", wrap=None,
                 wait: bool = True, compact_every: int = 50) -> StreamingQuery:
    """Run the incident and jam flows from earliest offsets into the four stores.

    The query is named and its checkpoint sits at a fixed place under the
    targets, so a restart resumes after the last committed batch; a batch
    that failed is replayed, and its writes replace their earlier attempt.
    """
    stream = read_topics(spark, source, streaming=True, max_per_trigger=max_per_trigger)
    handler = topics_to_stores_handler(spark, targets, name, on_error, wrap, compact_every)
    q = run_microbatches(stream, handler, targets.checkpoint, name, available_now=available_now)
    if wait:
        await_all(spark, [q])
    return q


def store_counts(spark: SparkSession, targets: StoreTargets) -> DataFrame:
    """Rows per store: history rows as written, current rows after last-arrival-wins."""
    parts = []
    for store, table in store_tables(spark, targets).items():
        df = table.read()
        if df is None:
            parts.append(spark.createDataFrame([(store, 0)], "store string, rows bigint"))
            continue
        parts.append(df.agg(F.count("*").alias("rows")).select(F.lit(store).alias("store"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
