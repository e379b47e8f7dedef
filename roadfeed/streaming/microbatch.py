"""Running a stream as micro-batches and fanning each batch out to its sinks."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadfeed.sinks import audit, fs


@dataclass
class Sink:
    """One write of a batch: ``write(df)`` for the rows ``select(batch)``."""

    name: str
    topic: str
    select: Callable[[DataFrame], DataFrame]
    write: Callable[[DataFrame], None]


class BatchFailed(RuntimeError):
    """Raised after every sink was tried when at least one write failed."""


def fan_out(spark: SparkSession, batch: DataFrame, query_id: str, batch_id: int,
            sinks: list[Sink], audit_path: str, on_error: str = "raise") -> None:
    """Write a batch to every sink, audit each write, and see that no failed write is lost.

    The batch is persisted once and read from memory by every sink, so the
    source is read once per batch however many sinks there are. A failing
    sink does not stop the others. With ``on_error='raise'`` the batch then
    fails and the stream retries it on restart; replaying a batch overwrites
    what it wrote before. With ``on_error='later'`` the batch is set aside for
    the sinks that missed it and the stream goes on; see :func:`make_up`.
    """
    batch = batch.persist()
    try:
        failed = _write_all(spark, batch, query_id, batch_id, sinks, audit_path)
        if failed and on_error == "later":
            batch.write.mode("overwrite").parquet(f"{audit_path}_missed/{batch_id}")
            _save_missed(spark, audit_path, {**_missed(spark, audit_path), str(batch_id): list(failed)})
        elif failed:
            raise BatchFailed(f"batch {batch_id}: {len(failed)} sink(s) failed: "
                              + "; ".join(f"{name}: {err}" for name, err in failed.items()))
    finally:
        batch.unpersist()


def _write_all(spark: SparkSession, batch: DataFrame, query_id: str, batch_id: int, sinks: list[Sink],
               audit_path: str) -> dict[str, str]:
    """Audited writes to all sinks; the errors of those that failed."""
    rows = []
    for sink in sinks:
        n, err = audit.observed_write(sink.select(batch), sink.write)
        rows.append((query_id, int(batch_id), sink.topic, sink.name, n, "failed" if err else "ok", err))
    audit.append_audit(spark, audit_path, rows)
    return {r[3]: r[6] for r in rows if r[6]}


def _missed(spark: SparkSession, audit_path: str) -> dict[str, list[str]]:
    """Names of the sinks that still lack a batch, per batch."""
    return json.loads(fs.read_text(spark, f"{audit_path}_missed/sinks.json") or "{}")


def _save_missed(spark: SparkSession, audit_path: str, missed: dict[str, list[str]]) -> None:
    fs.write_text(spark, f"{audit_path}_missed/sinks.json", json.dumps(missed))


def make_up(spark: SparkSession, query_id: str, sinks_of: Callable[[int], list[Sink]], audit_path: str) -> None:
    """Try again the writes that were set aside, oldest batch first; those that fail stay set aside."""
    missed = _missed(spark, audit_path)
    for batch_id in sorted(missed, key=int):
        batch = spark.read.parquet(f"{audit_path}_missed/{batch_id}")
        sinks = [s for s in sinks_of(int(batch_id)) if s.name in missed[batch_id]]
        failed = _write_all(spark, batch, query_id, int(batch_id), sinks, audit_path)
        missed = {**missed, batch_id: list(failed)} if failed else {k: v for k, v in missed.items() if k != batch_id}
        _save_missed(spark, audit_path, missed)


def run_microbatches(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                     checkpoint: str, name: str, available_now: bool = False,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start a named, checkpointed append stream with one callback per batch.

    The fixed checkpoint lets a restart carry on from the last committed
    batch. ``available_now`` processes what has landed, then stops.
    """
    w = stream.writeStream.queryName(name).foreachBatch(handler) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until the queries end; stop all of them on interrupt or failure.

    Earlier terminations in this session are cleared first, so only these
    queries' outcome is reported.
    """
    try:
        spark.streams.resetTerminated()
        if len(queries) > 1:
            spark.streams.awaitAnyTermination()
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
