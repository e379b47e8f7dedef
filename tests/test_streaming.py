"""Streams against their batch counterparts, restarts, replays and sink failures.

Inputs are the project tables re-landed by Spark as several files, so the
file source sees several micro-batches.
"""

import glob
import os
import tempfile
from collections import Counter

import pytest

from roadfeed.operators import explore, state
from roadfeed.operators.messages import decode_topic
from roadfeed.plans import  streams
from roadfeed.session import work_dir
from roadfeed.sinks import audit, files, fs
from roadfeed.sources.tables import read_table
from roadfeed.streaming import aggregates, pipeline
from tests import feed_model as fm
from tests.compare import rows_of, same_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(spark, root, table, out, parts=4, by="offset"):
    """Re-land a table as ``parts`` folders of files, in ``by`` order."""
    df = read_table(spark, root, table)
    df.repartitionByRange(parts, by).write.parquet(out)
    return out


@pytest.fixture(scope="module")
def landed(spark, sf001):
    run = scratch()
    return {"messages": land(spark, sf001, "messages", f"{run}/messages", 5),
            "snapshots": land(spark, sf001, "snapshots", f"{run}/snapshots", 4, "fetched_at")}


def counts(spark, targets):
    return {r["store"]: r["rows"] for r in pipeline.store_counts(spark, targets).collect()}


def test_jam_counts_per_minute(spark, sf001):
    expected = Counter()
    for m in fm.load(sf001, "messages"):
        if m["topic"] == "jams":
            record = fm.lenient_object(m["value"])
            minute = m["timestamp"].replace(second=0, microsecond=0)
            expected[minute, bool(record and fm.as_text(record.get("id")))] += 1
    minutes = {minute for minute, _ in expected}
    want = [(m, expected[m, True] + expected[m, False], expected[m, True]) for m in minutes]
    ok, why = same_rows(rows_of(streams.streaming_jam_counts_per_minute(spark, sf001)), want)
    assert ok, why


# Jam messages made up for the tests: (offset, value).
MADE_UP_JAMS = [
    [(0, '{"id":"a","city":"X","severity":5,"delay":-1,"length":10}'), (1, '{"id":"b","city":"X","severity":2}'),
     (2, '{"id":"c","severity":1,"delay":3}')],
    [(4, '{"id":"a","city":"Y","severity":1,"speedKMH":7}'), (5, '{"id":"c","severity":1,"delay":4}')],
    [(3, '{"id":"a","city":"X","severity":9,"delay":100}'), (6, '{"id":"d","city":"Y","length":2}'), (7, "not json")],
    [(8, '{"id":"b","city":null,"severity":2}')],
]


def made_up_batch(spark, rows):
    return spark.createDataFrame(rows, "offset long, value string").selectExpr(
        "'jams' AS topic", "0 AS partition", "offset", "timestamp_seconds(offset) AS timestamp",
        "CAST(NULL AS binary) AS key", "CAST(value AS binary) AS value")


def test_jams_that_move_leave_their_old_city(spark, monkeypatch):
    congestion = aggregates.CityCongestion(spark, scratch(), compact_every=3)
    for n, rows in enumerate(MADE_UP_JAMS):
        batch = made_up_batch(spark, rows)
        if n in (1, 2):  # the batch fails after the totals, or after both tables, were written
            broken = (congestion.jams, "write_latest") if n == 1 else (congestion.totals, "mark_applied")
            with monkeypatch.context() as m, pytest.raises(OSError):
                def fail(*_):
                    raise OSError("made up for the test")
                m.setattr(*broken, fail)
                congestion.handle(batch, n)
        congestion.handle(batch, n)
        congestion.handle(batch, n)  # a batch that is run again changes nothing
        seen = made_up_batch(spark, [r for batch in MADE_UP_JAMS[:n + 1] for r in batch])
        current = state.latest_by_key(decode_topic(seen, "jams", keep=["offset"]))
        ok, why = same_rows(rows_of(congestion.read()), rows_of(explore.congestion_by_city(current)))
        assert ok, (n, why)


def batches_of(spark, job, root):
    """How many micro-batches a streaming job takes over the tables under ``root``."""
    done = f"{work_dir(spark, job.__name__, '*')}/_checkpoint/commits/[0-9]*"
    before = fs.count(spark, done)
    job(spark, root)
    return fs.count(spark, done) - before


@pytest.fixture(scope="module")
def many_files(spark, sf001):
    """Tables whose snapshots landed as several files."""
    root = scratch()
    read_table(spark, sf001, "region_urls").write.parquet(f"{root}/region_urls.parquet")
    land(spark, sf001, "snapshots", f"{root}/snapshots.parquet", 4, "fetched_at")
    return root


def test_last_fetch_takes_many_files_at_once(spark, many_files):
    assert batches_of(spark, streams.streaming_last_fetch_per_region, many_files) == 1


def test_ingest_takes_many_files_at_once(spark, many_files):
    assert batches_of(spark, streams.ingest_snapshot_stream, many_files) == 1
