"""Odd catalogue URLs, sightings past a pole, silent batches, and writers that start again after compaction."""

import pytest
from pyspark.sql import functions as F

from roadfeed.cli import JOBS
from roadfeed.plans import current, spatial
from roadfeed.sinks import fs
from roadfeed.sinks.files import HistoryTable, KeyedTable
from roadfeed.sources.tables import read_table

# Made-up URLs and rows for the tests.
URL = "https://feed.example/x y?top={}&bottom=-5.5&env=row"


def _tables(spark, tiny, root, **changed):
    for name in ("region_urls", "snapshots", "messages", "incident_log", "jam_log"):
        changed.get(name, read_table(spark, tiny, name).limit(0)).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def empty_root(spark, tiny, tmp_path_factory):
    return _tables(spark, tiny, tmp_path_factory.mktemp("empty"))


def test_delay_estimate_without_known_delays(spark, tiny, tmp_path):
    jams = read_table(spark, tiny, "jam_log").withColumn("delay", F.lit(None).cast("long"))
    root = _tables(spark, tiny, tmp_path, jam_log=jams, messages=read_table(spark, tiny, "messages").where("topic = 'x'"))
    rows = current.jam_delay_estimate(spark, root).collect()
    assert rows and all(r.predicted_delay == 0 for r in rows)


def test_current_state_reads_only_its_columns(spark, tiny):
    plan = current.delay_histogram(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<offset:bigint,delay:bigint,id:string>" in plan or (
        "street" not in plan and "updateMillis" not in plan)


def test_compacted_history_keeps_every_row(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path / "h"))
    rows = lambda *r: spark.createDataFrame(list(r), "id string, offset long")
    assert table.read() is None
    table.append(rows(("x", 1), ("x", 2), (None, 3)), "a", 7)
    table.append(rows(("x", 4)), "a", 8)
    for _ in range(2):
        table.compact()
        assert table.read().count() == 4
    table.append(rows(("y", 5)), "a", 0)  # numbered below what is compacted
    table.append(rows(("x", 4)), "a", 8)  # a replay
    assert table.read().count() == 5
    table.compact()
    assert sorted(r.offset for r in table.read().collect()) == [1, 2, 3, 4, 5]
    for n in range(6, 30):
        table.append(rows(("z", n)), "a", n + 10)
        table.compact()
    assert sorted(r.offset for r in table.read().collect()) == list(range(1, 30))
    assert len([p for p in (tmp_path / "h").iterdir() if p.is_dir()]) <= 2 * HistoryTable.PARTS


@pytest.mark.parametrize("kind", [HistoryTable, KeyedTable])
def test_interrupted_compaction_blocks_nothing(spark, tmp_path, kind, monkeypatch):
    rows = lambda *r: spark.createDataFrame(list(r), "id string, offset long")
    table = kind(spark, str(tmp_path / "t"))
    add = table.append if kind is HistoryTable else table.merge
    add(rows(("x", 1), ("y", 2)), "a", 0)

    def stop(*_):
        raise IOError("stopped after the rows were written")

    for _ in range(2):
        with monkeypatch.context() as m:
            m.setattr(fs, "write_text", stop)
            with pytest.raises(IOError):
                table.compact()
        assert sorted(r.offset for r in table.read().collect()) == [1, 2]
    add(rows(("z", 3)), "a", 1)
    table.compact()
    assert sorted(r.offset for r in kind(spark, str(tmp_path / "t")).read().collect()) == [1, 2, 3]


def test_hotspot_days_add_up(spark, sf001):
    days = spatial.incident_hotspot_trends(spark, sf001).groupBy("anchor_x", "anchor_y").agg(
        F.sum("sightings").alias("dated"), F.max("incidents").alias("most"))
    whole = spatial.incident_hotspots(spark, sf001)
    rows = whole.join(days, ["anchor_x", "anchor_y"], "left").collect()
    assert rows and len(rows) == whole.count()
    assert all((r.dated or 0) <= r.sightings and (r.most or 0) <= r.incidents for r in rows)
    undated = read_table(spark, sf001, "incident_log").where("timestamp IS NULL AND location IS NOT NULL").count()
    assert sum(r.sightings - (r.dated or 0) for r in rows) <= undated


def test_updates_after_compaction_win_whoever_writes_them(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    rows = lambda *r: spark.createDataFrame(list(r), "id string, offset long")
    table.merge(rows(), "a", 0)
    assert table.read().collect() == []
    table.merge(rows(("x", 1), ("y", 2)), "a", 7)
    table.compact()
    table.merge(rows(("x", 9), ("z", 3)), "b", 0)
    assert sorted(map(tuple, table.read().collect())) == [("x", 9), ("y", 2), ("z", 3)]
    table.compact()
    assert table.read().count() == 3
