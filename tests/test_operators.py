"""Operators on small hand-made rows, odd ones included."""

import datetime as dt
import re
import tempfile

from pyspark.sql import functions as F

from roadfeed.functions import json as J
from roadfeed.functions.time import hour_start, utc_day
from roadfeed.operators import explore, state
from roadfeed.operators import messages as M
from roadfeed.sinks.files import ensure_tables
from roadfeed.streaming.pipeline import decode_both
from tests.compare import rows_of, same_rows


def test_strict_object_accepts_only_one_object(spark):
    bodies = ['{"a": 1}', ' \t{"a": 1}\r\n', '{"a": 1} junk', '{"a": 1}{"b": 2}', '[{"a": 1}]', "5",
              "", "not json", '{"a": 1, "a": 2}', "{'a': 1}", '{"a": {"b": [1, 2]}}', None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(J.strict_json_object("body").isNotNull()).collect()]
    assert got == [True, True, False, False, False, False, False, False, True, False, True, False]


def test_typed_reads_follow_json_kinds(spark):
    body = ('{"i": 12, "f": 12.0, "h": 12.5, "s": "12", "big": 9223372036854775808, '
            '"neg": -9223372036854775808, "t": true, "n": null, "o": {"b": 1}, "u": "\\u00d1and\\u00fa"}')
    v = J.strict_json_object(F.lit(body))
    df = spark.range(1).select(v.alias("v"))
    f = J.object_fields(F.col("v"), ["i", "f", "h", "s", "big", "neg", "t", "n", "o", "u", "missing"])
    r = df.select(f.alias("f")).select(
        *[J.typed_long(F.col(f"f.{k}")).alias(f"l_{k}") for k in ("i", "f", "h", "s", "big", "neg", "t", "n")],
        *[J.typed_double(F.col(f"f.{k}")).alias(f"d_{k}") for k in ("i", "h", "s", "t")],
        *[J.typed_string(F.col(f"f.{k}")).alias(f"s_{k}") for k in ("i", "s", "t", "n", "o", "u", "missing")],
        *[J.json_text(F.col(f"f.{k}")).alias(f"j_{k}") for k in ("i", "f", "h", "n", "missing")],
    ).first().asDict()
    assert [r[f"l_{k}"] for k in ("i", "f", "h", "s", "big", "neg", "t", "n")] == \
        [12, None, None, None, None, -9223372036854775808, None, None]
    assert [r[f"d_{k}"] for k in ("i", "h", "s", "t")] == [12.0, 12.5, None, None]
    assert [r[f"s_{k}"] for k in ("i", "s", "t", "n", "o", "u", "missing")] == \
        ["12", "12", "true", None, '{"b":1}', "Ñandú", None]
    assert [r[f"j_{k}"] for k in ("i", "f", "h", "n", "missing")] == ["12", "12.0", "12.5", "null", "null"]


def test_decode_keeps_bad_messages_as_null_rows(spark):
    # Made-up message values, several of them deliberately broken.
    values = [b'{"id":7,"speedKMH":12.5,"roadType":2,"delay":-1}', b'{"id":"a","speedkmh":12,"extra":1}',
              b"not json", None, b"", b"{}", b"{'id':'q'} junk", b'{"id":"a","id":"b"}', b"[1]"]
    df = spark.createDataFrame([(0, i, "jams", v) for i, v in enumerate(values)],
                               "partition int, offset long, topic string, value binary")
    got = {r["offset"]: r for r in M.decode_jams(df).collect()}
    assert (got[0]["id"], got[0]["speedKMH"], got[0]["roadType"], got[0]["delay"]) == ("7", None, "2", -1)
    assert got[1]["speedKMH"] is None and got[1]["id"] == "a"
    assert all(got[i]["id"] is None for i in (2, 3, 4, 5, 8))
    assert got[6]["id"] == "q" and got[7]["id"] == "b"
    reasons = {r["offset"]: r["reason"] for r in M.with_failure_reason(df).collect()}
    assert reasons == {0: "bad_field", 1: None, 2: "not_object", 3: "no_value", 4: "no_value", 5: None,
                       6: None, 7: None, 8: "not_object"}
    frac = {r["offset"]: r["speedKMH"] for r in M.decode_jams(df, fractional_speed=True).collect()}
    assert frac[0] == 12.5


def test_repeated_names_keep_their_last_value(spark):
    jams = [b'{"delay":5,"delay":"x","id":"a"}', b'{"delay":"x","delay":7}', b'{"delay":5,"delay":null}',
            b'{"delay":5,"length":"x"}']
    incidents = [b'{"location":{"longitude":1,"latitude":2},"location":"x"}',
                 b'{"location":"x","location":{"longitude":1,"latitude":2}}']
    df = spark.createDataFrame([(0, i, "jams", v) for i, v in enumerate(jams)]
                               + [(1, i, "incidents", v) for i, v in enumerate(incidents)],
                               "partition int, offset long, topic string, value binary")
    got = {r["offset"]: r for r in M.decode_topic(df, "jams").collect()}
    assert [got[i]["delay"] for i in range(4)] == [None, 7, None, 5] and got[0]["id"] == "a"
    places = {r["offset"]: r["location"] for r in M.decode_topic(df, "incidents").collect()}
    assert places[0] is None and tuple(places[1]) == (1.0, 2.0)
    both = decode_both(df).where("topic = 'jams'").orderBy("offset").select("jam.delay").collect()
    assert [r["delay"] for r in both] == [None, 7, None, 5]


def test_messages_are_parsed_once_and_again_if_flagged(spark):
    df = spark.createDataFrame([(0, 0, "jams", b"{}")], "partition int, offset long, topic string, value binary")
    for decoded in (decode_both(df), M.decode_topic(df, "jams"), M.decode_topic(df, "incidents")):
        plan = decoded._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 2


def test_decoding_to_stores_is_compiled_in_short_methods(spark):
    # Longer methods than 8,000 bytes are never optimised by the JVM.
    df = spark.range(1).selectExpr("0 partition", "id offset", "'jams' topic", "cast('{}' as binary) value")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
        text = decode_both(df)._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text)]
    assert sizes and max(sizes) < 8000


def test_latest_by_key_takes_whole_rows(spark):
    rows = [("a", 1, 10, "x"), ("a", 3, None, None), ("a", 2, 30, "z"), ("", 9, 1, "e"), (None, 9, 1, "n"),
            ("b", 5, 1, "p"), ("b", 5, 1, "p")]
    df = spark.createDataFrame(rows, "id string, offset long, v long, s string")
    got = rows_of(state.latest_by_key(df))
    assert sorted(got, key=str) == sorted([("a", 3, None, None), ("b", 5, 1, "p")], key=str)
    by_v = rows_of(state.latest_by_key(df, "id", ("v", "offset")))
    assert ("a", 2, 30, "z") in by_v


def test_keyed_store_shape(spark):
    df = spark.createDataFrame(
        [(0, 1, "a", (1.0, None)), (0, 2, "b", None), (0, 3, "", (1.0, 2.0)), (0, 4, "c", (None, None))],
        "partition int, offset long, id string, location struct<longitude:double,latitude:double>")
    rows, rejects = state.keyed_store_shape(df, ["partition", "offset"])
    got = {r["id"]: r["location"] for r in rows.collect()}
    assert got == {"a": {"longitude": 1.0}, "b": None, "c": {}}
    assert [r["offset"] for r in rejects.collect()] == [3]


def test_exploration_operators(spark):
    rows = [("c1", "t1", 5, -1), ("c1", "t2", 1, 59), ("c1", "t2", 2, 60), ("c2", "t1", 3, None),
            (None, "t3", 4, -61), ("c2", None, 5, 0)]
    df = spark.createDataFrame(rows, "city string, type string, length long, delay long")
    top = rows_of(explore.top_terms(df, "type", 1, per=["city"]))
    assert sorted(top, key=str) == sorted([("c1", "t2", 2, 1), ("c2", "t1", 1, 1), (None, "t3", 1, 1)], key=str)
    hist = dict(rows_of(explore.histogram(df, "delay", 60)))
    assert hist == {-60: 1, 0: 2, 60: 1, -120: 1}
    f = rows_of(explore.filter_records(df, equals={"city": ["c1"]}, ranges={"length": (2, 5)},
                                       exists=["delay"], text={"type": "T2"}))
    assert f == [("c1", "t2", 2, 60)]
    m = explore.metrics_by(df.withColumn("id", F.col("type")), ["city"], "length")
    c1 = [r for r in m.collect() if r["city"] == "c1"][0]
    assert (c1["rows"], c1["distinct_ids"], c1["min"], c1["max"], c1["sum"], c1["median"]) == (3, 2, 1, 5, 8, 2.0)


def test_time_buckets_are_utc(spark):
    ms = int(dt.datetime(2026, 3, 2, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp() * 1000)
    r = spark.range(1).select(hour_start(F.lit(ms)).alias("h"), utc_day(F.lit(ms)).alias("d"),
                              utc_day(F.lit(-1)).alias("neg")).first()
    assert r["h"] == dt.datetime(2026, 3, 2, 23, 0)
    assert r["d"] == dt.date(2026, 3, 2)
    assert r["neg"] == dt.date(1969, 12, 31)


def test_merge_messages_keeps_repeats(spark):
    a = spark.createDataFrame([("jams", b"1")], "topic string, value binary")
    assert M.merge_messages(a, a, a).count() == 3


def test_ensure_tables_creates_once(spark):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    made = ensure_tables(spark, "roadfeed_test", location)
    again = ensure_tables(spark, "roadfeed_test", location)
    assert made == again == ["roadfeed_test.incidents", "roadfeed_test.jams"]
    assert spark.table("roadfeed_test.jams").columns[:3] == ["severity", "country", "city"]


def test_command_line_lists_every_job():
    from roadfeed import cli
    assert len(cli.JOBS) >= 70
    assert all(callable(f) for f in cli.JOBS.values())
