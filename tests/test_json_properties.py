"""Property tests: Spark's reading of generated JSON against Python's json module."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadfeed.functions import json as J
from roadfeed.operators import messages as M
from roadfeed.schemas import MESSAGE_SCHEMA
from tests import feed_model as fm

ints = st.integers(min_value=-(1 << 70), max_value=1 << 70)
plain_floats = st.floats(allow_nan=False, allow_infinity=False).filter(
    lambda x: x == 0 or 1e-4 <= abs(x) < 1e15)
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8)
scalars = st.one_of(st.none(), st.booleans(), ints, plain_floats, text)
leaf_values = st.one_of(st.none(), st.booleans(), st.integers(-1000, 1000), text)
values = st.one_of(scalars, st.lists(leaf_values, max_size=3),
                   st.dictionaries(st.text(max_size=3), leaf_values, max_size=3))


def body_of(value, spacing, tail):
    body = json.dumps({"x": value}, separators=(",", ":") if spacing else (", ", ": "),
                      ensure_ascii=bool(spacing))
    return body + tail


PROPS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@PROPS
@given(st.lists(st.tuples(values, st.booleans(), st.sampled_from(["", " ", "\n", " x", "}", "]", ",1"])),
                min_size=1, max_size=40))
def test_strict_parse_and_typed_reads_match_python(spark, cases):
    bodies = [body_of(v, s, t) for v, s, t in cases]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    v = J.strict_json_object("body")
    f = J.object_fields(v, ["x"])["x"]
    got = df.select("i", v.isNotNull().alias("ok"), J.typed_long(f).alias("l"), J.typed_double(f).alias("d"),
                    J.typed_string(f).alias("s")).orderBy("i").collect()
    for r, b in zip(got, bodies):
        obj = fm.strict_object(b)
        assert r["ok"] == (obj is not None), b
        if obj is None:
            continue
        x = obj["x"]
        assert r["l"] == fm.as_long(x), b
        assert r["d"] == fm.as_double(x), b
        if not isinstance(x, float) and not (isinstance(x, (list, dict)) and x):
            assert r["s"] == fm.as_text(x), b


@PROPS
@given(st.lists(st.tuples(values, st.booleans()), min_size=1, max_size=40))
def test_message_decode_matches_python(spark, cases):
    payloads = [json.dumps({"id": v, "severity": v, "speedKMH": v}, ensure_ascii=s).encode() for v, s in cases]
    df = spark.createDataFrame([(0, i, "jams", p) for i, p in enumerate(payloads)],
                               "partition int, offset long, topic string, value binary")
    got = {r["offset"]: r for r in M.decode_jams(df).collect()}
    frac = {r["offset"]: r["speedKMH"] for r in M.decode_jams(df, fractional_speed=True).collect()}
    for i, (v, _s) in enumerate(cases):
        assert got[i]["severity"] == fm.as_long(v), payloads[i]
        assert frac[i] == fm.as_double(v), payloads[i]
        if isinstance(v, (str, bool, int)) or v is None:
            assert got[i]["id"] == fm.as_text(v), payloads[i]
    reasons = {r["offset"]: r["reason"] for r in M.with_failure_reason(df).collect()}
    for i, (v, _s) in enumerate(cases):
        bad = v is not None and fm.as_long(v) is None
        assert reasons[i] == ("bad_field" if bad else None), payloads[i]


def test_last_value_of_a_repeated_name_counts(spark):
    # Made-up messages that repeat a name, with single quotes, inside location, and with other kinds of values.
    jams = {"{'delay':5,'delay':'x'}": (None, "bad_field"), '{"delay":"x","delay":7}': (7, None),
            '{"delay":5,"delay":null,"length":"q","length":3}': (None, None), '{"delay":5,"length":1.5} x': (5, "bad_field")}
    places = {'{"location":{"longitude":1,"longitude":"x","latitude":2}}': ((None, 2.0), "bad_field"),
              '{"location":{"longitude":1},"location":5}': (None, "bad_field"),
              "{'location':{'longitude':'a','longitude':3}}": ((3.0, None), None)}
    rows = [(topic, 0, i, None, None, bytearray(text, "utf-8")) for topic, texts in (("jams", jams), ("incidents", places))
            for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    found = {r.offset: r.delay for r in M.decode_topic(df, "jams").collect()}
    assert [found[i] for i in range(len(jams))] == [v for v, _ in jams.values()]
    found = {r.offset: r.location and tuple(r.location) for r in M.decode_topic(df, "incidents").collect()}
    assert [found[i] for i in range(len(places))] == [v for v, _ in places.values()]
    reasons = {(r.topic, r.offset): r.reason for r in M.with_failure_reason(df).collect()}
    assert [reasons[r[0], r[2]] for r in rows] == [why for _, why in (*jams.values(), *places.values())]
