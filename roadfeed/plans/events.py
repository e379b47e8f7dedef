"""Which incident reports and jams belong together, in place and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed import schemas
from roadfeed.functions.time import floor_to
from roadfeed.operators import groups, intervals, sequences, state
from roadfeed.operators import messages as M
from roadfeed.session import work_dir
from roadfeed.sources.tables import read_table, spread

HALF_HOUR_MS = 1_800_000
SAME_EVENT_M, SAME_EVENT_MS = 500, HALF_HOUR_MS
KNOWN_FOR_US = 600_000_000  # how long after its last message an incident still counts
HOUR_US = 3_600_000_000


def _current(spark: SparkSession, root: str, log: str, *columns: str) -> DataFrame:
    """The last arrival per usable id of a log, with only the named columns."""
    rows = read_table(spark, root, log).select("offset", "id", *columns)
    return state.current_from_log(rows).drop("offset")


def merge_duplicate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents with the event that each describes: reports of one type, close in place and time.

    An event goes by the least id among its reports, which are connected by
    steps of at most 500 m and 30 minutes. A report that lacks its type, time or place is an event of its own.
    """
    reports = _current(spark, root, "incident_log", "type", "timestamp", "location").select(
        "id", F.col("type").alias("kind"), F.col("timestamp").alias("ms"), "location.longitude", "location.latitude")
    whole = F.lit(True)
    for c in ("kind", "ms", "longitude", "latitude"):
        whole = whole & F.col(c).isNotNull()
    placed = groups.close_groups(reports.where(whole), SAME_EVENT_M, SAME_EVENT_MS)
    alone = reports.where(~whole).select("id", F.col("id").alias("group"), F.lit(1).cast("long").alias("members"))
    return placed.union(alone).select("id", F.col("group").alias("event_id"), F.col("members").alias("reports"))


def jams_after_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Per current incident, the jams that start on its street within 30 minutes: how many, how soon, how bad."""
    incidents = _current(spark, root, "incident_log", "type", "city", "street", "timestamp")
    jams = _current(spark, root, "jam_log", "city", "street", "timestamp", "delay").where("street <> ''")
    found = intervals.with_what_follows(
        incidents, jams.withColumn("one", F.lit(1)), ["city", "street"], "timestamp", HALF_HOUR_MS,
        {"jams_after": (F.sum, "one"), "first_jam": (F.min, "timestamp"), "max_delay": (F.max, "delay")})
    return found.select("id", "type", "city", "street", "timestamp", F.coalesce("jams_after", F.lit(0)).alias(
        "jams_after"), (F.col("first_jam") - F.col("timestamp")).alias("first_jam_ms"), "max_delay")


def incident_state_at_jam(spark: SparkSession, root: str) -> DataFrame:
    """Per jam, the incidents of its city as they were known when its first message arrived.

    An incident's message holds from its arrival until the incident's next message, ten
    minutes at most. Each city's incidents are summed up along time from
    where messages begin and cease to hold, and a jam reads the sum at its moment.
    """
    messages = read_table(spark, root, "messages").withColumn("at", F.unix_micros("timestamp"))
    arrival = ["partition", "offset", "at"]
    folder = work_dir(spark, "incident_state_at_jam")
    for topic, columns in ((schemas.INCIDENT_TOPIC, ["city", "type", "nThumbsUp"]), (schemas.JAM_TOPIC, ["city", "street"])):
        decoded = M.decode_topic(spread(messages), topic, arrival)
        decoded.where(state.usable_id("id")).select("id", *arrival, *columns).write.parquet(f"{folder}/{topic}")
    # Of messages that arrive at the same moment, only the last ever holds.
    told = spark.read.parquet(f"{folder}/incidents").groupBy("id", "at").agg(
        F.max_by(F.struct("city", "type", "nThumbsUp"), F.struct("offset", "partition")).alias("known")).select(
        "id", "at", (-F.col("at")).alias("back"), "known.*")
    told.write.parquet(f"{folder}/told")
    told = sequences.previous_value(spark.read.parquet(f"{folder}/told"), "id", "back", HOUR_US, "next")
    until = F.least(F.col("at") + KNOWN_FOR_US + 1, -F.col("next"))
    accident = (F.col("type") == "ACCIDENT").cast("int")
    changes = told.where("city IS NOT NULL").select("city", F.explode(F.array(*(
        F.struct(at.alias("at"), F.lit(sign).alias("incidents"), (sign * F.coalesce(accident, F.lit(0))).alias("accidents"),
                 (sign * F.coalesce("nThumbsUp", F.lit(0))).alias("thumbs"))
        for at, sign in ((F.col("at"), 1), (until, -1))))).alias("c")).select("city", "c.*")
    jams = state.latest_by_key(spark.read.parquet(f"{folder}/jams"), "id", (
        -F.col("at"), -F.col("offset"), -F.col("partition")))
    moments = jams.where("city IS NOT NULL").select("city", "at", *(F.lit(0).alias(c) for c in (
        "incidents", "accidents", "thumbs")))
    changes.union(moments).groupBy("city", "at").agg(*(F.sum(c).alias(c) for c in (
        "incidents", "accidents", "thumbs"))).write.parquet(f"{folder}/changes")
    known = sequences.running_sums(spark.read.parquet(f"{folder}/changes"), "city", "at", {
        c: F.col(c) for c in ("incidents", "accidents", "thumbs")}, HOUR_US)
    return jams.join(known, ["city", "at"], "left").select(
        "id", F.timestamp_micros("at").alias("first_seen"), "city", "street", *(
            F.coalesce(c, F.lit(0)).alias(c) for c in ("incidents", "accidents", "thumbs")))


def streets_jammed_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a city's streets that are jammed in the same quarter-hours, and how much more often than by chance.

    A pair needs two quarter-hours, so streets that were jammed in only one are left out before pairs are formed.
    """
    rows = read_table(spark, root, "jam_log").where(
        "updateMillis IS NOT NULL AND city IS NOT NULL AND street <> ''")
    path = work_dir(spark, "streets_jammed_together")
    rows.select("city", "street", floor_to(F.col("updateMillis"), 900_000).alias("quarter")).distinct().write.parquet(path)
    jammed = spark.read.parquet(path)
    times = jammed.groupBy("city", "street").agg(F.count("*").alias("times"))
    quarters = jammed.groupBy("city").agg(F.count_distinct("quarter").alias("n"))
    often = jammed.join(times.where("times >= 2"), ["city", "street"])
    a, b = (often.select("city", "quarter", F.col("street").alias(f"street_{x}"), F.col("times").alias(f"times_{x}"))
            for x in "ab")
    pairs = a.join(b, ["city", "quarter"]).where("street_a < street_b").groupBy(
        "city", "street_a", "street_b", "times_a", "times_b").agg(F.count("*").alias("together")).where("together >= 2")
    return pairs.join(quarters, "city").select(
        "city", "street_a", "street_b", "together", "times_a", "times_b",
        (F.col("together") * F.col("n") / (F.col("times_a") * F.col("times_b"))).alias("lift"))


def jam_spread_order(spark: SparkSession, root: str) -> DataFrame:
    """Which street tends to jam within 30 minutes after which other street of its city.

    Jams are gathered per street and half hour, which keeps each list short, and
    lists meet only where their half hours touch.
    """
    jams = _current(spark, root, "jam_log", "city", "street", "timestamp").where(
        "timestamp IS NOT NULL AND city IS NOT NULL AND street <> ''")
    path = work_dir(spark, "jam_spread_order")
    jams.groupBy("city", "street", F.col("timestamp").alias("ms")).agg(F.count("*").alias("n")).withColumn(
        "slot", intervals.slot_of(F.col("ms"), HALF_HOUR_MS)).write.parquet(path)
    starts = spark.read.parquet(path)
    totals = starts.groupBy("city", F.col("street").alias("from_street")).agg(F.sum("n").alias("jams")).where("jams >= 2")
    first = starts.groupBy("city", F.col("street").alias("from_street"), "slot").agg(
        F.collect_list(F.struct("ms", "n")).alias("own"), F.max("ms").alias("last"), F.min("ms").alias("first")).join(
        totals, ["city", "from_street"])
    # A street's starts in a half hour and the next one, where the jams of that half hour may lead.
    after = starts.withColumn("slot", F.explode(F.array("slot", F.col("slot") - 1))).groupBy(
        "city", F.col("street").alias("to_street"), "slot").agg(
        F.array_sort(F.collect_list("ms")).alias("later"))
    met = first.join(after, ["city", "slot"]).where(
        (F.col("from_street") != F.col("to_street")) & (F.element_at("later", -1) > F.col("first"))
        & (F.element_at("later", 1) <= F.col("last") + HALF_HOUR_MS))
    gaps = F.filter(F.transform("own", lambda jam: F.struct(jam["n"].alias("n"), (F.array_min(F.filter(
        "later", lambda ms: ms > jam["ms"])) - jam["ms"]).alias("gap"))), lambda x: x["gap"] <= HALF_HOUR_MS)
    return met.select("city", "from_street", "to_street", "jams", F.inline(gaps)).groupBy(
        "city", "from_street", "to_street", "jams").agg(
        F.sum("n").alias("followed"), F.min("gap").alias("min_gap_ms")).where("followed >= 2").select(
        "city", "from_street", "to_street", "followed", "jams", (F.col("followed") / F.col("jams")).alias("share"),
        "min_gap_ms")


# DuckDB statements over the tables as views, stating what each job returns.
_CURRENT = """
WITH i AS (SELECT DISTINCT ON (id) * FROM incident_log WHERE id <> '' ORDER BY id, "offset" DESC),
j AS (SELECT DISTINCT ON (id) * FROM jam_log WHERE id <> '' ORDER BY id, "offset" DESC)
"""

JAMS_AFTER_INCIDENTS_SQL = _CURRENT + """
SELECT i.id, i.type, i.city, i.street, i.timestamp, count(j.id) AS jams_after,
       min(j.timestamp - i.timestamp) AS first_jam_ms, max(j.delay) AS max_delay
FROM i LEFT JOIN j ON i.city = j.city AND i.street = j.street AND i.street <> ''
    AND j.timestamp BETWEEN i.timestamp AND i.timestamp + 1800000
GROUP BY ALL
"""

STREETS_JAMMED_TOGETHER_SQL = """
WITH q AS (SELECT DISTINCT city, street, updateMillis // 900000 AS quarter FROM jam_log
           WHERE updateMillis IS NOT NULL AND city IS NOT NULL AND street <> ''),
t AS (SELECT city, street, count(*) AS times FROM q GROUP BY ALL),
n AS (SELECT city, count(DISTINCT quarter) AS n FROM q GROUP BY ALL)
SELECT a.city, a.street, b.street, count(*) AS together, any_value(ta.times), any_value(tb.times),
       count(*) * any_value(n.n) / (any_value(ta.times) * any_value(tb.times)) AS lift
FROM q a JOIN q b ON a.city = b.city AND a.quarter = b.quarter AND a.street < b.street
JOIN t ta ON ta.city = a.city AND ta.street = a.street JOIN t tb ON tb.city = b.city AND tb.street = b.street
JOIN n ON n.city = a.city GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

JAM_SPREAD_ORDER_SQL = _CURRENT + """,
s AS (SELECT * FROM j WHERE timestamp IS NOT NULL AND city IS NOT NULL AND street <> '')
SELECT a.city, a.street, b.street, count(DISTINCT a.id) AS followed, any_value(t.jams),
       count(DISTINCT a.id) / any_value(t.jams) AS share, min(b.timestamp - a.timestamp) AS min_gap_ms
FROM s a JOIN s b ON a.city = b.city AND a.street <> b.street
    AND b.timestamp > a.timestamp AND b.timestamp <= a.timestamp + 1800000
JOIN (SELECT city, street, count(*) AS jams FROM s GROUP BY ALL) t ON t.city = a.city AND t.street = a.street
GROUP BY 1, 2, 3 HAVING count(DISTINCT a.id) >= 2
"""
