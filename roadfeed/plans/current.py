"""Current state from the history logs, and the questions asked of it.

Current state is the last arrival per usable id (greatest offset), taken
whole; replayed copies in the logs are identical, so they need no clean-up
first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions.time import utc_day
from roadfeed.operators import explore, state
from roadfeed.sources.tables import read_table

def current_incidents_log(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current incidents with the named columns (default: all) besides id and offset; only those are read."""
    log = read_table(spark, root, "incident_log")
    return state.current_from_log(log.select("id", "offset", *columns) if columns else log)


def current_jams_log(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current jams with the named columns (default: all) besides id and offset; only those are read."""
    log = read_table(spark, root, "jam_log")
    return state.current_from_log(log.select("id", "offset", *columns) if columns else log)


def congestion_by_city(spark: SparkSession, root: str) -> DataFrame:
    """How congested each city is now, over the latest sighting of every jam."""
    jams = read_table(spark, root, "jam_log").select(
        "id", "offset", "city", "speedKMH", "length", "delay", "severity")
    return explore.congestion_by_city(state.current_from_log(jams))


def worst_current_jams(spark: SparkSession, root: str) -> DataFrame:
    """The 20 current jams with the longest delay."""
    cur = current_jams_log(spark, root, "city", "street", "delay", "length", "severity").where(F.col("delay").isNotNull())
    order = [F.col("delay").desc(), F.col("length").desc_nulls_last(), F.col("id").asc()]
    return explore.recent_records(cur, 20, order).select(
        F.col("rank").cast("int"), "id", "city", "street", "delay", "length", "severity")


def newest_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most recently published current incidents."""
    cur = current_incidents_log(spark, root, "type", "city", "street", "timestamp").where(F.col("timestamp").isNotNull())
    order = [F.col("timestamp").desc(), F.col("id").asc()]
    return explore.recent_records(cur, 20, order).select(
        F.col("rank").cast("int"), "id", "type", "city", "street", "timestamp")


def top_incident_types_per_city(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent incident types in each city among current incidents."""
    cur = current_incidents_log(spark, root, "city", "type")
    top = explore.top_terms(cur, "type", 3, per=["city"], count_name="incidents")
    return top.select("city", F.col("rank").cast("int"), "type", "incidents")


def jam_metrics_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city, summary statistics of delay and speed over current jams."""
    cur = current_jams_log(spark, root, "city", "delay", "speedKMH")
    return cur.groupBy("city").agg(
        F.count("*").alias("jams"),
        F.min("delay").alias("min_delay"), F.max("delay").alias("max_delay"),
        F.sum("delay").cast("bigint").alias("sum_delay"), F.avg("delay").alias("mean_delay"),
        F.percentile("speedKMH", 0.5).alias("median_speed"),
        F.percentile("speedKMH", 0.9).alias("p90_speed"))


def jam_profile_by_road_type(spark: SparkSession, root: str) -> DataFrame:
    """Per road type: current jams, mean length, speed and delay, closed roads."""
    cur = current_jams_log(spark, root, "roadType", "length", "speedKMH", "delay")
    return cur.groupBy("roadType").agg(
        F.count("*").alias("jams"), F.avg("length").alias("mean_length"),
        F.avg("speedKMH").alias("mean_speed"), F.avg("delay").alias("mean_delay"),
        F.count(F.when(F.col("delay") == -1, 1)).alias("closed"))


def delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Current jam delays in one-minute buckets; closed roads (-1) land in -60."""
    cur = current_jams_log(spark, root, "delay")
    return explore.histogram(cur, "delay", 60, "bucket_start", count_name="jams")


def daily_incidents_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC publication day and type, how many current incidents were published."""
    cur = current_incidents_log(spark, root, "type", "timestamp").where(F.col("timestamp").isNotNull())
    return cur.groupBy(utc_day(F.col("timestamp")).alias("day"), "type") \
        .agg(F.count("*").alias("incidents"))


def city_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents and accidents beside current jams and total delay, per city.

    Both sides are reduced to one row per city before the join, so the join
    moves only a handful of rows per city; null city joins null city.
    """
    inc = current_incidents_log(spark, root, "city", "type").groupBy("city").agg(
        F.count("*").alias("incidents"),
        F.count(F.when(F.col("type") == "ACCIDENT", 1)).alias("accidents"))
    jam = current_jams_log(spark, root, "city", "delay").groupBy("city").agg(
        F.count("*").alias("jams"), F.sum("delay").cast("bigint").alias("total_delay"))
    j = inc.join(jam, inc["city"].eqNullSafe(jam["city"]), "full")
    return j.select(F.coalesce(inc["city"], jam["city"]).alias("city"),
                    F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
                    F.coalesce("accidents", F.lit(0)).cast("bigint").alias("accidents"),
                    F.coalesce("jams", F.lit(0)).cast("bigint").alias("jams"),
                    "total_delay")


def incidents_on_jammed_streets(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents paired with current jams on the same street of the same city.

    An equi-join on (city, street); empty streets never match. A very busy
    street is split by AQE's skew handling rather than landing in one task.
    """
    inc = current_incidents_log(spark, root, "city", "street", "type").where(
        F.col("city").isNotNull() & F.col("street").isNotNull() & (F.col("street") != "")) \
        .select(F.col("id").alias("incident_id"), "city", "street", "type")
    jam = current_jams_log(spark, root, "city", "street", "delay", "severity").where(
        F.col("city").isNotNull() & F.col("street").isNotNull() & (F.col("street") != "")) \
        .select(F.col("id").alias("jam_id"), F.col("city").alias("j_city"),
                F.col("street").alias("j_street"), "delay", "severity")
    j = inc.join(jam, (inc["city"] == jam["j_city"]) & (inc["street"] == jam["j_street"]))
    return j.select("incident_id", "jam_id", "city", "street", "type", "delay", "severity")


def active_jams_at_end(spark: SparkSession, root: str) -> DataFrame:
    """Current jams updated within 30 minutes of the newest update in the log."""
    log = read_table(spark, root, "jam_log").select(
        "id", "offset", "city", "street", "severity", "speedKMH", "delay", "updateMillis")
    newest = log.agg(F.max("updateMillis")).first()[0]
    cur = state.current_from_log(log)
    if newest is None:
        return cur.where(F.lit(False)).select(
            "id", "city", "street", "severity", "speedKMH", "delay", "updateMillis",
            F.lit(None).cast("bigint").alias("age_ms"))
    t = F.lit(newest).cast("bigint")
    return cur.where(F.col("updateMillis") >= t - 1_800_000).select(
        "id", "city", "street", "severity", "speedKMH", "delay", "updateMillis",
        (t - F.col("updateMillis")).alias("age_ms"))


def current_jams_by_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Current jam state by the feed's update time: newest updateMillis wins,
    a null update ranks lowest, ties go to the later arrival."""
    log = read_table(spark, root, "jam_log")
    return state.latest_by_key(log, "id", ("updateMillis", "offset"))


def jam_delay_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Learn jam delay from severity, length, speed and road type; estimate it
    for every current jam. Jams whose id ends in '7' are held out of training."""
    from roadfeed.operators import model

    cur = current_jams_log(spark, root, "severity", "length", "speedKMH", "roadType", "delay")
    return model.fit_and_predict(cur, F.col("id").endswith("7"))


# DuckDB statements over the tables as views, stating what each job returns.
# Current state: per usable id the row with the greatest offset.
_CURRENT_JAMS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) AS rn
    FROM jam_log WHERE id IS NOT NULL AND id <> '') WHERE rn = 1)"""
_CURRENT_INCIDENTS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) AS rn
    FROM incident_log WHERE id IS NOT NULL AND id <> '') WHERE rn = 1)"""

WORST_CURRENT_JAMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY delay DESC, length DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, city, street, delay, length, severity
FROM {_CURRENT_JAMS} j WHERE delay IS NOT NULL
ORDER BY rank LIMIT 20
"""

NEWEST_INCIDENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id) AS INTEGER) AS rank,
       id, type, city, street, timestamp
FROM {_CURRENT_INCIDENTS} i WHERE timestamp IS NOT NULL
ORDER BY rank LIMIT 20
"""

TOP_INCIDENT_TYPES_PER_CITY_SQL = f"""
SELECT city, CAST(rank AS INTEGER) AS rank, type, incidents FROM (
  SELECT city, type, incidents,
         row_number() OVER (PARTITION BY city ORDER BY incidents DESC, type) AS rank
  FROM (SELECT city, type, count(*) AS incidents FROM {_CURRENT_INCIDENTS} i
        WHERE type IS NOT NULL GROUP BY city, type) c) r
WHERE rank <= 3
"""

JAM_METRICS_BY_CITY_SQL = f"""
SELECT city, count(*) AS jams, min(delay) AS min_delay, max(delay) AS max_delay,
       CAST(sum(delay) AS BIGINT) AS sum_delay, avg(delay) AS mean_delay,
       quantile_cont(speedKMH, 0.5) AS median_speed, quantile_cont(speedKMH, 0.9) AS p90_speed
FROM {_CURRENT_JAMS} j GROUP BY city
"""

JAM_PROFILE_BY_ROAD_TYPE_SQL = f"""
SELECT roadType, count(*) AS jams, avg(length) AS mean_length, avg(speedKMH) AS mean_speed,
       avg(delay) AS mean_delay, count(*) FILTER (WHERE delay = -1) AS closed
FROM {_CURRENT_JAMS} j GROUP BY roadType
"""

DELAY_HISTOGRAM_SQL = f"""
SELECT CAST(60 * floor(delay / 60.0) AS BIGINT) AS bucket_start, count(*) AS jams
FROM {_CURRENT_JAMS} j WHERE delay IS NOT NULL GROUP BY 1
"""

DAILY_INCIDENTS_BY_TYPE_SQL = f"""
SELECT CAST(make_timestamp(CAST(timestamp AS BIGINT) * 1000) AS DATE) AS day, type, count(*) AS incidents
FROM {_CURRENT_INCIDENTS} i WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

CITY_TRAFFIC_SUMMARY_SQL = f"""
WITH i AS (SELECT city, count(*) AS incidents, count(*) FILTER (WHERE type = 'ACCIDENT') AS accidents
           FROM {_CURRENT_INCIDENTS} x GROUP BY city),
     j AS (SELECT city, count(*) AS jams, CAST(sum(delay) AS BIGINT) AS total_delay
           FROM {_CURRENT_JAMS} y GROUP BY city)
SELECT coalesce(i.city, j.city) AS city, coalesce(incidents, 0) AS incidents,
       coalesce(accidents, 0) AS accidents, coalesce(jams, 0) AS jams, total_delay
FROM i FULL OUTER JOIN j ON i.city IS NOT DISTINCT FROM j.city
"""

INCIDENTS_ON_JAMMED_STREETS_SQL = f"""
SELECT i.id AS incident_id, j.id AS jam_id, i.city, i.street, i.type, j.delay, j.severity
FROM {_CURRENT_INCIDENTS} i JOIN {_CURRENT_JAMS} j ON i.city = j.city AND i.street = j.street
WHERE i.street <> ''
"""

ACTIVE_JAMS_AT_END_SQL = f"""
SELECT id, city, street, severity, speedKMH, delay, updateMillis,
       (SELECT max(updateMillis) FROM jam_log) - updateMillis AS age_ms
FROM {_CURRENT_JAMS} j
WHERE updateMillis >= (SELECT max(updateMillis) FROM jam_log) - 1800000
"""

CURRENT_JAMS_BY_EVENT_TIME_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updateMillis DESC NULLS LAST, "offset" DESC) AS rn
  FROM jam_log WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
"""

CURRENT_JAMS_FROM_LOG_SQL = f"SELECT * EXCLUDE (rn) FROM {_CURRENT_JAMS} j"
CURRENT_INCIDENTS_FROM_LOG_SQL = f"SELECT * EXCLUDE (rn) FROM {_CURRENT_INCIDENTS} i"

CONGESTION_BY_CITY_SQL = f"""
SELECT city, count(*) AS jams, count(speedKMH) AS jams_with_speed,
       CAST(sum(length) AS BIGINT) AS total_length, CAST(sum(delay) AS BIGINT) AS total_delay,
       max(severity) AS max_severity
FROM {_CURRENT_JAMS} j GROUP BY city
"""
