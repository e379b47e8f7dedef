"""Questions over the whole history logs.

A replayed micro-batch leaves identical copies of its rows (same offset) in
the logs; every count here takes each offset once, by reducing to one row
per offset on just the columns a question needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions.geo import grid_cell
from roadfeed.functions.text import folded_key
from roadfeed.functions.time import hour_start
from roadfeed.operators import explore, sequences, state
from roadfeed.session import work_dir
from roadfeed.sources.tables import read_table

GRID_DEGREES = 0.01


def _log(spark: SparkSession, root: str, name: str, *cols: str, where=None) -> DataFrame:
    """One row per offset of a log, with only the named columns, filtered first."""
    return state.dedupe_log(read_table(spark, root, name), ["offset", *cols], where)


def _staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once, for steps that read it several times."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _usable(c: str = "id"):
    return F.when(state.usable_id(c), F.col(c))


def dedupe_jam_log(spark: SparkSession, root: str) -> DataFrame:
    """The jam history without replay copies: one row per offset."""
    return state.dedupe_log(read_table(spark, root, "jam_log"))


def city_hourly_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Jam sightings, distinct jams and mean delay per city and UTC hour."""
    log = _log(spark, root, "jam_log", "city", "id", "delay", "updateMillis",
               where=F.col("updateMillis").isNotNull())
    return log.groupBy("city", hour_start(F.col("updateMillis")).alias("hour_start")).agg(
        F.count("*").alias("sightings"), F.count_distinct(_usable()).alias("jams"),
        F.avg("delay").alias("mean_delay"))


def jam_time_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly jam sightings, distinct jams and mean speed by feed update time."""
    log = _log(spark, root, "jam_log", "id", "speedKMH", "updateMillis",
               where=F.col("updateMillis").isNotNull())
    return log.groupBy(hour_start(F.col("updateMillis")).alias("hour_start")).agg(
        F.count("*").alias("sightings"), F.count_distinct(_usable()).alias("jams"),
        F.avg("speedKMH").alias("mean_speed"))


def jam_speed_profile_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per road type and UTC hour of the feed update: jam sightings, distinct
    jams, median and 90th percentile speed and mean delay, to see when each
    road class slows down.

    Percentiles are exact (linear between neighbours); each task keeps one
    count per distinct speed and group, which speeds keep small.
    """
    log = _log(spark, root, "jam_log", "roadType", "id", "speedKMH", "delay", "updateMillis",
               where=F.col("updateMillis").isNotNull())
    return log.groupBy("roadType", hour_start(F.col("updateMillis")).alias("hour_start")).agg(
        F.count("*").alias("sightings"), F.count_distinct(_usable()).alias("jams"),
        F.percentile("speedKMH", 0.5).alias("median_speed"),
        F.percentile("speedKMH", 0.9).alias("p90_speed"), F.avg("delay").alias("mean_delay"))


def incident_grid(spark: SparkSession, root: str) -> DataFrame:
    """Incident sightings per 0.01-degree longitude/latitude cell."""
    lon, lat = F.col("location.longitude"), F.col("location.latitude")
    log = _log(spark, root, "incident_log", "id", "location", where=lon.isNotNull() & lat.isNotNull())
    return log.groupBy(
        grid_cell(lon, GRID_DEGREES).alias("cell_x"), grid_cell(lat, GRID_DEGREES).alias("cell_y")
    ).agg(F.count("*").alias("sightings"), F.count_distinct(_usable()).alias("incidents"))


def incident_metrics_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per incident type: sightings, distinct incidents, reliability and thumbs-up."""
    log = _log(spark, root, "incident_log", "type", "id", "reliability", "nThumbsUp", "reportRating")
    return log.groupBy("type").agg(
        F.count("*").alias("sightings"), F.count_distinct(_usable()).alias("distinct_ids"),
        F.avg("reliability").alias("mean_reliability"), F.max("nThumbsUp").alias("max_thumbs"),
        F.percentile("reportRating", 0.5).alias("median_rating"))


def incident_thumbs_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per incident, thumbs-up at the first and the last reading and the change."""
    log = _log(spark, root, "incident_log", "id", "nThumbsUp",
               where=state.usable_id("id") & F.col("nThumbsUp").isNotNull())
    agg = log.groupBy("id").agg(
        F.count("*").alias("readings"),
        F.min_by("nThumbsUp", "offset").alias("first_thumbs"),
        F.max_by("nThumbsUp", "offset").alias("last_thumbs"))
    return agg.where(F.col("readings") >= 2).withColumn(
        "growth", F.col("last_thumbs") - F.col("first_thumbs"))


def incident_confirmation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per incident type and city, how many incidents gained thumbs-up between
    their first and last reading, out of those read at least twice.

    Type and city are the incident's latest sighting's; one row per incident
    is reduced with partial aggregation before any shuffle of its rows.
    """
    log = _log(spark, root, "incident_log", "id", "type", "city", "nThumbsUp",
               where=state.usable_id("id") & F.col("nThumbsUp").isNotNull())
    per_id = log.groupBy("id").agg(
        F.count("*").alias("readings"),
        F.min_by("nThumbsUp", "offset").alias("first_thumbs"),
        F.max_by("nThumbsUp", "offset").alias("last_thumbs"),
        F.max_by(F.struct("type", "city"), "offset").alias("latest"))
    read_twice = per_id.where(F.col("readings") >= 2)
    out = read_twice.groupBy(F.col("latest.type").alias("type"), F.col("latest.city").alias("city")).agg(
        F.count("*").alias("incidents"),
        F.count(F.when(F.col("last_thumbs") > F.col("first_thumbs"), 1)).alias("confirmed"))
    return out.withColumn("rate", F.col("confirmed") / F.col("incidents"))


def jam_clearance_times(spark: SparkSession, root: str, quiet_ms: int = 3_600_000) -> DataFrame:
    """Per city and road type (of each jam's latest sighting), how long cleared
    jams lasted: count, median, 90th percentile and longest time from first to
    last update, over jams whose last update is more than an hour before the
    newest update in the log (so they are over).

    One row per jam is reduced with partial aggregation first; the
    percentiles are durations of actual jams, with a rank error of at most a
    ten-thousandth, so a group's memory stays bounded.
    """
    log = read_table(spark, root, "jam_log")
    newest = log.agg(F.max("updateMillis")).first()[0]
    rows = log.where(state.usable_id("id") & F.col("updateMillis").isNotNull()) \
        .select("id", "offset", "city", "roadType", "updateMillis")
    per_jam = rows.groupBy("id").agg(
        F.min("updateMillis").alias("first_update"), F.max("updateMillis").alias("last_update"),
        F.max_by(F.struct("city", "roadType"), "offset").alias("latest"))
    if newest is None:
        per_jam = per_jam.where(F.lit(False))
    else:
        per_jam = per_jam.where(F.col("last_update") < F.lit(newest) - quiet_ms)
    lasted = F.col("last_update") - F.col("first_update")
    return per_jam.groupBy(F.col("latest.city").alias("city"), F.col("latest.roadType").alias("roadType")).agg(
        F.count("*").alias("jams"), F.percentile_approx(lasted, 0.5, 10_000).alias("median_ms"),
        F.percentile_approx(lasted, 0.9, 10_000).alias("p90_ms"), F.max(lasted).alias("max_ms"))


def jam_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Per jam: how long and how often it was reported, speed and delay range."""
    log = _log(spark, root, "jam_log", "id", "timestamp", "updateMillis", "speedKMH", "delay", "city",
               where=state.usable_id("id"))
    agg = log.groupBy("id").agg(
        F.count("*").alias("sightings"), F.min("timestamp").alias("first_pub"),
        F.min("updateMillis").alias("first_update"), F.max("updateMillis").alias("last_update"),
        F.min("speedKMH").alias("min_speed"), F.max("speedKMH").alias("max_speed"),
        F.max("delay").alias("max_delay"), F.count_distinct("city").alias("cities"))
    return agg.select("id", "sightings", "first_pub", "first_update", "last_update",
                      (F.col("last_update") - F.col("first_pub")).alias("duration_ms"),
                      "min_speed", "max_speed", "max_delay", "cities")


def reporter_activity(spark: SparkSession, root: str) -> DataFrame:
    """The 25 reporters with the most distinct incidents."""
    log = _log(spark, root, "incident_log", "reportBy", "id", "nThumbsUp", "reliability",
               where=F.col("reportBy").isNotNull() & state.usable_id("id"))
    agg = log.groupBy("reportBy").agg(
        F.count_distinct("id").alias("incidents"), F.count("*").alias("sightings"),
        F.max("nThumbsUp").alias("max_thumbs"), F.avg("reliability").alias("mean_reliability"))
    order = [F.col("incidents").desc(), F.col("sightings").desc(), F.col("reportBy").asc()]
    top = explore.ranked(agg, order, 25)
    return top.select(F.col("rank").cast("int"), "reportBy", "incidents", "sightings",
                      "max_thumbs", "mean_reliability")


def search_incident_streets(spark: SparkSession, root: str, text: str = "ñandú") -> DataFrame:
    """Incident sightings whose street contains ``text``, ignoring case."""
    log = read_table(spark, root, "incident_log").select("offset", "id", "city", "street", "timestamp")
    return explore.filter_records(log, text={"street": text}).distinct()


def filter_jams_by_range(spark: SparkSession, root: str) -> DataFrame:
    """Severe jams of middling length that report a speed, on road types 2, 3 or 6."""
    log = read_table(spark, root, "jam_log").select(
        "offset", "id", "city", "severity", "length", "speedKMH", "roadType")
    hits = explore.filter_records(log, equals={"roadType": ["2", "3", "6"]},
                                  ranges={"severity": (4, None), "length": (1000, 5000)},
                                  exists=["speedKMH"])
    return hits.distinct()


def top_jam_streets(spark: SparkSession, root: str) -> DataFrame:
    """The ten streets with the most jam sightings."""
    log = _log(spark, root, "jam_log", "street", where=F.col("street").isNotNull())
    top = explore.top_terms(log, "street", 10, count_name="sightings")
    return top.select(F.col("rank").cast("int"), "street", "sightings")


def history_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per log and stream batch: rows, distinct messages, replay copies, blank rows."""
    out = []
    for log_name, table in (("incident", "incident_log"), ("jam", "jam_log")):
        log = read_table(spark, root, table)
        record_cols = [c for c in log.columns if c not in ("batch_id", "offset")]
        blank = ~F.greatest(*[F.col(c).isNotNull() for c in record_cols])
        per_message = log.groupBy("batch_id", "offset").agg(
            F.count("*").alias("copies"), F.max(blank.cast("int")).alias("blank"))
        out.append(per_message.groupBy("batch_id").agg(
            F.sum("copies").alias("rows"), F.count("offset").alias("messages"), F.sum("blank").alias("blank"),
            F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        ).select(F.lit(log_name).alias("log"), "batch_id", "rows", "messages",
                 (F.col("rows") - F.col("messages")).alias("copies"), "blank",
                 "min_offset", "max_offset"))
    return out[0].unionByName(out[1])


def jam_episodes(spark: SparkSession, root: str, silence_ms: int = 600_000,
                 bucket_ms: int = 3_600_000) -> DataFrame:
    """Split each jam's distinct update times into episodes at silences over ten minutes.

    Distinct (id, updateMillis) pairs are reduced first; the ordered steps
    run per (id, hour) with one summary row per (id, hour) carrying what
    crosses hours, so a jam reported very often never lands in one task.
    """
    log = read_table(spark, root, "jam_log").where(
        state.usable_id("id") & F.col("updateMillis").isNotNull()).select("id", "updateMillis").distinct()
    prev = sequences.previous_value(_staged(log, "jam_episodes"), "id", "updateMillis", bucket_ms)
    starts = F.col("prev").isNull() | (F.col("updateMillis") - F.col("prev") > silence_ms)
    numbered = sequences.running_sum(prev, "id", "updateMillis", F.when(starts, 1).otherwise(0),
                                     bucket_ms, "episode")
    return numbered.groupBy("id", F.col("episode").cast("int").alias("episode")).agg(
        F.min("updateMillis").alias("start_ms"), F.max("updateMillis").alias("end_ms"),
        F.count("*").alias("updates"))


def peak_simultaneous_jams(spark: SparkSession, root: str, bucket_ms: int = 3_600_000) -> DataFrame:
    """Per city, its jams, the most that were active at one moment, and when that was first reached.

    A jam is active from the first to the last update of each episode (see
    :func:`jam_episodes`) and belongs to the city of its latest row.
    """
    rows = read_table(spark, root, "jam_log").where(state.usable_id("id") & F.col("updateMillis").isNotNull())
    # The city stays inside a struct, so that a null city is a key like any other.
    homes = rows.groupBy("id").agg(F.max_by(F.struct("city"), "offset").alias("home"))
    changes = jam_episodes(spark, root).join(homes, "id").select("home", F.inline(F.array(
        F.struct(F.col("start_ms").alias("ms"), F.lit(1).alias("change")),
        F.struct((F.col("end_ms") + 1).alias("ms"), F.lit(-1).alias("change")))))
    changes = _staged(changes.groupBy("home", "ms").agg(F.sum("change").alias("change")), "peak_simultaneous_jams")
    active = sequences.running_sum(changes, "home", "ms", F.col("change"), bucket_ms, "active")
    peaks = active.groupBy("home").agg(F.max(F.struct("active", (-F.col("ms")).alias("earliest"))).alias("peak"))
    return homes.groupBy("home").agg(F.count("*").alias("jams")).join(peaks, "home").select(
        "home.city", "jams", F.col("peak.active").alias("peak_jams"), (-F.col("peak.earliest")).alias("peak_ms"))


def incident_change_history(spark: SparkSession, root: str, bucket_offsets: int = 100_000) -> DataFrame:
    """One row per incident and stretch of sightings over which its record stayed the same.

    Neighbouring sightings are compared by a digest of the record, so only
    ids, offsets and digests take part in the ordered steps; the record
    itself is fetched for each version's first sighting.
    """
    log = read_table(spark, root, "incident_log").where(state.usable_id("id"))
    record = [c for c in log.columns if c not in ("batch_id", "offset", "id")]
    digest = F.sha2(F.to_json(F.struct(*record), {"ignoreNullFields": "false"}), 256)
    seen = _staged(log.select("id", "offset", digest.alias("digest")).distinct(), "incident_change_history")
    seen = sequences.previous_value(seen, "id", "offset", bucket_offsets, "before", "digest")
    changed = F.when(F.col("digest").eqNullSafe(F.col("before")), 0).otherwise(1)
    versions = sequences.running_sum(seen, "id", "offset", changed, bucket_offsets, "version").groupBy(
        "id", "version").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                             F.count("*").alias("sightings"))
    first = log.select("id", F.col("offset").alias("first_offset"), *record)
    return versions.join(first, ["id", "first_offset"]).select(
        "id", "version", "first_offset", "last_offset", "sightings", *record).distinct()


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile city spellings across both logs by case, spaces and composition.

    Rows are first reduced to one count per raw city text; the Python key
    function then runs only on those distinct texts.
    """
    per_text = None
    for table in ("incident_log", "jam_log"):
        counts = _log(spark, root, table, "city", where=F.col("city").isNotNull()) \
            .groupBy("city").agg(F.count("*").alias("n"))
        per_text = counts if per_text is None else per_text.unionByName(counts)
    per_text = per_text.groupBy("city").agg(F.sum("n").alias("n"))
    keyed = per_text.withColumn("city_key", folded_key(F.col("city"))).where(F.col("city_key") != "")
    return keyed.groupBy("city_key").agg(
        F.count("*").alias("variants"), F.sum("n").cast("bigint").alias("sightings"),
        F.min_by("city", F.struct((-F.col("n")).alias("neg"), F.col("city").alias("text")))
        .alias("most_common"))


# DuckDB statements over the tables as views, stating what each job returns.
_JAMS = '(SELECT DISTINCT ON ("offset") * FROM jam_log)'
_INCIDENTS = '(SELECT DISTINCT ON ("offset") * FROM incident_log)'

DEDUPE_JAM_LOG_SQL = f"SELECT * FROM {_JAMS} j"

CITY_HOURLY_CONGESTION_SQL = f"""
SELECT city, make_timestamp((updateMillis // 3600000) * 3600000 * 1000) AS hour_start,
       count(*) AS sightings, count(DISTINCT id) FILTER (WHERE id <> '') AS jams, avg(delay) AS mean_delay
FROM {_JAMS} j WHERE updateMillis IS NOT NULL GROUP BY 1, 2
"""

JAM_TIME_SERIES_SQL = f"""
SELECT make_timestamp((updateMillis // 3600000) * 3600000 * 1000) AS hour_start,
       count(*) AS sightings, count(DISTINCT id) FILTER (WHERE id <> '') AS jams, avg(speedKMH) AS mean_speed
FROM {_JAMS} j WHERE updateMillis IS NOT NULL GROUP BY 1
"""

JAM_SPEED_PROFILE_BY_HOUR_SQL = f"""
SELECT roadType, make_timestamp((updateMillis // 3600000) * 3600000 * 1000) AS hour_start,
       count(*) AS sightings, count(DISTINCT id) FILTER (WHERE id <> '') AS jams,
       quantile_cont(speedKMH, 0.5) AS median_speed, quantile_cont(speedKMH, 0.9) AS p90_speed,
       avg(delay) AS mean_delay
FROM {_JAMS} j WHERE updateMillis IS NOT NULL GROUP BY 1, 2
"""

INCIDENT_GRID_SQL = f"""
SELECT CAST(floor(location.longitude / 0.01) AS BIGINT) AS cell_x,
       CAST(floor(location.latitude / 0.01) AS BIGINT) AS cell_y,
       count(*) AS sightings, count(DISTINCT id) FILTER (WHERE id <> '') AS incidents
FROM {_INCIDENTS} i WHERE location.longitude IS NOT NULL AND location.latitude IS NOT NULL
GROUP BY 1, 2
"""

INCIDENT_METRICS_BY_TYPE_SQL = f"""
SELECT type, count(*) AS sightings, count(DISTINCT id) FILTER (WHERE id <> '') AS distinct_ids,
       avg(reliability) AS mean_reliability, max(nThumbsUp) AS max_thumbs,
       quantile_cont(reportRating, 0.5) AS median_rating
FROM {_INCIDENTS} i GROUP BY type
"""

INCIDENT_THUMBS_GROWTH_SQL = f"""
SELECT id, count(*) AS readings, arg_min(nThumbsUp, "offset") AS first_thumbs,
       arg_max(nThumbsUp, "offset") AS last_thumbs,
       arg_max(nThumbsUp, "offset") - arg_min(nThumbsUp, "offset") AS growth
FROM {_INCIDENTS} i WHERE id IS NOT NULL AND id <> '' AND nThumbsUp IS NOT NULL
GROUP BY id HAVING count(*) >= 2
"""

INCIDENT_CONFIRMATION_RATE_SQL = f"""
WITH r AS (SELECT id, count(*) AS readings, arg_min(nThumbsUp, "offset") AS first_thumbs,
                  arg_max(nThumbsUp, "offset") AS last_thumbs,
                  arg_max({{'type': type, 'city': city}}, "offset") AS latest
           FROM {_INCIDENTS} i WHERE id IS NOT NULL AND id <> '' AND nThumbsUp IS NOT NULL GROUP BY id)
SELECT latest.type AS type, latest.city AS city, count(*) AS incidents, count(*) FILTER (WHERE last_thumbs > first_thumbs) AS confirmed,
       count(*) FILTER (WHERE last_thumbs > first_thumbs) / count(*) AS rate
FROM r WHERE readings >= 2 GROUP BY latest.type, latest.city
"""

JAM_CLEARANCE_TIMES_SQL = """
WITH j AS (SELECT id, min(updateMillis) AS first_update, max(updateMillis) AS last_update,
                  arg_max({'city': city, 'roadType': roadType}, "offset") AS latest
           FROM jam_log WHERE id IS NOT NULL AND id <> '' AND updateMillis IS NOT NULL GROUP BY id)
SELECT latest.city AS city, latest.roadType AS roadType, count(*) AS jams,
       quantile_disc(last_update - first_update, 0.5) AS median_ms,
       quantile_disc(last_update - first_update, 0.9) AS p90_ms, max(last_update - first_update) AS max_ms
FROM j WHERE last_update < (SELECT max(updateMillis) FROM jam_log) - 3600000
GROUP BY latest.city, latest.roadType
"""

JAM_LIFETIMES_SQL = f"""
SELECT id, count(*) AS sightings, min(timestamp) AS first_pub, min(updateMillis) AS first_update,
       max(updateMillis) AS last_update, max(updateMillis) - min(timestamp) AS duration_ms,
       min(speedKMH) AS min_speed, max(speedKMH) AS max_speed, max(delay) AS max_delay,
       count(DISTINCT city) AS cities
FROM {_JAMS} j WHERE id IS NOT NULL AND id <> '' GROUP BY id
"""

REPORTER_ACTIVITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, sightings DESC, reportBy) AS INTEGER) AS rank,
       reportBy, incidents, sightings, max_thumbs, mean_reliability
FROM (SELECT reportBy, count(DISTINCT id) AS incidents, count(*) AS sightings,
             max(nThumbsUp) AS max_thumbs, avg(reliability) AS mean_reliability
      FROM {_INCIDENTS} i WHERE reportBy IS NOT NULL AND id IS NOT NULL AND id <> ''
      GROUP BY reportBy) r
ORDER BY rank LIMIT 25
"""

SEARCH_INCIDENT_STREETS_SQL = f"""
SELECT "offset", id, city, street, timestamp FROM {_INCIDENTS} i
WHERE contains(lower(street), lower('ñandú'))
"""

FILTER_JAMS_BY_RANGE_SQL = f"""
SELECT "offset", id, city, severity, length, speedKMH, roadType FROM {_JAMS} j
WHERE severity >= 4 AND length >= 1000 AND length < 5000 AND speedKMH IS NOT NULL
  AND roadType IN ('2', '3', '6')
"""

TOP_JAM_STREETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sightings DESC, street) AS INTEGER) AS rank, street, sightings
FROM (SELECT street, count(*) AS sightings FROM {_JAMS} j WHERE street IS NOT NULL GROUP BY street) s
ORDER BY rank LIMIT 10
"""

HISTORY_BATCH_AUDIT_SQL = """
SELECT 'incident' AS log, batch_id, count(*) AS rows, count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS copies,
       count(DISTINCT "offset") FILTER (WHERE reportBy IS NULL AND nThumbsUp IS NULL AND country IS NULL
         AND city IS NULL AND type IS NULL AND subtype IS NULL AND street IS NULL AND reportRating IS NULL
         AND reliability IS NULL AND location IS NULL AND timestamp IS NULL AND id IS NULL
         AND additional_info IS NULL) AS blank,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM incident_log GROUP BY batch_id
UNION ALL
SELECT 'jam', batch_id, count(*), count(DISTINCT "offset"), count(*) - count(DISTINCT "offset"),
       count(DISTINCT "offset") FILTER (WHERE severity IS NULL AND country IS NULL AND city IS NULL
         AND speedKMH IS NULL AND length IS NULL AND roadType IS NULL AND delay IS NULL AND street IS NULL
         AND id IS NULL AND timestamp IS NULL AND updateMillis IS NULL),
       min("offset"), max("offset")
FROM jam_log GROUP BY batch_id
"""

JAM_EPISODES_SQL = """
WITH u AS (SELECT DISTINCT id, updateMillis FROM jam_log
           WHERE id IS NOT NULL AND id <> '' AND updateMillis IS NOT NULL),
     s AS (SELECT *, CASE WHEN lag(updateMillis) OVER (PARTITION BY id ORDER BY updateMillis) IS NULL
                          OR updateMillis - lag(updateMillis) OVER (PARTITION BY id ORDER BY updateMillis) > 600000
                          THEN 1 ELSE 0 END AS new_episode FROM u),
     e AS (SELECT *, sum(new_episode) OVER (PARTITION BY id ORDER BY updateMillis
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM s)
SELECT id, CAST(episode AS INTEGER) AS episode, min(updateMillis) AS start_ms, max(updateMillis) AS end_ms,
       count(*) AS updates
FROM e GROUP BY id, episode
"""

PEAK_SIMULTANEOUS_JAMS_SQL = f"""
WITH e AS ({JAM_EPISODES_SQL}),
     h AS (SELECT id, arg_max({{'city': city}}, "offset") AS home FROM jam_log
           WHERE id IS NOT NULL AND id <> '' AND updateMillis IS NOT NULL GROUP BY id),
     a AS (SELECT home, start_ms, end_ms FROM e JOIN h USING (id)),
     n AS (SELECT t.home, t.start_ms AS ms, count(*) AS active
           FROM (SELECT DISTINCT home, start_ms FROM a) t
           JOIN a ON a.home.city IS NOT DISTINCT FROM t.home.city AND t.start_ms BETWEEN a.start_ms AND a.end_ms
           GROUP BY t.home, t.start_ms),
     j AS (SELECT home.city AS city, count(*) AS jams FROM h GROUP BY home.city)
SELECT j.city, j.jams, p.peak_jams, p.peak_ms
FROM j JOIN (SELECT home.city AS city, max(active) AS peak_jams, arg_max(ms, (active, -ms)) AS peak_ms
             FROM n GROUP BY home.city) p ON j.city IS NOT DISTINCT FROM p.city
"""

INCIDENT_CHANGE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (batch_id) FROM incident_log WHERE id IS NOT NULL AND id <> ''),
     s AS (SELECT *, row(reportBy, nThumbsUp, country, city, type, subtype, street, reportRating, reliability,
                         location, timestamp, additional_info) AS record FROM r),
     c AS (SELECT *, CAST(record IS DISTINCT FROM lag(record) OVER (PARTITION BY id ORDER BY "offset") AS INTEGER)
                     AS changed FROM s),
     v AS (SELECT *, CAST(sum(changed) OVER (PARTITION BY id ORDER BY "offset") AS BIGINT) AS version FROM c)
SELECT id, version, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS sightings,
       first(reportBy), first(nThumbsUp), first(country), first(city), first(type), first(subtype), first(street),
       first(reportRating), first(reliability), first(location), first(timestamp), first(additional_info)
FROM v GROUP BY id, version
"""
