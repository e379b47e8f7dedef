"""Dashboards' numbers: totals at several levels, any period from small summaries, unusual hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions.time import hour_start
from roadfeed.operators import sketches, state
from roadfeed.session import work_dir
from roadfeed.sources.tables import read_table

LEVELS = {"country": ["country"], "city": ["country", "city"], "type": ["type"], "city_type": ["country", "city", "type"]}


def delay_by_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Jam delay per city and UTC hour, day and all time.

    History is read once, into a table of one small summary per city and hour.
    Longer periods are answered by merging those.
    """
    log = state.dedupe_log(read_table(spark, root, "jam_log"), ["offset", "city", "id", "delay", "updateMillis"],
                           where=F.col("updateMillis").isNotNull())
    path = work_dir(spark, "delay_by_any_period")
    hour = hour_start(F.col("updateMillis")).alias("start")
    sketches.summarise(log, ["city", hour], F.col("delay"), F.when(state.usable_id(), F.col("id"))).write.parquet(path)
    hourly, periods = spark.read.parquet(path), []
    day = F.timestamp_micros(F.unix_micros("start") - F.pmod(F.unix_micros("start"), F.lit(86_400_000_000)))
    for period, start in (("hour", F.col("start")), ("day", day), ("all", F.lit(None).cast("timestamp"))):
        merged = sketches.merge_summaries(hourly.withColumn("start", start), ["city", "start"])
        p50, p90 = (sketches.summary_quantile(p) for p in (0.5, 0.9))
        periods.append(merged.select("city", F.lit(period).alias("period"), "start", F.col("n").alias("updates"), F.col(
            "greatest").alias("max_delay"), sketches.summary_distinct().alias("est_jams"), p50.alias("p50"), p90.alias("p90")))
    return periods[0].union(periods[1]).union(periods[2])


def _median(ordered: Column) -> Column:
    """The middle of a sorted array, or the mean of the middle two; null if it is empty."""
    n = F.size(ordered)
    low, high = (F.get(ordered, F.floor((n - k) / 2).cast("int")) for k in (1, 0))
    return (low + high) / 2.0


def unusual_congestion_hours(spark: SparkSession, root: str, least_days: int = 3, times: float = 3.0) -> DataFrame:
    """Hours in which a city has far more or fewer jams than on its other days at that time.

    Every hour is compared with the same hour of all other days: with their
    median, and the median distance from it. A city's hour of the day has one number per day.
    """
    log = read_table(spark, root, "jam_log").where(state.usable_id() & F.col("updateMillis").isNotNull())
    hours = log.groupBy("city", hour_start(F.col("updateMillis")).alias("hour_start")).agg(
        F.count_distinct("id").alias("jams"))
    days = hours.groupBy("city", F.pmod(F.floor(F.unix_micros("hour_start") / 3_600_000_000), F.lit(24)).alias("hour")).agg(
        F.array_sort(F.collect_list(F.struct("jams", "hour_start"))).alias("days"))
    each = days.select("city", "days", F.explode("days").alias("own"))
    others = F.transform(F.filter("days", lambda d: d["hour_start"] != F.col("own.hour_start")), lambda d: d["jams"])
    usual = each.select("city", "own.*", others.alias("others")).withColumn("usual_jams", _median(F.col("others")))
    away = F.array_sort(F.transform("others", lambda n: F.abs(n - F.col("usual_jams"))))
    found = usual.withColumn("spread", _median(away)).withColumn("days", F.size("others").cast("long"))
    return found.select("city", "hour_start", "jams", "days", "usual_jams", "spread", F.coalesce(
        (F.col("days") >= least_days) & (F.abs(F.col("jams") - F.col("usual_jams")) > times * F.col("spread")),
        F.lit(False)).alias("unusual"))


def incident_totals_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents and their reporters overall, by country, city and type, and by type within city.

    Incidents are first counted per reporter and finest group, so that each level adds up few rows.
    """
    log = read_table(spark, root, "incident_log").select("offset", "id", "country", "city", "type", "reportBy", "reliability")
    fine = state.current_from_log(log).groupBy("country", "city", "type", "reportBy").agg(
        F.count("*").alias("n"), F.sum("reliability").alias("total"), F.count("reliability").alias("rated"))
    # A row that counts for nothing keeps the overall total when there are no incidents.
    none = spark.range(1).select(*(F.lit(None).cast("string").alias(c) for c in ("country", "city", "type", "reportBy")),
                                 *(F.lit(0).cast("long").alias(c) for c in ("n", "total", "rated")))
    level = F.when(F.grouping("type") == 0, F.when(F.grouping("city") == 0, "city_type").otherwise("type")).when(
        F.grouping("city") == 0, "city").when(F.grouping("country") == 0, "country").otherwise("all")
    totals = fine.union(none).groupingSets([[], *LEVELS.values()], "country", "city", "type").agg(
        level.alias("level"), F.sum("n").alias("incidents"), F.count_distinct("reportBy").alias("reporters"),
        (F.sum("total") / F.nullif(F.sum("rated"), F.lit(0))).alias("mean_reliability"))
    return totals.where("incidents > 0 OR level = 'all'").select(
        "level", "country", "city", "type", "incidents", "reporters", "mean_reliability")


# DuckDB statements over the tables as views, stating what each job returns.
UNUSUAL_CONGESTION_HOURS_SQL = """
WITH h AS (SELECT city, updateMillis // 3600000 AS hour, count(DISTINCT id) AS jams FROM jam_log
           WHERE updateMillis IS NOT NULL AND id <> '' GROUP BY ALL),
o AS (SELECT a.city, a.hour, any_value(a.jams) AS jams, count(b.hour) AS days, median(b.jams) AS usual, list(b.jams) AS others
      FROM h a LEFT JOIN h b ON a.city IS NOT DISTINCT FROM b.city AND a.hour % 24 = b.hour % 24 AND a.hour <> b.hour
      GROUP BY 1, 2),
s AS (SELECT *, list_aggregate(list_transform(list_filter(others, lambda x: x IS NOT NULL), lambda x: abs(x - usual)), 'median') AS spread
      FROM o)
SELECT city, make_timestamp(hour * 3600000000) AS hour_start, jams, days, usual, spread,
       coalesce(days >= 3 AND abs(jams - usual) > 3 * spread, false) AS unusual FROM s
"""

INCIDENT_TOTALS_ALL_LEVELS_SQL = """
WITH i AS (SELECT DISTINCT ON (id) * FROM incident_log WHERE id <> '' ORDER BY id, "offset" DESC)
SELECT 'all' AS level, NULL AS country, NULL AS city, NULL AS type, count(*) AS incidents,
       count(DISTINCT reportBy) AS reporters, avg(reliability) AS mean_reliability FROM i
UNION ALL SELECT 'country', country, NULL, NULL, count(*), count(DISTINCT reportBy), avg(reliability) FROM i GROUP BY country
UNION ALL SELECT 'city', country, city, NULL, count(*), count(DISTINCT reportBy), avg(reliability) FROM i GROUP BY country, city
UNION ALL SELECT 'type', NULL, NULL, type, count(*), count(DISTINCT reportBy), avg(reliability) FROM i GROUP BY type
UNION ALL SELECT 'city_type', country, city, type, count(*), count(DISTINCT reportBy), avg(reliability) FROM i
GROUP BY country, city, type
"""
