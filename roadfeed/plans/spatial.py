"""Spatial summaries of incidents and jams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions import json as J
from roadfeed.functions.geo import cell_cuts, cell_pieces, great_circle_m, grid_cell
from roadfeed.functions.time import utc_day
from roadfeed.operators import feed, hotspots, state
from roadfeed.operators.stages import evaluate_once
from roadfeed.session import checkpoint_root, work_dir
from roadfeed.sources.tables import read_table, spread

GRID_DEGREES = 0.01


def _hotspot_sightings(spark: SparkSession, root: str, by_day: bool = False) -> DataFrame:
    """Sightings per cell and id (and day), for the cells of hotspots, with each hotspot's anchor.

    A cell is dense when its sightings reach the nearest-rank 90th percentile
    over occupied cells; a hotspot is a connected cluster of dense cells. The
    log is read once, into a staged table of counts.
    """
    checkpoint_root(spark)
    lon, lat = F.col("location.longitude"), F.col("location.latitude")
    log = state.dedupe_log(read_table(spark, root, "incident_log"), [
        "offset", "id", "location", *["timestamp"] * by_day], where=lon.isNotNull() & lat.isNotNull())
    day = [utc_day(F.col("timestamp")).alias("day")] if by_day else []
    path = work_dir(spark, "incident_hotspots")
    log.groupBy(grid_cell(lon, GRID_DEGREES).alias("cell_x"), grid_cell(lat, GRID_DEGREES).alias("cell_y"), *day,
                F.when(state.usable_id("id"), F.col("id")).alias("id")).agg(
        F.count("*").alias("sightings")).write.parquet(path)
    counts = spark.read.parquet(path)
    cells = counts.groupBy("cell_x", "cell_y").agg(F.sum("sightings").alias("sightings"))
    least = hotspots.nearest_rank_threshold(cells, "sightings", 9, 10)
    dense = cells.where(F.col("sightings") >= F.lit(least).cast("long"))
    return counts.join(hotspots.connected_cells(spark, dense), ["cell_x", "cell_y"])


def incident_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of dense 0.01-degree cells, with size and volume."""
    return _hotspot_sightings(spark, root).groupBy("anchor_x", "anchor_y").agg(
        F.count_distinct("cell_x", "cell_y").alias("cells"), F.sum("sightings").alias("sightings"),
        F.count_distinct("id").alias("incidents"))


def incident_hotspot_trends(spark: SparkSession, root: str) -> DataFrame:
    """Sightings and distinct incidents per hotspot and UTC day, to see whether hotspots grow or fade."""
    return _hotspot_sightings(spark, root, by_day=True).where("day IS NOT NULL").groupBy(
        "anchor_x", "anchor_y", "day").agg(
        F.sum("sightings").alias("sightings"), F.count_distinct("id").alias("incidents"))


def jammed_road_map(spark: SparkSession, root: str) -> DataFrame:
    """Metres of jammed road and number of jams per 0.01-degree cell, from each jam's last line.

    A jam counts in a cell if a metre of it or more lies there. Jams whose line is not an array of points are left out.
    """
    snaps = spread(read_table(spark, root, "snapshots").select("url", "fetched_at", "body"))
    jams = feed.accepted(feed.snapshot_outcomes(feed.parse_snapshots(snaps), ["url", "fetched_at"]), feed.JAMS)

    def point(p):
        fields = J.object_fields(p, ["x", "y"])
        return F.struct(*(J.typed_double(fields[c]).alias(c) for c in "xy"))

    line = F.transform(J.variant_array(J.object_fields("elem", ["line"])["line"]), point)
    lines = evaluate_once(jams.select("url", "fetched_at", "position", J.typed_string(F.col("f.id")).alias("id"),
                                      line.alias("line")))
    last = state.latest_by_key(lines, "id", ("fetched_at", "url", "position")).where(
        "line IS NOT NULL AND NOT exists(line, p -> p.x IS NULL OR p.y IS NULL)")
    ends = F.arrays_zip(F.slice("line", 1, F.size("line") - 1).alias("a"), F.slice("line", 2, F.size("line") - 1).alias("b"))
    corners = [F.col(c) for c in ("a.x", "a.y", "b.x", "b.y")]
    segments = last.where(F.size("line") > 1).select("id", F.inline(ends)).select(
        "*", great_circle_m(*corners).alias("metres"), cell_cuts(*corners, GRID_DEGREES).alias("cuts"))
    parts = segments.select("id", "metres", F.explode(cell_pieces(*corners, F.col("cuts"), GRID_DEGREES)).alias("piece"))
    inside = parts.groupBy("id", "piece.cell_x", "piece.cell_y").agg(
        F.sum(F.col("metres") * F.col("piece.share")).alias("metres")).where("metres >= 1")
    return inside.groupBy("cell_x", "cell_y").agg(F.count("*").alias("jams"), F.sum("metres").alias("metres"))
