"""Connected groups of linked nodes, and groups of points that are close in place and time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.functions.geo import EARTH_RADIUS_M, great_circle_m
from roadfeed.session import work_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """Rows (node, root): each node of ``links`` (a, b), and one node that all of its group share.

    In a round, every node moves to the first of itself and its neighbours in
    a random order, and the links are redrawn between the nodes that are left.
    A group that has shrunk to one node has no links and takes no further part,
    and the rest shrinks by a constant share, so rounds grow with the
    logarithm of the number of nodes. Each round is written as a table.
    """
    spark, folder = links.sparkSession, work_dir(links.sparkSession, "connected_groups")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    a_to_b = links.select("a", "b").where("a <> b")
    open_links = stored(a_to_b.union(a_to_b.select("b", "a")).distinct(), "links-0")
    rounds: list[DataFrame] = []
    while not open_links.isEmpty():
        k = len(rounds)

        def place(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(k), node).alias("place"), F.col(node).alias("node"))

        nearest = open_links.groupBy("a").agg(F.min(place("b")).alias("b"))
        moved = stored(nearest.select(F.col("a").alias("node"), F.least(place("a"), "b")["node"].alias("root")),
                       f"moved-{k}")
        rounds.append(moved)
        redrawn = open_links.join(moved.toDF("a", "new_a"), "a").join(moved.toDF("b", "new_b"), "b")
        open_links = stored(redrawn.where("new_a <> new_b").select(
            F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), f"links-{k + 1}")
    found = open_links.toDF("node", "root")
    for moved in reversed(rounds):  # from the few nodes of the last round to all
        found = moved.join(found.toDF("root", "later"), "root", "left").select(
            "node", F.coalesce("later", "root").alias("root"))
    return found


def _cube(side: float) -> list[Column]:
    return [F.floor(F.col(axis) / side).alias(f"c{axis}") for axis in "xyz"]


def close_groups(points: DataFrame, reach_m: float, reach_ms: int) -> DataFrame:
    """Rows (id, group, members) for ``points`` (id, kind, ms, longitude, latitude), all without nulls.

    Two points of the same kind are linked when they are at most ``reach_m``
    apart on the sphere and ``reach_ms`` in time; ``group`` is the least id
    that a point reaches over links. Ids must be distinct.

    Points are placed in small cubes of space and slots of time, within which
    all are linked, so no pairs are formed there, however many points a cube
    holds. Cubes are linked by their outlines where these decide it; only
    between cubes that are then still apart are places compared one by one.
    Cubes in space know neither poles nor a 180th meridian.
    """
    spark, folder = points.sparkSession, work_dir(points.sparkSession, "close_groups")
    chord = 2 * EARTH_RADIUS_M * math.sin(min(reach_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    side, block = chord / (2 * math.sqrt(3)) * 0.999, 2 * chord
    lon, lat = F.radians("longitude"), F.radians("latitude")
    cell = ["kind", "slot", "cx", "cy", "cz"]
    placed = points.select(
        "*", F.floor(F.col("ms") / (reach_ms + 1)).alias("slot"),
        (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M).alias("y"),
        (F.sin(lat) * EARTH_RADIUS_M).alias("z")).select("*", *_cube(side))
    placed.write.parquet(f"{folder}/points")
    placed = spark.read.parquet(f"{folder}/points")
    # A cell goes by its least id. Its outline is where its points lie.
    placed.groupBy(*cell).agg(
        F.min("id").alias("anchor"), F.min("ms").alias("ms0"), F.max("ms").alias("ms1"),
        *(edge(axis).alias(f"{axis}{i}") for axis in "xyz" for i, edge in enumerate((F.min, F.max)))
    ).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")

    # Each cell meets those whose lower corner lies in a block of space near it, in its own slot and the one before.
    home = cells.select(*(F.col(c).alias(f"a_{c}") for c in cells.columns), "kind", F.col("slot").alias("met"),
                        *(F.floor(F.col(f"{axis}0") / block).alias(f"b{axis}") for axis in "xyz"))
    guest = cells.withColumn("met", F.explode(F.array("slot", F.col("slot") - 1)))
    for axis in "xyz":
        guest = guest.withColumn(f"b{axis}", F.explode(F.sequence(
            F.floor((F.col(f"{axis}0") - chord - side) / block), F.floor((F.col(f"{axis}1") + chord) / block))))
    least, most = F.lit(0.0), F.lit(0.0)
    for axis in "xyz":
        over, under = F.col(f"{axis}1") - F.col(f"a_{axis}0"), F.col(f"a_{axis}1") - F.col(f"{axis}0")
        least = least + F.pow(F.greatest(-over, -under, F.lit(0.0)), 2)
        most = most + F.pow(F.greatest(over, under), 2)
    in_time = (F.col("slot") == F.col("a_slot")) | (F.col("ms0") - F.col("a_ms1") <= reach_ms)
    pairs = home.join(guest, ["kind", "met", "bx", "by", "bz"]).where(
        in_time & ((F.col("slot") > F.col("a_slot")) | (F.col("a_anchor") < F.col("anchor")))
        & (least <= chord ** 2 * (1 + 1e-9)))
    pairs.select(F.col("a_anchor").alias("a"), F.col("anchor").alias("b"), (F.col("slot") > F.col("a_slot")).alias(
        "later"), (most <= chord ** 2 * (1 - 1e-9)).alias("sure")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    def rooted(df: DataFrame, node: str, roots: DataFrame, name: str) -> DataFrame:
        return df.join(roots.toDF(node, "_root"), node, "left").withColumn(name, F.coalesce("_root", node)).drop("_root")

    sure = connected_groups(pairs.where("sure"))
    unsure = rooted(rooted(pairs.where("NOT sure"), "a", sure, "root_a"), "b", sure, "root_b").where("root_a <> root_b")
    # Points of one place and cell count as one, with their first and last time.
    places = placed.join(cells.select(*cell, "anchor"), cell).groupBy("anchor", "longitude", "latitude").agg(
        F.min("ms").alias("ms0"), F.max("ms").alias("ms1"))
    a, b = places.alias("pa"), places.alias("pb")
    near = unsure.join(a, F.col("a") == F.col("pa.anchor")).join(b, F.col("b") == F.col("pb.anchor")).where(
        (~F.col("later") | (F.col("pb.ms0") - F.col("pa.ms1") <= reach_ms))
        & (great_circle_m(F.col("pa.longitude"), F.col("pa.latitude"), F.col("pb.longitude"), F.col("pb.latitude"))
           <= reach_m)).select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct()
    last = connected_groups(near)
    roots = rooted(rooted(cells, "anchor", sure, "mid"), "mid", last, "root").select(*cell, "root")
    grouped = placed.join(roots, cell).select("id", "root")
    totals = grouped.groupBy("root").agg(F.min("id").alias("group"), F.count("*").alias("members"))
    return grouped.join(totals, "root").select("id", "group", "members")
