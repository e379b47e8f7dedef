"""Dense grid cells and their connected clusters (8-neighbour adjacency)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from roadfeed.session import checkpoint_root


def nearest_rank_threshold(cells: DataFrame, value: str, p_num: int, p_den: int):
    """The value at rank ceil(p * n) among ``n`` cells, ascending (nearest rank).

    ``p = p_num / p_den`` is kept as a fraction so the rank is exact. Cells
    are first reduced to a histogram of their values, so only one row per
    distinct value is ranked, and the count, the running sums and the pick
    are one job. Returns None when there are no cells.
    """
    hist = cells.groupBy(value).agg(F.count("*").alias("_c"))
    running = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_c").over(running)) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy()))
    rank = (F.col("_n") * p_num + (p_den - 1)).cast("long") / p_den
    rank = F.floor(rank)
    return cum.where(F.col("_cum") >= rank).agg(F.min(value)).first()[0]


def connected_cells(spark: SparkSession, cells: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Label each cell ``(cell_x, cell_y)`` with the least cell of its cluster.

    Two cells are adjacent when both coordinates differ by at most 1. Labels
    are spread by repeated min-label exchange with neighbours, each round
    also jumping to the label's own label, until no label changes. Each
    round's labels go to a reliable checkpoint by default: that cuts the
    lineage, survives a lost executor, and gives the next round's joins file
    statistics, so small rounds are planned as broadcast joins.
    """
    checkpoint_root(spark)
    nodes = cells.select("cell_x", "cell_y").distinct()
    offsets = F.array(*[F.struct(F.lit(dx).cast("long").alias("dx"), F.lit(dy).cast("long").alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probes = nodes.select("cell_x", "cell_y", F.inline(offsets)).select(
        F.struct("cell_x", "cell_y").alias("src"),
        F.struct((F.col("cell_x") + F.col("dx")).alias("cell_x"),
                 (F.col("cell_y") + F.col("dy")).alias("cell_y")).alias("dst"))
    node_keys = nodes.select(F.struct("cell_x", "cell_y").alias("dst"))
    edges = probes.join(node_keys, "dst").checkpoint()
    labels = nodes.select(F.struct("cell_x", "cell_y").alias("node"),
                          F.struct("cell_x", "cell_y").alias("label")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        # Every node has an edge to itself, which carries its current label along.
        spread = edges.join(labels.withColumnRenamed("node", "src"), "src") \
            .groupBy(F.col("dst").alias("node")).agg(
                F.min("label").alias("label"),
                F.max(F.when(F.col("src") == F.col("dst"), F.col("label"))).alias("old"))
        jumped = spread.alias("a").join(
            spread.select(F.col("node").alias("lnode"), F.col("label").alias("llabel")),
            F.col("a.label") == F.col("lnode"), "left") \
            .select("a.node", F.least(F.col("a.label"), F.coalesce("llabel", "a.label")).alias("label"),
                    "a.old")
        # The number of changed labels is a metric of the same job that
        # materialises the round.
        seen = Observation()
        watched = jumped.observe(seen, F.count(F.when(F.col("label") != F.col("old"), 1)).alias("changed"))
        new = watched.checkpoint() if rounds % checkpoint_every == 0 else watched.persist()
        if rounds % checkpoint_every != 0:
            new.count()
        changed = seen.get["changed"]
        if rounds % checkpoint_every != 0:
            labels.unpersist()
        labels = new.select("node", "label")
        if changed == 0:
            break
    return labels.select(F.col("node.cell_x").alias("cell_x"), F.col("node.cell_y").alias("cell_y"),
                         F.col("label.cell_x").alias("anchor_x"), F.col("label.cell_y").alias("anchor_y"))
