"""Connected components of a link table by randomised contraction.

In each round every node points to the neighbour (or itself) whose hash for that round is
smallest, links are redrawn between the nodes pointed to, and links inside one node vanish. A
constant share of the nodes drops out per round, so chains take a logarithmic number of
rounds as stars do. Only aggregates with partial results and joins against one row per node
are used, so a node with very many links is no burden. Every round is a written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.sources.layers import work_folder


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): ``node``, ``component``.

    Nodes without links don't appear; a table without links gives no rows."""
    spark = links.sparkSession
    folder = work_folder(spark)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    left = stored(links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")).distinct(), "links")
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        turn = len(rounds)
        ends = left.union(left.select("b", "a")).toDF("node", "other")
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("hash"), c.alias("to"))
        points = ends.groupBy("node").agg(F.min(order(F.col("other"))).alias("best"))
        points = points.select("node", F.least("best", order(F.col("node")))["to"].alias("to"))
        points = stored(points, f"points-{turn}")
        rounds.append(points)
        redrawn = (
            left.join(points.toDF("a", "a2"), "a")
            .join(points.toDF("b", "b2"), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct()
        )
        left = stored(redrawn, f"links-{turn}")
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    reached = rounds[0]
    for points in rounds[1:]:
        reached = reached.join(points.toDF("to", "next"), "to", "left").select(
            "node", F.coalesce("next", "to").alias("to")
        )
    reached = stored(reached, "reached")
    smallest = reached.groupBy("to").agg(F.min("node").alias("component"))
    return reached.join(smallest, "to").select("node", "component")
