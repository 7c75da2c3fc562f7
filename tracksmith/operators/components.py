"""Connected components of an edge table, without gathering a node's links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.session import fresh_dir


def _stored(spark: SparkSession, edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Write ``edges`` once, and return them with a fingerprint that changes when any edge does."""
    path = fresh_dir(spark, "components")
    edges.write.parquet(path)
    back = spark.read.schema(edges.schema).parquet(path)
    return back, tuple(back.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point the larger (``both_ways``) or the smaller neighbours of each node at its least neighbour.

    The least neighbour comes from an aggregate joined back, so a node with very many links is combined
    before the shuffle and its rows may be split over tasks.
    """
    turned = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    near = edges.union(turned) if both_ways else edges
    least = near.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    linked = near.join(least, "u")
    if both_ways:
        moved = linked.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = linked.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            least.select("u", F.col("least").alias("v"))
        )
    return moved.where("u <> v").distinct()


def connected_components(spark: SparkSession, edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges``; component is the least node reachable.

    Alternates two steps until nothing changes: link a node's larger neighbours to its least neighbour,
    then do so with its smaller ones.  Rounds grow with the logarithm of the longest chain.  Each round is
    written to the shared folder, so a lost executor repeats one round at most.  Edges with a NULL end and
    edges from a node to itself link nothing; a node that has only an edge to itself is its own component.
    """
    ends = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    ends, _ = _stored(spark, ends)
    down = ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links, seen = _stored(spark, down)
    while seen[0]:
        links, _ = _stored(spark, _star(links, both_ways=True))
        links, now = _stored(spark, _star(links, both_ways=False))
        if now == seen:
            break
        seen = now
    nodes = ends.select("u").union(ends.select("v")).distinct()
    return nodes.join(links, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
