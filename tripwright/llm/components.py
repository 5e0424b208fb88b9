"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.frames import frozen


def star_step(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star contraction of edges (high, low) with high > low."""
    both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(least, "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
    nearest = large.groupBy("high").agg(F.min("low").alias("m"))
    moved = large.join(nearest, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return nearest.select("high", F.col("m").alias("low")).union(moved).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component is named by its smallest node.

    ``links`` has two columns of comparable ids. Links to itself and repeated links do no harm. Each
    round hangs nodes onto the smallest neighbour known, until every component is a star around its
    smallest node; the number of rounds grows with the logarithm of the size of a component.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = frozen(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            break
        seen, edges = state, frozen(star_step(edges))
    centres = edges.select(F.col("low").alias("node")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        centres.select("node", F.col("node").alias("component"))
    )
