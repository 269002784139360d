"""Groups of linked values, for graphs that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.sources.tables import saved


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the least node that it reaches: ``(node, component)``.

    Nodes are of any type with an order.  In every round each node passes its
    larger neighbours, then its smaller ones, to the least node it knows, so
    paths of any length collapse in about log(length) rounds.  Only minima are
    aggregated: a node with very many neighbours needs no list of them.  Rows
    with a NULL end and loops are ignored.
    """
    edges = saved(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "components")
    seen = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("m")).select("high", F.least("high", "m").alias("m"))
        raised = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("m").alias("low"))
        lowest = raised.groupBy("high").agg(F.min("low").alias("m"))
        lowered = raised.join(lowest, "high").where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        edges = saved(lowered.union(lowest.select("high", "m")).distinct(), "components")
    roots = edges.select(F.col("low").alias("node")).distinct()
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
