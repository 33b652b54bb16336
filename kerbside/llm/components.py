"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.storage import save


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links(a, b)``.

    Each round hangs every component under the smallest one it touches,
    flattens the resulting trees and keeps only links between different
    components, so rounds grow with the logarithm of the longest chain.  Every
    round is written to shared storage, which cuts the lineage.  Links may
    repeat; nulls and loops are ignored.  An empty table gives an empty result.
    """
    links = links.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = save(links.distinct(), "links")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = save(both.groupBy(F.col("a").alias("root")).agg(F.min(F.least("a", "b")).alias("up")), "parents")
        while True:
            higher = parents.select(F.col("root").alias("up"), F.col("up").alias("top"))
            flat = save(parents.join(higher, "up").select("root", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")), "parents")
            parents = flat.select("root", "up")
            if flat.where("moved").isEmpty():
                break
        labels = save(
            labels.join(parents, F.col("component") == F.col("root"), "left")
            .select("node", F.coalesce("up", "component").alias("component")),
            "components",
        )
        left, right = (parents.select(F.col("root").alias(c), F.col("up").alias(f"to_{c}")) for c in "ab")
        moved = edges.join(left, "a").join(right, "b").where("to_a != to_b")
        edges = save(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    return labels
