"""Connected components of an edge table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Every id of the edges (a, b) with the smallest id it is connected to.

    Each turn points a node at the smallest node its neighbours point at, then follows
    that pointer once more, so the number of turns grows with the logarithm of a
    component's width.  A turn is written to the checkpoint folder.  A self edge is a
    component of its own; rows with a NULL don't count.
    """
    edges = edges.where("a is not null and b is not null")
    both = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("label")).select(F.col("a").alias("id"), F.least("a", "label").alias("component")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, labels["id"] == near["a"]).select("id", F.least("component", "near").alias("next"), F.col("component").alias("before"))
        ahead = labels.select(F.col("id").alias("next"), F.col("component").alias("ahead"))
        new = closer.join(ahead, "next").select("id", F.least("next", "ahead").alias("component"), "before").checkpoint()
        changed = new.where("component <> before").limit(1).count()
        labels = new.select("id", "component")
        if not changed:
            return labels
