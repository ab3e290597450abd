"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.plans.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the smallest node it reaches.

    In each round a node takes the smallest label among its neighbours and then its
    label's own label, so labels travel ever longer ways; rounds go on until none
    changes. Returns ``node`` and ``label``. Every round is checkpointed: neither
    links nor labels reach the driver.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label"))
    labels = labels.checkpoint()
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        stepped = labels.join(near, "node").select(
            "node", F.least("label", "near").alias("label"), F.col("label").alias("was")
        )
        over = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = (
            stepped.join(over, "label")
            .select("node", F.least("label", "next").alias("label"), "was")
            .checkpoint()
        )
        labels = moved.select("node", "label")
        if moved.where("label != was").isEmpty():
            return labels
