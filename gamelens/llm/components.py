"""Connected components of a link table, as joins over narrow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.tables import write_once


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of a link ``a, b``.

    A component is named by its smallest node. In each round every node takes
    the smallest label among its neighbours and then that label's own label,
    so long chains shorten by half. All steps combine before they shuffle, and
    each round is written, so a lost executor never repeats earlier rounds.
    """
    both = write_once(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = write_once(both.groupBy(F.col("a").alias("node"))
                        .agg(F.least(F.min("b"), F.min("a")).alias("component")), "labels")
    while True:
        around = (both.join(labels, both["b"] == labels["node"]).groupBy("a")
                  .agg(F.min("component").alias("near")))
        nearer = (labels.join(around, labels["node"] == around["a"])
                  .select("node", F.col("component").alias("old"), F.least("component", "near").alias("component")))
        parents = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        moved = write_once(nearer.join(parents, "component")
                           .select("node", "old", F.least("component", "above").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("old") != F.col("component")).isEmpty():
            return labels
