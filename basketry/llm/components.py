"""Connected components of a table of links, as a series of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node in ``links`` (columns a, b).

    Each step gives every node the smallest label among its neighbours and
    then follows that label once, so long chains shrink quickly.  Minima are
    taken before the shuffle, so a node with very many links costs no task
    more than others.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, F.col("node") == F.col("a"))
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("component")))
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = staged(lower.join(ahead, "component", "left")
                       .select("node", "old", F.coalesce(F.least("component", "further"), "component").alias("component")), "labels")
        labels = after.select("node", "component")
        if after.where("old != component").isEmpty():
            return labels
