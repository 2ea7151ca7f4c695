"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every end of the links ``a``, ``b``.

    Every node starts with the smallest node next to it as its root.  In each
    round a root joins the smallest root that any of its nodes touches, and
    roots are followed twice, so long chains collapse in a number of rounds
    that grows with the logarithm of their length.  All steps are joins and
    partial aggregations; each round's labels are written to the shared
    checkpoint folder.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("root")), "labels")
    while True:
        touched = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        hooks = (labels.join(touched, F.col("node") == F.col("a")).groupBy("root").agg(F.min("near").alias("near"))
                 .where("near < root"))
        hooks = stored(hooks, "hooks")
        if hooks.isEmpty():
            return labels
        onward = hooks.select(F.col("root").alias("near"), F.col("near").alias("further"))
        jumps = hooks.join(onward, "near", "left").select("root", F.coalesce("further", "near").alias("next"))
        labels = stored(labels.join(jumps, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")), "labels")
