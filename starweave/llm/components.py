"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.plans.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it can reach, from links ``a`` - ``b``.

    Every round ties each node's neighbours to the least of them, first the greater
    ones and then the smaller ones, until all hang directly on their least node. The
    rounds needed grow with the logarithm of the longest path. Nodes without links
    and the least nodes themselves have no row.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    state = None
    while True:
        stars = materialize(stars, "components")
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if before == state or not state[0]:
            return stars.withColumnRenamed("low", "component")
        both = stars.union(stars.select("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        upper = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        least = upper.groupBy("node").agg(F.min("low").alias("least"))
        lower = upper.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        stars = lower.union(least).distinct()
