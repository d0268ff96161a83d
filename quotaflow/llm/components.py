"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of
    ``links(a, b)``.

    Nodes link up with the smallest node around them, first from the larger
    side and then from the smaller, until every component is a star. The number
    of rounds grows with the logarithm of the longest path. Every round is
    written down, so a lost executor never brings back earlier rounds.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = saved(links.select(high, low).where("high <> low").distinct(), "links")
    while not stars.isEmpty():
        several = stars.count() > stars.select("high").distinct().count()
        chained = several or not stars.join(stars.select(F.col("low").alias("high")), "high", "left_semi").isEmpty()
        if not chained:
            break
        around = stars.select(F.col("high").alias("node"), F.col("low").alias("near")).unionAll(
            stars.select(F.col("low").alias("node"), F.col("high").alias("near")))
        least = around.groupBy("node").agg(F.min("near").alias("least"))
        up = around.join(least, "node").where("near > node").select(
            F.col("near").alias("high"), F.least("least", "node").alias("low")).distinct()
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")
        ).select("e.*").where("high <> low").distinct()
        stars = saved(down, "links")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        stars.select("low", "low").distinct())
