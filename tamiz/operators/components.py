"""Connected components of a large graph, by alternating star operations.

Each round points every node's larger neighbours at its smallest one, then
every node's smaller neighbours likewise, until each component is a star around
its smallest node. Both steps are aggregations and joins on narrow rows; the
links of a round are written to the shared checkpoint folder, so that neither
a long lineage nor a lost executor brings earlier rounds back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``) but the roots, the smallest nodes, themselves.

    Links may repeat or be loops; nodes must not be NULL.
    """
    ordered = links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars, before = cut_lineage(ordered.distinct()), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = stars.select(F.col("root").alias("node"), F.col("node").alias("larger")).join(smallest, "node").select(
            F.col("larger").alias("node"), F.col("least").alias("root")).distinct()
        # A node's link to itself cannot arise: the least neighbour is smaller than any larger one.
        nearest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(nearest, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root"))
        )).alias("link")).select("link.*").filter("node != root")
        stars = cut_lineage(small.distinct())
