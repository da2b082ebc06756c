"""Connected components of a link table, found by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: hang a node's larger
    neighbours on its smallest neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of a component's length, not with its
    size, and links are only grouped by node minimum, which Spark combines
    before the shuffle, so one huge group is no single task's work. Links with
    a null end and links from a node to itself add nothing.
    """
    checkpoint_dir(links.sparkSession)
    stars = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
             .distinct().checkpoint())
    before = None
    while True:
        both = stars.union(stars.select(F.col("u").alias("v"), F.col("v").alias("u")))
        lowest = both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
        hung = (both.join(lowest, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")))
        hung = hung.where("u <> v").distinct()
        lowest = hung.groupBy("v").agg(F.min("u").alias("m"))
        stars = (hung.join(lowest, "v")
                 .select(F.explode(F.array(F.struct("v", F.col("m").alias("u")),
                                           F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("s"))
                 .select("s.*").where("u <> v").distinct().checkpoint())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        stars.select(F.col("u"), F.col("u")).distinct())
