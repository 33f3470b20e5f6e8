"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.session import materialize


def _pull(links: DataFrame, condition) -> DataFrame:
    """Links each neighbour of a node that fulfils ``condition`` to the smallest node around."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.where(condition).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Returns (node, root) for every node in ``links`` (a, b); root is the smallest node
    that can be reached. Nodes without links do not appear.

    Alternates large-star and small-star contraction: each pass moves links towards the
    smallest neighbour until every component is a star around its root. The number of
    passes grows with the logarithm of the component size. Links stay in Spark; each pass
    is saved in the shared checkpoint folder, so a lost executor costs one pass at most.
    Null ends and links of a node to itself are ignored.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _pull(both, "b > a").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select("b", "least").toDF("a", "b")
        links = materialize(small.unionByName(least.toDF("a", "b")).where("a <> b").distinct())
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
    return links.toDF("node", "root").unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
