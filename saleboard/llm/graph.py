"""Connected parts of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleboard.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(key, part) for every node of the links (a, b), both longs: `part` is
    the smallest node that can be reached. Self-links and repeats are allowed.

    Every node's neighbours are hung on the smallest of them, first the larger
    and then the smaller neighbours, until each part is a star. This takes a
    number of steps that grows with the logarithm of a part's length."""
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(hung.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "stars")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("key"), F.col("b").alias("part")).unionByName(
        edges.select(F.col("b").alias("key"), F.col("b").alias("part")).distinct()
    )
