"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormant.llm.hot_keys import join_keys
from dormant.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for every node of ``edges``.

    ``edges`` has the columns ``a`` and ``b``; loops and repeated edges don't
    matter. Large-star and small-star steps (Kiveris et al., 2014) hang each
    node under smaller neighbours until every tree is a star. Each round is
    written to the shared folder. Minima are combined before the shuffle, and
    the edges of a node with very many of them get its minimum where they are,
    so they never meet in one task.
    """
    stars = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges"
    )
    before = None
    while True:
        after = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before, ends = after, 2 * after[0]
        # Each step reads tables, so no plan holds another step's joins.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("b").alias("n")), "lowest")
        large = join_keys(both.where("b > a"), lowest, ["a"], ends).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large, "large_stars")
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("low"), F.count("b").alias("n")), "lowest")
        small = join_keys(large, lowest, ["a"], ends).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "stars")
