"""Connected components of a graph given as links, by Spark joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.texts import shared_folder


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, root.

    links: two columns of one type.  Rounds of two steps point every node, and
    then every node's larger neighbours, to the smallest neighbour, until only
    stars around the smallest nodes remain; the number of rounds grows with the
    logarithm of the longest path.  No step gathers a node's neighbours, so one
    with very many does not fill a task.  Each round is checkpointed, so a lost
    executor costs one round at most.  Nodes whose only links are to themselves
    or to NULL do not appear.
    """
    shared_folder(links.sparkSession)
    first, second = links.columns
    pairs = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where(f"`{first}` <> `{second}`").distinct().checkpoint()

    def totals(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before, now = None, totals(pairs)
    while now != before and now[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.greatest("b", "m").alias("a"), F.col("m").alias("b")).where("a <> b")
        pairs = smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        before, now = now, totals(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
