"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstats import session


# Spark setting: delete a query's shuffle files as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def released_shuffles(spark: SparkSession):
    """Give up the shuffle files of each query in this block as soon as it ends, instead of letting them pile up."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and cut off from what made it.

    Later steps read the copy, also after executors are lost, so the shuffle
    files behind it are given up at once.
    """
    session.shared_dir(df.sparkSession)
    with released_shuffles(df.sparkSession):
        return df.select("*").checkpoint()


def _to_least(links: DataFrame) -> DataFrame:
    """Link every node's neighbours in ``links(node, other)``, and itself, to the least of them."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for all nodes of ``links(a, b)``.

    Each round hangs the larger neighbours of every node on its least
    neighbour, then the smaller ones; the links left form stars when nothing
    changes, after a number of rounds that grows with the logarithm of the
    nodes.  Nodes without links don't appear; an empty table gives no rows.
    Every round's links are stored in the shared checkpoint folder.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        large = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        down = _to_least(large)
        small = down.select(F.col("other").alias("a"), F.col("least").alias("b")).union(down.select("node", "least"))
        links = stored(small.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    pairs = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.union(pairs.select("component", "component").distinct())
