"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.runtime import fresh_dir


def _stored(df: DataFrame) -> DataFrame:
    """Written to the shared folder, which ends the plan and outlives lost executors."""
    path = fresh_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b), named by its smallest node: (node, component).

    Each pass hangs the larger neighbours of a node, then the smaller ones, on its smallest
    neighbour, which at least halves long chains; it ends when all that is left are stars. Links of a
    node to itself keep it as a node of its own. Links with a null end are ignored.
    """
    links = _stored(links.where("a is not null and b is not null"))
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    stars = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("low", "a").alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select("b", "low").where("b > low").union(least.select("a", "low"))
        stars = _stored(smaller.toDF("a", "b").distinct())
    return nodes.join(stars.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
