"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component, as columns node and component.

    ``links`` has integer columns a and b. Links are rewired towards ever
    smaller neighbours, first those of larger nodes, then those of smaller
    ones, until every component is a star around its smallest node. The state
    is written to the shared scratch folder after each round. Nodes that are
    their component's smallest are not returned.
    """
    spark = links.sparkSession
    state, before = links.where("a <> b").select("a", "b"), None
    while True:
        both = state.unionAll(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outer = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        downward = outer.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        near = _with_smallest(downward)
        inner = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        path = scratch_path(spark, "components")
        inner.write.parquet(path)
        state = spark.read.parquet(path)
        after = state.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(2**31)))).first()
        if after == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` with the smallest of a and all nodes that it links to."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(smallest, "a").withColumn("least", F.least("a", "least"))
