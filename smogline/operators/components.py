"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.session import scratch_path


def lowest_linked(links: DataFrame) -> DataFrame:
    """For every linked id the lowest id of its group, as columns id and lowest.

    ``links`` has integer columns a and b, in either order. In each round every id takes the lowest
    label among its neighbours, and then the label of that label, so even long chains end after
    few rounds. Labels are written to the shared scratch folder between rounds.
    """
    spark = links.sparkSession
    root = scratch_path(spark, "groups")
    links.select("a", "b").unionAll(links.select("b", "a")).distinct().write.parquet(f"{root}/links")
    both = spark.read.parquet(f"{root}/links")
    labels, rounds = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("lowest")), 0
    while True:
        path = f"{root}/labels-{rounds}"
        labels.write.parquet(path)
        labels, rounds = spark.read.parquet(path), rounds + 1
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("lowest").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", "lowest", F.least("lowest", "near").alias("new"))
        if lower.where("new < lowest").isEmpty():
            return labels
        of_label = labels.select(F.col("id").alias("_label"), F.col("lowest").alias("_further"))
        jumped = lower.join(of_label, F.col("new") == F.col("_label"), "left")
        labels = jumped.select("id", F.least("new", "_further").alias("lowest"))
