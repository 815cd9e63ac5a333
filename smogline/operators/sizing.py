"""Size checks that guard broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows a side may have to be broadcast to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check is a bounded count (it stops after ``max_rows + 1`` rows);
    a larger side is left to the optimizer, which shuffles both sides.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster runs tasks at once.

    Meant for a plain scan of raw JSON text: parsing costs far more CPU than
    reading, and a small or unsplittable file scans as one partition, so
    such input is redistributed (round robin) before parsing. Input that
    already has enough partitions, and streaming input, is left as it is.
    Asking a plain scan for its partition count runs no job.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
