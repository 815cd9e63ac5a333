"""Row positions computed from a range-partitioned sort, checked against pandas."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from smogline.operators.ranking import number_in_order


def test_positions_across_slices(spark):
    # One hot group spread over many slices, many small groups, ties and NaN.
    rng = np.random.default_rng(7)
    n = 4000
    group = np.where(rng.random(n) < 0.6, 1, rng.integers(2, 60, n))
    value = rng.integers(0, 50, n).astype(float)
    value[rng.random(n) < 0.05] = np.nan
    pdf = pd.DataFrame({"g": group.astype(np.int64), "v": value, "id": np.arange(n, dtype=np.int64)})
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(pdf).repartition(16)
        out = number_in_order(df, [F.col("v").desc(), F.col("id").asc()], ["g"]).toPandas()
        whole = number_in_order(df, [F.col("v").desc(), F.col("id").asc()]).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    # Spark orders NaN above every number; descending puts it first.
    key = pdf.assign(vk=pdf["v"].fillna(np.inf))
    expected = key.sort_values(["g", "vk", "id"], ascending=[True, False, True])
    expected["pos"] = expected.groupby("g").cumcount() + 1
    merged = out.merge(expected[["id", "pos"]], on="id", suffixes=("", "_expected"))
    assert len(merged) == n and (merged["pos"] == merged["pos_expected"]).all()
    expected_whole = key.sort_values(["vk", "id"], ascending=[False, True])
    expected_whole["pos"] = np.arange(1, n + 1)
    merged = whole.merge(expected_whole[["id", "pos"]], on="id", suffixes=("", "_expected"))
    assert (merged["pos"] == merged["pos_expected"]).all()
    assert out["v"].isna().sum() == pdf["v"].isna().sum()
