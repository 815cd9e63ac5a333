"""Positions of rows in a total order, without sending a whole group to one task.

``row_number()`` over a window needs every row of a group in one task, and a
station or sensor can hold a large share of all rows. Positions are computed
instead from a range-partitioned sort, which splits even a hot group over
many slices:

1. sort; each row gets its slice and its index within the slice
   (``monotonically_increasing_id`` counts rows in slice order);
2. one small row per (slice, group) holds the group's first index and row
   count in that slice -- at most #groups + #slices rows;
3. a window over those small rows, per group in slice order, gives the
   rows the group has in earlier slices;
4. position = index - first index in the slice + 1 + earlier rows.

The sorted slices are checkpointed to the shared checkpoint folder once, so
every step sees the same slices, also after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.operators.sizing import broadcast_if_small
from smogline.session import pin

_SLICE, _INDEX = "_slice", "_slice_index"
#: Parts in which a group's first rows are chosen before they meet.
_BUCKET, _BUCKETS = "_bucket", 32
_ROWS_PER_SLICE_BITS = 33  # monotonically_increasing_id keeps the slice above bit 33


def number_in_order(
    df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (), pos_col: str = "pos"
) -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row within its group in ``order``.

    Groups are given by ``group_cols`` (all rows form one group when empty)
    and must not be null. Ties in ``order`` are numbered in any order.
    """
    group_cols = list(group_cols)
    sort = [F.col(c).asc() for c in group_cols] + list(order)
    slice_id = F.spark_partition_id()
    index = F.monotonically_increasing_id() - F.shiftleft(slice_id.cast("long"), _ROWS_PER_SLICE_BITS)
    staged = pin(df.orderBy(*sort).withColumns({_SLICE: slice_id, _INDEX: index}))
    runs = staged.groupBy(_SLICE, *group_cols).agg(
        F.min(_INDEX).alias("_first_index"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_earlier", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    joined = staged.join(broadcast_if_small(runs.drop("_rows")), [_SLICE, *group_cols])
    pos = F.col(_INDEX) - F.col("_first_index") + F.lit(1) + F.col("_earlier")
    return joined.withColumn(pos_col, pos.cast("long")).select(*df.columns, pos_col)


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    Each group is first cut into buckets by a hash of its rows, of which each
    keeps its own first ``n``; only those meet to be ranked. Both steps are planned
    with a window group limit, so tasks also drop rows before they are
    shuffled. A hot group therefore is never gathered whole.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(_BUCKETS))
    within = Window.partitionBy(*group_cols, _BUCKET).orderBy(*order)
    first = df.withColumn(_BUCKET, bucket).withColumn(pos_col, F.row_number().over(within))
    overall = Window.partitionBy(*group_cols).orderBy(*order)
    kept = first.where(F.col(pos_col) <= n).drop(_BUCKET, pos_col)
    return kept.withColumn(pos_col, F.row_number().over(overall)).where(F.col(pos_col) <= n)
