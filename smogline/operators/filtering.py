"""Filtering on columns that are expensive to compute.

``where(cond)`` over a projection lets the optimizer move the filter below
the projection, rewriting ``cond`` in terms of the projection's inputs. For
a column built in several stages (each stage reading the previous one many
times) that rewrite repeats the staged work inside the predicate. Keeping
rows through a generator instead makes the predicate read the computed
column, so each stage runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """The rows of ``df`` for which ``cond`` is true (null counts as false).

    The kept rows come out of the generator itself, so later filters on
    them (including ``IS NOT NULL`` filters the optimizer infers for joins)
    stay above it instead of re-running the computation below. The
    generator is an outer one, so no ``size()`` filter is inferred either.
    """
    packed = F.when(cond, F.array(F.struct(*[F.col(c) for c in df.columns])))
    kept = df.select(F.explode_outer(packed).alias("_kept"))
    return kept.where(F.col("_kept").isNotNull()).select("_kept.*")


def explode_positions(df: DataFrame, array: Column, keep: list, pos: str = "pos", value: str = "value") -> DataFrame:
    """One row per element of ``array`` with its 0-based position, plus the ``keep`` columns.

    Rows whose array is null or empty give no row. Written with an outer
    generator and a filter on its output, so that an expensive ``array``
    expression is computed once rather than again in an inferred filter.
    """
    exploded = df.select(*keep, F.posexplode_outer(array).alias(pos, value))
    return exploded.where(F.col(pos).isNotNull()).withColumn(pos, F.col(pos).cast("int"))
