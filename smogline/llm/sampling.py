"""Samples of a fixed largest size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = 2**40


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, the same in every run, chosen by a hash of ``key``.

    Each task first keeps only the share of its rows that the whole sample
    needs, so what meets in one task stays about twice the sample however large
    the input is.
    """
    share = min(1.0, 2 * rows / max(1, df.count()))
    place = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(_RANGE))
    return df.where(place <= int(share * _RANGE)).orderBy(place, key).limit(rows)
