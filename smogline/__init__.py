"""smogline: an air-quality medallion pipeline on Apache Spark.

Readings of monitoring stations arrive as saved API responses, are checked
against a measurement contract, landed as Bronze JSON batches, converted to
date-partitioned Parquet (Silver), merged insert-only into Gold and served
as the datasets behind a monitoring dashboard.

Every step is a DataFrame transformation; I/O sits at the edges
(:mod:`smogline.sources`), reusable column expressions live in
:mod:`smogline.functions`, DataFrame operators in :mod:`smogline.operators`,
runnable jobs and queries in :mod:`smogline.plans` and incremental
(Structured Streaming) jobs in :mod:`smogline.streaming`.
"""

from smogline.session import configure, scratch_path

__all__ = ["configure", "scratch_path"]
