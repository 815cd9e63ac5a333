"""Reading input tables for the query functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.operators.sizing import spread_for_parsing
from smogline.session import configure
from smogline.sources.tables import read_table

#: Tables of raw JSON text, parsed right after the scan.
RAW_TEXT_TABLES = {"landing_files", "api_responses"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table ``name`` under ``data_dir``, with the session set up for the pipeline.

    Raw JSON text (landed files, saved responses) is spread over the
    cluster before it is parsed.
    """
    configure(spark)
    df = read_table(spark, data_dir, name)
    return spread_for_parsing(df) if name in RAW_TEXT_TABLES else df
