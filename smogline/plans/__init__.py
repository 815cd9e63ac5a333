"""Runnable queries and jobs.

Query functions take ``(spark, data_dir)``: they read the input tables kept
under ``data_dir`` (one Parquet dataset per table) and return a DataFrame.
Jobs that write take explicit locations for the layers they touch.
"""
