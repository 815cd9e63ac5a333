"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames of documents or pages;
:mod:`smogline.llm.queries` applies them to whole tables.
"""
