"""Stations that are listed more than once under different spellings of their name."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.operators.components import lowest_linked
from smogline.operators.nearest import located, pairs_within

#: Listings of a station lie at most this far apart.
SAME_PLACE_M = 1_000.0
_OTHER_CHARACTERS = re.compile(r"[\W_]+")


def plain_name(name: str) -> str:
    """``name`` in lower case, without accents, and with one blank for everything between letters and digits."""
    letters = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return _OTHER_CHARACTERS.sub(" ", letters.lower()).strip()


def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def with_common_id(sites: DataFrame) -> DataFrame:
    """Every station with the lowest id among its listings and their number.

    Two listings are the same station when their names are alike (see :func:`plain_name`) and not empty and
    they lie within a kilometre, or when others link them. Takes location_id, site_name, latitude and longitude.

    Listings at the same point are linked to the lowest id there. Only different points of one
    name in neighbouring cubes are compared, so a name that is common everywhere costs little.
    """
    plain = F.pandas_udf(_plain_names, "string")
    named = sites.select("location_id", "latitude", "longitude", plain("site_name").alias("name"))
    named = named.where((F.col("name") != "") & located(F.col("latitude"), F.col("longitude")))
    points = named.groupBy("name", "latitude", "longitude").agg(F.min("location_id").alias("a"))
    same_point = named.join(points, ["name", "latitude", "longitude"]).select("a", F.col("location_id").alias("b"))
    close = pairs_within(points, points.withColumnRenamed("a", "b"), ["name"], SAME_PLACE_M).where("a < b")
    groups = lowest_linked(same_point.where("a <> b").unionAll(close.select("a", "b")))
    common = F.coalesce("lowest", "location_id").alias("common_id")
    found = sites.select("location_id").join(groups, F.col("location_id") == F.col("id"), "left").select("location_id", common)
    return found.join(found.groupBy("common_id").agg(F.count(F.lit(1)).alias("listings")), "common_id").select("location_id", "common_id", "listings")
