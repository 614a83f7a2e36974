"""The geography dimension: zip prefixes with their usual city and state, and their centre."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.keys import new_member_keys

GEOGRAPHY_COLUMNS = ["geography_key", "zip_code", "city", "state", "latitude", "longitude"]


def full_zip(prefix: str) -> Column:
    """A zip prefix with the leading zeros that it lost; other text stays as it is."""
    return F.when(F.col(prefix).rlike("^[0-9]{1,4}$"), F.lpad(prefix, 5, "0")).otherwise(F.col(prefix))


@F.pandas_udf(T.StringType())
def plain_city(city: pd.Series) -> pd.Series:
    """Lower case, no outer spaces, accents composed. Spark has no function for the last."""
    return city.map(lambda name: unicodedata.normalize("NFC", name.lower()).strip(" "), na_action="ignore")


def build_dim_geography(
    geolocation: DataFrame, customers: DataFrame, sellers: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """One row per zip prefix of the three feeds; prefixes in ``existing`` keep their keys.

    City and state are the pair on most rows of the points and customers, the lowest
    state and then city among equals. Rows are counted per distinct text before any
    city is cleaned, so Python sees each spelling once. Rows without a prefix give none.
    """
    points = geolocation.select(
        full_zip("geolocation_zip_code_prefix").alias("zip_code"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
    )
    homes = customers.select(
        full_zip("customer_zip_code_prefix").alias("zip_code"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )
    named = points.select("zip_code", "city", "state").unionByName(homes).where(F.col("city").isNotNull())
    spellings = named.groupBy("zip_code", "city", "state").agg(F.count(F.lit(1)).alias("n"))
    pairs = spellings.groupBy("zip_code", plain_city("city").alias("city"), "state").agg(F.sum("n").alias("n"))
    rank = F.struct(-F.col("n"), F.col("state").isNull(), "state", "city")
    usual = pairs.groupBy("zip_code").agg(F.min_by(F.struct("city", "state"), rank).alias("usual"))
    centres = points.groupBy("zip_code").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    prefixes = (
        centres.select("zip_code")
        .unionByName(homes.select("zip_code"))
        .unionByName(sellers.select(full_zip("seller_zip_code_prefix").alias("zip_code")))
        .where(F.col("zip_code").isNotNull())
        .distinct()
    )
    if existing is not None:
        prefixes = prefixes.unionByName(existing.select("zip_code")).distinct()
    rows = prefixes.join(usual, "zip_code", "left").join(centres, "zip_code", "left").select(
        "zip_code", "usual.city", "usual.state", "latitude", "longitude"
    )
    return new_member_keys(rows, existing, ["zip_code"], "geography_key").select(*GEOGRAPHY_COLUMNS)
