"""Derive one centroid per zip prefix from noisy geocoded addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shiplens.functions.parsing import parse_decimal
from shiplens.operators.joins import lookup_join
from shiplens.operators.statistics import exact_quantiles

MAX_LATITUDE = 90
MAX_LONGITUDE = 180


def stage_geolocation(raw_geolocation: DataFrame) -> DataFrame:
    """Deduplicate raw geolocation rows and keep those with a zip prefix and valid coordinates."""
    points = raw_geolocation.distinct().select(
        col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        parse_decimal("geolocation_lat").alias("lat"),
        parse_decimal("geolocation_lng").alias("lng"),
        col("geolocation_state").alias("state"),
    )
    return points.filter(
        col("zip_code_prefix").isNotNull()
        & (F.abs("lat") <= MAX_LATITUDE)
        & (F.abs("lng") <= MAX_LONGITUDE)
    )


def median_zip_centroids(points: DataFrame) -> DataFrame:
    """Return the median ``lat`` and ``lng`` per zip prefix.

    Unlike the mean, the median is robust to outliers such as coordinates missing a minus sign.
    """
    coordinates = points.unpivot("zip_code_prefix", ["lat", "lng"], "axis", "degrees")
    medians = exact_quantiles(
        coordinates, ["zip_code_prefix", "axis"], "degrees", {"median": 0.5}
    )
    return (
        medians.groupBy("zip_code_prefix").pivot("axis", ["lat", "lng"]).max("median")
    )


def with_coordinates(df: DataFrame, centroids: DataFrame, prefix: str) -> DataFrame:
    """Add the centroid of ``{prefix}_zip_code_prefix`` as ``{prefix}_lat`` and ``{prefix}_lng``.

    Both are null for unmatched zip prefixes.
    """
    prefixed = centroids.select(
        *[col(name).alias(f"{prefix}_{name}") for name in centroids.columns]
    )
    return lookup_join(df, prefixed, f"{prefix}_zip_code_prefix", "left")
