"""Depot placement using demand-weighted k-means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shiplens.operators.clustering import fit_k_means, nearest_centroid
from shiplens.sources.scratch import checkpoint
from shiplens.staging.marketplace import Marketplace

_COORDINATE_COLUMNS = ("lat", "lng")
_GRID_DEGREES = 0.25


def depot_placement(spark: SparkSession, source: str, depots: int = 8) -> DataFrame:
    """Place depots close to demand, and assign every zip prefix with sales to its nearest depot.

    Each depot is the order-weighted centroid of the prefixes it serves. Distances are Euclidean in
    degrees, an adequate approximation within one country. Depots are numbered south to north.
    """
    market = Marketplace(spark, source)
    demand = (
        market.with_customer(market.sales())
        .groupBy(col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .agg(count("*").alias("order_count"))
    )
    zip_prefixes = checkpoint(market.zip_centres().join(demand, "zip_code_prefix"))
    centroids = fit_k_means(
        zip_prefixes, _COORDINATE_COLUMNS, col("order_count"), depots, _GRID_DEGREES
    )
    centroid_array = lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    centroid = centroid_array[col("depot") - 1]
    return zip_prefixes.withColumn(
        "depot", nearest_centroid(_COORDINATE_COLUMNS, centroids)["cluster"]
    ).withColumns({"depot_lat": centroid[0], "depot_lng": centroid[1]})
