"""Zip centroids and delivery performance by distance and shipping lane."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, percentile

from shiplens.functions.measures import freight_ratio, great_circle_km, fraction_where
from shiplens.operators.joins import lookup_join
from shiplens.operators.statistics import most_frequent
from shiplens.sources.raw import RawTables
from shiplens.sources.scratch import output_folder, spill
from shiplens.sources.tables import Table
from shiplens.staging.geolocation import (
    median_zip_centroids,
    stage_geolocation,
    with_coordinates,
)
from shiplens.staging.marketplace import Marketplace


def zip_centroids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each zip prefix's median coordinates, most frequent state and point count."""
    points = spill(stage_geolocation(RawTables(spark, source).read("raw_geolocation")))
    centroids = (
        points.groupBy("zip_code_prefix")
        .agg(count("*").alias("point_count"))
        .join(median_zip_centroids(points), "zip_code_prefix")
        .join(
            most_frequent(points, ["zip_code_prefix"], "state"),
            "zip_code_prefix",
            "left",
        )
    )
    return Table(spark, output_folder(spark, target), "zip_centroids").replace(
        centroids
    )


def _get_deliveries_with_location(marketplace: Marketplace) -> DataFrame:
    return marketplace.with_customer(
        marketplace.deliveries("delivery_days", "is_late"), "left"
    )


def delivery_by_distance(
    spark: SparkSession, source: str, band_km: int = 250
) -> DataFrame:
    """Aggregate delivery days and late share by seller-to-customer distance band.

    Distances are measured between zip prefix centroids. Shipments missing either centroid are
    grouped in the null band.
    """
    marketplace = Marketplace(spark, source)
    centroids = marketplace.zip_centres()
    orders = with_coordinates(
        _get_deliveries_with_location(marketplace), centroids, "customer"
    )
    sellers = with_coordinates(marketplace.raw.read("raw_sellers"), centroids, "seller")
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return (
        lookup_join(marketplace.shipments(orders), sellers, "seller_id", "left")
        .withColumn("km", distance)
        .groupBy((floor(col("km") / band_km) * band_km).alias("band_km"))
        .agg(
            count("*").alias("shipments"),
            avg("km").alias("avg_distance_km"),
            avg("delivery_days").alias("avg_delivery_days"),
            fraction_where("is_late").alias("late_share"),
        )
    )


def lane_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute delivery days, late share and freight ratio per lane (seller to customer state)."""
    marketplace = Marketplace(spark, source)
    shipment_totals = (
        marketplace.items("seller_id")
        .filter(col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    )
    shipments = lookup_join(
        shipment_totals, _get_deliveries_with_location(marketplace), "order_id"
    )
    # Pre-aggregate to one row per lane and day count to bound the percentile's input size.
    histograms = (
        lookup_join(shipments, marketplace.raw.read("raw_sellers"), "seller_id", "left")
        .groupBy("seller_state", "customer_state", "delivery_days")
        .agg(
            count("*").alias("count"),
            count_if("is_late").alias("late"),
            F.sum("freight").alias("freight"),
            F.sum("price").alias("price"),
        )
    )
    percentiles = percentile("delivery_days", [0.5, 0.9], frequency=col("count"))
    return histograms.groupBy("seller_state", "customer_state").agg(
        F.sum("count").alias("shipments"),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
        (F.sum("late") / F.sum("count")).alias("late_share"),
        freight_ratio(F.sum("freight"), F.sum("price")).alias("freight_ratio"),
    )
