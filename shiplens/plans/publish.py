"""Jobs that refresh a single asset, or report on the data quality checks of a whole layer.

Each asset job replaces its table in ``target``, stores the check results alongside it and
returns the stored rows.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from shiplens.plans.assets import layer
from shiplens.plans.warehouse import Warehouse
from shiplens.quality.checks import DataQualityError, format_failures

log = logging.getLogger(__name__)


def stg_orders(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the orders with parsed timestamps; ``strict`` raises on parse failures."""
    return Warehouse(spark, source, target).publish("stg_orders", strict=strict)


def stg_order_items(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish billable items with parsed numeric columns; ``strict`` raises on parse failures."""
    return Warehouse(spark, source, target).publish("stg_order_items", strict=strict)


def stg_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the products with an English category name."""
    return Warehouse(spark, source, target).publish("stg_products")


def order_status_flow(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish order counts for the shipped and delivered status transitions."""
    return Warehouse(spark, source, target).publish("order_status_flow")


def geo_delivery_delay(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the average delivery delay, relative to the estimate, per customer state."""
    return Warehouse(spark, source, target).publish("geo_delivery_delay")


def logistics_efficiency(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each delivery's duration, latency score and freight ratio, excluding outliers."""
    return Warehouse(spark, source, target).publish("logistics_efficiency")


def review_vs_latency(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each delivery's mean review score and delay, from the stored logistics mart."""
    warehouse = Warehouse(spark, source, target)
    warehouse.build(["logistics_efficiency"], resume=True)
    return warehouse.publish("review_vs_latency")


def customer_retention(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each unique customer's first and second purchase and the days between them."""
    return Warehouse(spark, source, target).publish("customer_retention")


def seller_performance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each seller's mean review score and delivery days, with a rank for each metric."""
    return Warehouse(spark, source, target).publish("seller_performance")


def dq_staging_report(
    spark: SparkSession, source: str, target: str | None = None, blocking: bool = False
) -> DataFrame:
    """Run the staging tables' checks and store the results; ``blocking`` raises on failure."""
    return _build_layer_report(Warehouse(spark, source, target), "staging", blocking)


def dq_mart_report(
    spark: SparkSession, source: str, target: str | None = None, blocking: bool = False
) -> DataFrame:
    """Run the marts' checks and store the results; ``blocking`` raises on failure."""
    return _build_layer_report(Warehouse(spark, source, target), "mart", blocking)


def _build_layer_report(
    warehouse: Warehouse, layer_name: str, blocking: bool
) -> DataFrame:
    results = warehouse.audit(layer(layer_name))
    report = warehouse.store_report(f"{layer_name}_report", results)
    if failure_message := format_failures(results):
        if blocking:
            raise DataQualityError(failure_message)
        log.warning(failure_message)
    return report
