"""Export the datasets for the dashboard's three charts.

Each job reads a stored mart, building it first if it is missing or stale, and replaces the extract
``dashboard/NAME`` in the target folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from shiplens.functions.measures import clamp
from shiplens.operators.ordered import row_number, scan
from shiplens.operators.sampling import stratified_sample
from shiplens.plans.warehouse import Warehouse
from shiplens.sources.tables import Table
from shiplens.staging.reviews import MAX_SCORE, MIN_SCORE


def get_extract_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table that stores the named dashboard extract."""
    return Table(warehouse.spark, f"{warehouse.target}/dashboard", name)


def _read_mart(warehouse: Warehouse, name: str, *upstream: str) -> DataFrame:
    warehouse.build([*upstream, name], resume=True)
    return warehouse.table(name).read()


def _reviewed_orders(warehouse: Warehouse) -> DataFrame:
    mart = _read_mart(warehouse, "review_vs_latency", "logistics_efficiency")
    return mart.filter(col("review_score").isNotNull())


def status_flow_edges(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the status flow as sorted source, target and value edges for a flow chart."""
    warehouse = Warehouse(spark, source, target)
    edges = _read_mart(warehouse, "order_status_flow").select(
        col("source_status").alias("source"),
        col("target_status").alias("target"),
        col("order_count").alias("value"),
    )
    sort_cols = ["source", "target"]
    return (
        get_extract_table(warehouse, "status_flow_edges")
        .replace(edges.orderBy(sort_cols))
        .orderBy(sort_cols)
    )


def geo_delay_ranked(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the customer states, ranked by average delay in descending order."""
    warehouse = Warehouse(spark, source, target)
    states = _read_mart(warehouse, "geo_delivery_delay")
    sort_cols = [desc("avg_delay_days"), asc_nulls_last("customer_state")]
    ranked = scan(states, [], sort_cols, position=row_number()).select(
        "position", *states.columns
    )
    extract = get_extract_table(warehouse, "geo_delay_ranked").replace(
        ranked.orderBy("position")
    )
    return extract.orderBy("position")


def reviewed_latency(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the review score and delay of every reviewed delivery."""
    warehouse = Warehouse(spark, source, target)
    return get_extract_table(warehouse, "reviewed_latency").replace(
        _reviewed_orders(warehouse)
    )


def review_scatter_sample(
    spark: SparkSession, source: str, target: str | None = None, per_score: int = 500
) -> DataFrame:
    """Export a weighted, stratified sample of reviewed deliveries, small enough for a browser.

    Most reviews give five stars, so a uniform sample would hide the rest. Instead ``per_score``
    orders are sampled per rounded score, and ``weight`` is the number of orders each represents.
    """
    warehouse = Warehouse(spark, source, target)
    rounded_score = F.round(clamp("review_score", MIN_SCORE, MAX_SCORE)).cast("bigint")
    orders = _reviewed_orders(warehouse).withColumn("stratum", rounded_score)
    sample = stratified_sample(orders, "stratum", "order_id", per_score).select(
        "order_id", "stratum", "review_score", "latency_days", "weight"
    )
    return get_extract_table(warehouse, "review_scatter_sample").replace(sample)
