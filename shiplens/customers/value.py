"""Customer purchase history and lifetime value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when, zeroifnull

from shiplens.functions.dates import day_diff
from shiplens.operators.ordered import first_value, previous_value, row_number, scan
from shiplens.sources.scratch import checkpoint
from shiplens.staging.items import order_totals
from shiplens.staging.marketplace import PERSON_KEY, Marketplace

FIRST_YEAR_DAYS = 365


def get_sales_with_value(marketplace: Marketplace) -> DataFrame:
    """Return sales with a ``value`` column: price plus freight of billable items, or 0 if none."""
    return (
        marketplace.sales()
        .join(order_totals(marketplace.items()), "order_id", "left")
        .withColumn(
            "value", zeroifnull(col("items_price_total") + col("freight_total"))
        )
    )


def purchase_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Number each customer's purchases chronologically, with days since the previous and first."""
    purchases = (
        Marketplace(spark, source)
        .purchases()
        .select("order_id", PERSON_KEY, "purchase_ts")
    )
    return scan(
        purchases,
        [PERSON_KEY],
        ["purchase_ts", "order_id"],
        purchase_number=row_number(),
        previous_ts=previous_value("purchase_ts"),
        first_ts=first_value("purchase_ts"),
    ).select(
        *purchases.columns,
        "purchase_number",
        day_diff("purchase_ts", "previous_ts").alias("days_since_previous"),
        day_diff("purchase_ts", "first_ts").alias("days_since_first"),
    )


def customer_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute each customer's purchase count, lifetime value, first-year value and recency.

    Recency is relative to the dataset's latest purchase rather than the current date, so reruns on
    the same data are deterministic.
    """
    marketplace = Marketplace(spark, source)
    # Pre-aggregate by customer and date so each window partition has at most one row per date.
    daily_totals = (
        marketplace.with_person(get_sales_with_value(marketplace))
        .groupBy(PERSON_KEY, "purchase_date")
        .agg(
            count("*").alias("purchases"),
            F.min("purchase_ts").alias("first_ts"),
            F.max("purchase_ts").alias("last_ts"),
            F.sum("value").alias("value"),
        )
    )
    first_date = F.min("purchase_date").over(Window.partitionBy(PERSON_KEY))
    customer_totals = checkpoint(
        daily_totals.withColumn(
            "in_first_year", datediff("purchase_date", first_date) < FIRST_YEAR_DAYS
        )
        .groupBy(PERSON_KEY)
        .agg(
            F.sum("purchases").alias("purchase_count"),
            F.min("first_ts").alias("first_purchase_ts"),
            F.max("last_ts").alias("last_purchase_ts"),
            F.sum("value").alias("lifetime_value"),
            (F.sum("value") / F.sum("purchases")).alias("avg_order_value"),
            F.sum(when(col("in_first_year"), col("value"))).alias("first_year_value"),
        )
    )
    observation_end = customer_totals.agg(F.max("last_purchase_ts")).scalar()
    return customer_totals.withColumn(
        "recency_days", day_diff(observation_end, "last_purchase_ts")
    )
