"""Seller on-time shipping and delivery metrics, overall and over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, unix_date, when

from shiplens.functions.dates import hours_between
from shiplens.functions.measures import fraction_where
from shiplens.functions.parsing import parse_time
from shiplens.operators.frames import explode_records
from shiplens.operators.joins import lookup_join
from shiplens.operators.ordered import running_sum, scan
from shiplens.staging.marketplace import Marketplace
from shiplens.staging.orders import is_delivered


def rolling_late_rate(spark: SparkSession, source: str, days: int = 28) -> DataFrame:
    """Compute each seller's late delivery rate over a rolling window of calendar days."""
    market = Marketplace(spark, source)
    daily_counts = (
        market.shipments(market.deliveries("is_late"))
        .groupBy("seller_id", "delivery_date")
        .agg(count("*").alias("shipments"), count_if("is_late").alias("late"))
    )
    window = (
        Window.partitionBy("seller_id")
        .orderBy(unix_date("delivery_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    shipment_count = F.sum("shipments").over(window)
    late_count = F.sum("late").over(window)
    return daily_counts.select(
        "seller_id",
        "delivery_date",
        "shipments",
        shipment_count.alias(f"shipments_{days}d"),
        late_count.alias(f"late_{days}d"),
        (late_count / shipment_count).alias(f"late_share_{days}d"),
    )


def seller_shipping_sla(spark: SparkSession, source: str) -> DataFrame:
    """Count each seller's missed carrier handoff deadlines and how many also arrived late.

    A shipment's deadline is the latest shipping limit among its items.
    """
    market = Marketplace(spark, source)
    deadlines = (
        market.item_rows()
        .groupBy("order_id", "seller_id")
        .agg(F.max(parse_time("shipping_limit_date")).alias("deadline"))
        .dropna()
    )
    shipped_orders = market.orders().filter(col("carrier_ts").isNotNull())
    hours_overdue = hours_between("carrier_ts", "deadline")
    is_missed = hours_overdue > 0
    return (
        lookup_join(deadlines, shipped_orders, "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("shipments"),
            count_if(is_missed).alias("missed"),
            fraction_where(is_missed).alias("missed_share"),
            avg(when(is_missed, hours_overdue)).alias("avg_hours_over"),
            count_if(is_missed & col("is_late")).alias("missed_and_late"),
        )
    )


def seller_history_at_purchase(spark: SparkSession, source: str) -> DataFrame:
    """Compute point-in-time seller delivery metrics for each shipment, as of its purchase.

    No future data leaks in, so the columns are safe as model features. To avoid joining each
    purchase to all earlier deliveries, both are combined into one event timeline per seller and
    the metrics are computed from running sums.
    """
    market = Marketplace(spark, source)
    shipments = market.shipments(market.orders().filter(col("purchase_ts").isNotNull()))
    purchased_at = col("purchase_ts")
    delivered_at = col("recorded_delivery_ts")
    is_valid = (
        is_delivered() & col("is_late").isNotNull() & (delivered_at >= purchased_at)
    )
    purchase = {"at": purchased_at, "deliveries": 0, "days": 0, "late": 0}
    delivery = {
        "at": when(is_valid, delivered_at),
        "deliveries": 1,
        "days": col("delivery_days"),
        "late": col("is_late").cast("int"),
    }
    events = shipments.select(
        "order_id", "seller_id", explode_records([purchase, delivery])
    )
    timeline = scan(
        events.filter(col("at").isNotNull()),
        ["seller_id"],
        # Purchases sort first on ties, so their history excludes deliveries in the same second.
        ["at", "deliveries", "order_id"],
        prior_deliveries=running_sum("deliveries"),
        prior_days=running_sum("days"),
        prior_late=running_sum("late"),
    )
    return timeline.filter(col("deliveries") == 0).select(
        "order_id",
        "seller_id",
        "prior_deliveries",
        try_divide("prior_days", "prior_deliveries").alias("prior_avg_days"),
        try_divide("prior_late", "prior_deliveries").alias("prior_late_share"),
    )
