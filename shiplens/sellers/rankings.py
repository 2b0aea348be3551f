"""Seller rankings by delivery speed, review score and revenue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, max_by, struct, try_divide

from shiplens.functions.dates import month_number
from shiplens.functions.parsing import WIDE_CENTS_TYPE
from shiplens.marts.sellers import rank_sellers
from shiplens.operators.effects import fit_two_way_effects
from shiplens.operators.joins import lookup_join
from shiplens.operators.ordered import group_sum, row_number, running_sum, scan
from shiplens.operators.ranking import with_dense_rank
from shiplens.staging.marketplace import Marketplace
from shiplens.staging.reviews import has_valid_score, parse_reviews


def seller_performance_deduped(spark: SparkSession, source: str) -> DataFrame:
    """Rank sellers by delivery speed and review score, weighting delivered orders equally.

    Reviews are deduplicated to the most recently answered one per order, since a later review
    supersedes an earlier one. Ties resolve to the lowest score.
    """
    market = Marketplace(spark, source)
    latest_scores = (
        parse_reviews(market.raw.read("raw_order_reviews").filter(has_valid_score()))
        .groupBy("order_id")
        .agg(max_by("score", struct("answered_ts", -col("score"))).alias("score"))
    )
    orders = market.deliveries("delivery_days").join(latest_scores, "order_id", "left")
    seller_metrics = (
        market.shipments(orders)
        .groupBy("seller_id")
        .agg(
            count("*").alias("delivered_orders"),
            count("score").alias("reviewed_orders"),
            avg("delivery_days").alias("avg_delivery_days"),
            avg("score").alias("avg_review_score"),
        )
    )
    return rank_sellers(seller_metrics)


def seller_monthly_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank sellers by delivery speed per month and compute the month-over-month rank change."""
    market = Marketplace(spark, source)
    monthly = (
        market.shipments(market.deliveries("delivery_days"))
        .groupBy("purchase_month", "seller_id")
        .agg(
            count("*").alias("shipments"),
            avg("delivery_days").alias("avg_delivery_days"),
        )
    )
    previous_month_window = (
        Window.partitionBy("seller_id")
        .orderBy(month_number("purchase_month"))
        .rangeBetween(-1, -1)
    )
    return (
        with_dense_rank(
            monthly, "speed_rank", "avg_delivery_days", "seller_id", ["purchase_month"]
        )
        .withColumn("previous_rank", F.max("speed_rank").over(previous_month_window))
        .withColumn("places_gained", col("previous_rank") - col("speed_rank"))
    )


def seller_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    """Rank sellers by revenue, with cumulative revenue share to measure market concentration."""
    market = Marketplace(spark, source)
    items = market.items("seller_id", "price_cents").filter(
        col("seller_id").isNotNull()
    )
    seller_revenue = (
        lookup_join(items, market.sales(), "order_id", "left_semi")
        .groupBy("seller_id")
        .agg(F.sum(col("price_cents").cast(WIDE_CENTS_TYPE)).alias("revenue_cents"))
    )
    return scan(
        seller_revenue,
        [],
        [desc("revenue_cents"), "seller_id"],
        position=row_number(),
        so_far=running_sum("revenue_cents"),
        total=group_sum("revenue_cents"),
    ).select(
        "seller_id",
        col("revenue_cents").try_cast("bigint"),
        "position",
        try_divide(col("revenue_cents").cast("double"), "total").alias("revenue_share"),
        try_divide(col("so_far").cast("double"), "total").alias("cumulative_share"),
    )


def seller_adjusted_speed(
    spark: SparkSession, source: str, penalty: float = 10.0
) -> DataFrame:
    """Estimate each seller's average delivery days, controlling for destination state.

    Delivery days are decomposed into seller and destination effects, so sellers are not penalized
    for serving remote states. ``penalty`` is the regularization strength: it acts like that many
    extra shipments of average speed, shrinking low-volume sellers toward the mean.
    """
    market = Marketplace(spark, source)
    shipments = market.shipments(
        market.with_customer(market.deliveries("delivery_days"))
    )
    effects = fit_two_way_effects(
        shipments, "seller_id", "customer_state", "delivery_days", penalty
    )
    return effects.select(
        "seller_id",
        col("row_count").alias("shipments"),
        col("raw_mean").alias("raw_avg_days"),
        col("adjusted_mean").alias("adjusted_days"),
    )
