"""Seller performance by delivery speed and review score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    try_divide,
)

from shiplens.functions.dates import DayMode
from shiplens.functions.parsing import parse_decimal
from shiplens.marts.logistics import compute_delivery_durations
from shiplens.operators.frames import hash_key
from shiplens.operators.ranking import with_dense_rank


def rank_sellers(sellers: DataFrame) -> DataFrame:
    """Add a rank for ``avg_delivery_days``, fastest first, and ``avg_review_score``, best first."""
    by_speed = with_dense_rank(
        sellers, "fulfillment_speed_rank", "avg_delivery_days", "seller_id"
    )
    return with_dense_rank(
        by_speed, "review_score_rank", "avg_review_score", "seller_id", descending=True
    )


def rate_sellers(
    orders: DataFrame,
    items: DataFrame,
    raw_reviews: DataFrame,
    mode: DayMode = "calendar",
) -> DataFrame:
    """Compute and rank the mean review score and delivery days of sellers with a delivered order.

    Metrics are aggregated over *records* at the grain of seller, order row and review row. An order
    without reviews has a single unscored record, and an order reviewed twice counts twice, including
    in ``delivered_orders``. The ``seller_performance_deduped`` report weights all orders equally.
    """
    # Every side is already aggregated by order, so the joins need no additional shuffle.
    # Wrap seller_id in a struct so that collect_set keeps nulls.
    order_sellers = items.groupBy(hash_key("order_id")).agg(
        collect_set(struct("seller_id")).alias("sellers")
    )
    seller_metrics = (
        order_sellers.join(_compute_order_totals(orders, raw_reviews, mode), "order_id")
        .select("*", inline("sellers"))
        .groupBy("seller_id")
        .agg(
            try_divide(F.sum("score_total"), F.sum("scored_records")).alias(
                "avg_review_score"
            ),
            (F.sum("days_total") / F.sum("records")).alias("avg_delivery_days"),
            F.sum("records").alias("delivered_orders"),
        )
    )
    return rank_sellers(seller_metrics).select(
        "seller_id",
        "avg_review_score",
        "avg_delivery_days",
        "fulfillment_speed_rank",
        "review_score_rank",
        "delivered_orders",
    )


def _compute_order_totals(
    orders: DataFrame, raw_reviews: DataFrame, mode: DayMode
) -> DataFrame:
    """Compute each order's record totals by multiplying counts, which avoids join fan-out."""
    deliveries = (
        compute_delivery_durations(orders, mode)
        .groupBy(hash_key("order_id"))
        .agg(
            count("delivery_days_actual").alias("order_rows"),
            F.sum("delivery_days_actual").alias("days"),
        )
        .filter(col("order_rows") > 0)
    )
    reviews = (
        raw_reviews.select(
            hash_key("order_id"), parse_decimal("review_score").alias("score")
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("review_rows"),
            count("score").alias("scored_rows"),
            F.sum("score").alias("scores"),
        )
    )
    order_rows = col("order_rows")
    review_rows = coalesce("review_rows", lit(1))
    return deliveries.join(reviews, "order_id", "left").select(
        "order_id",
        (order_rows * review_rows).alias("records"),
        (col("days") * review_rows).alias("days_total"),
        (order_rows * col("scored_rows")).alias("scored_records"),
        (order_rows * col("scores")).alias("score_total"),
    )
