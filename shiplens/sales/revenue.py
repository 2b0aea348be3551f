"""Revenue by category, state and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, grouping, lit, struct, when

from shiplens.functions.measures import freight_ratio
from shiplens.operators.joins import lookup_join
from shiplens.staging.marketplace import Marketplace


def category_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compare product categories on revenue, freight ratio, delivery time and reviews.

    Review scores and delivery days are order-level metrics, so each order counts once per category,
    regardless of how many units it contains.
    """
    marketplace = Marketplace(spark, source)
    orders_df = marketplace.deliveries().join(
        marketplace.order_scores(), "order_id", "left"
    )
    delivered_items_df = lookup_join(
        marketplace.items("product_id", "seller_id"), orders_df, "order_id"
    )
    categorized_df = marketplace.with_category(delivered_items_df)
    # Aggregate by (category, order) and by (category, seller) in a single pass.
    grouped_df = categorized_df.groupingSets(
        [["category", "order_id"], ["category", "seller_id"]],
        "category",
        "order_id",
        "seller_id",
    ).agg(
        struct(
            count("*").alias("items"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"),
            F.max("score").alias("score"),
            F.max("delivery_days").alias("days"),
        ).alias("figures")
    )
    order_metrics = when(col("order_id").isNotNull(), col("figures"))
    return grouped_df.groupBy("category").agg(
        F.sum(order_metrics["items"]).alias("item_count"),
        count("order_id").alias("order_count"),
        count("seller_id").alias("seller_count"),
        F.sum(order_metrics["price"]).alias("price_total"),
        freight_ratio(
            F.sum(order_metrics["freight"]), F.sum(order_metrics["price"])
        ).alias("freight_ratio"),
        avg(order_metrics["score"]).alias("avg_review_score"),
        avg(order_metrics["days"]).alias("avg_delivery_days"),
    )


def revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue by month, state and category, with subtotals and a grand total.

    ``level`` is the number of dimensions a row is grouped by, which distinguishes subtotal nulls
    from an unknown state or category.

    An order has one month and one state but may span categories. Pre-aggregating its items both per
    category and in total lets all four levels count orders without a distinct aggregation.
    """
    marketplace = Marketplace(spark, source)
    metric_columns = ("item_count", "order_count", "price_total", "freight_total")
    sum_exprs = [F.sum(name).alias(name) for name in metric_columns]
    order_rollup_df = (
        marketplace.with_category(marketplace.items("product_id"))
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            (grouping("category") == 1).alias("is_whole_order"),
            count("*").alias("item_count"),
            lit(1).alias("order_count"),
            F.sum("price").alias("price_total"),
            F.sum("freight_value").alias("freight_total"),
        )
    )
    base_totals_df = (
        lookup_join(
            order_rollup_df,
            marketplace.with_customer(marketplace.sales(), "left"),
            "order_id",
        )
        .groupBy("purchase_month", "customer_state", "category", "is_whole_order")
        .agg(*sum_exprs)
    )
    level = col("level")
    rollup_levels = when(col("is_whole_order"), lit([0, 1, 2])).otherwise(lit([3]))
    return (
        base_totals_df.withColumn("level", explode(rollup_levels.cast("array<bigint>")))
        .groupBy(
            level,
            when(level >= 1, col("purchase_month")).alias("purchase_month"),
            when(level >= 2, col("customer_state")).alias("customer_state"),
            "category",
        )
        .agg(*sum_exprs)
    )
