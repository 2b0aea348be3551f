"""Top-selling products and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from shiplens.operators.cooccurrence import ItemCooccurrence
from shiplens.operators.graphs import connected_components
from shiplens.operators.joins import lookup_join
from shiplens.operators.sketches import heavy_hitters
from shiplens.sources.scratch import spill
from shiplens.staging.marketplace import Marketplace


def _basket_contents(spark: SparkSession, source: str) -> DataFrame:
    return spill(Marketplace(spark, source).baskets().toDF("basket", "item"))


def products_bought_together(
    spark: SparkSession, source: str, partners: int = 5, min_orders: int = 2
) -> DataFrame:
    """List the most frequently co-purchased products for each product.

    ``confidence`` is the share of the product's orders that contain the partner. ``lift`` divides
    that by the partner's share of all orders, so a value above 1 indicates a positive association.
    """
    basket_items_df = _basket_contents(spark, source)
    top_pairs_df = ItemCooccurrence(basket_items_df, min_orders).best(partners)
    top_pairs_df = top_pairs_df.toDF(
        "product_id", "partner_id", "shared_orders", "position"
    )
    order_counts_df = basket_items_df.groupBy("item").count()
    for role in ("product", "partner"):
        top_pairs_df = lookup_join(
            top_pairs_df,
            order_counts_df.toDF(f"{role}_id", f"{role}_orders"),
            f"{role}_id",
        )
    total_orders = basket_items_df.agg(count_distinct("basket")).scalar()
    confidence = col("shared_orders") / col("product_orders")
    return top_pairs_df.select(
        "product_id",
        "partner_id",
        "position",
        "shared_orders",
        confidence.alias("confidence"),
        (confidence * total_orders / col("partner_orders")).alias("lift"),
    )


def product_families(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Group frequently co-purchased products into families for inventory planning.

    Two products are linked if they share at least ``min_orders`` orders. Each family is a connected
    component of that graph, identified by its smallest product id.
    """
    cooccurrence = ItemCooccurrence(_basket_contents(spark, source), min_orders)
    members_df = connected_components(cooccurrence.spanning_pairs()).toDF(
        "product_id", "family_id"
    )
    family_sizes_df = members_df.groupBy("family_id").agg(
        count("*").alias("family_size")
    )
    link_counts_df = cooccurrence.counts().toDF("product_id", "link_count")
    return lookup_join(
        members_df.join(link_counts_df, "product_id"), family_sizes_df, "family_id"
    ).select("product_id", "family_id", "family_size", "link_count")


def approx_top_products(
    spark: SparkSession, source: str, min_share: float = 0.001
) -> DataFrame:
    """Find the products with at least ``min_share`` of all units, using a heavy hitters sketch.

    This avoids counting every product. Counts may be off by up to ``min_share / 4`` of all units,
    so products with a share as low as ``min_share / 2`` may also appear.
    """
    items_df = Marketplace(spark, source).item_rows()
    return heavy_hitters(items_df, "product_id", min_share).toDF(
        "product_id", "estimated_units", "total_units"
    )
