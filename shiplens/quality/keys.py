"""Audits of the raw tables for duplicate keys and orphaned foreign keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from shiplens.operators.frames import explode_records, fingerprint, union_all
from shiplens.operators.joins import find_orphan_keys
from shiplens.sources.raw import RawTables
from shiplens.staging.items import is_billable, parse_order_items
from shiplens.staging.marketplace import Marketplace

# Expected unique keys for each table: key name -> key columns.
UNIQUE_KEYS = {
    "raw_orders": {"order": ("order_id",)},
    "raw_order_items": {"order_item": ("order_id", "order_item_id")},
    "raw_order_payments": {"order_payment": ("order_id", "payment_sequential")},
    "raw_order_reviews": {"review": ("review_id",), "reviewed_order": ("order_id",)},
}

# Foreign key relationships: name -> (foreign key column, referenced column).
LINKS = {
    "item_order": ("raw_order_items.order_id", "raw_orders.order_id"),
    "payment_order": ("raw_order_payments.order_id", "raw_orders.order_id"),
    "review_order": ("raw_order_reviews.order_id", "raw_orders.order_id"),
    "item_product": ("raw_order_items.product_id", "raw_products.product_id"),
    "item_seller": ("raw_order_items.seller_id", "raw_sellers.seller_id"),
    "order_customer": ("raw_orders.customer_id", "raw_customers.customer_id"),
    "product_category": (
        "raw_products.product_category_name",
        "raw_category_translation.product_category_name",
    ),
    "customer_zip": (
        "raw_customers.customer_zip_code_prefix",
        "raw_geolocation.geolocation_zip_code_prefix",
    ),
}


def dq_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates from conflicting records.

    ``version_count`` is the number of distinct rows for the key: 1 means the row was exported more
    than once and is safe to deduplicate, while a higher count means the records conflict.
    """
    raw = RawTables(spark, source)
    return (
        union_all(
            _count_row_copies_per_key(raw.read(table), keys)
            for table, keys in UNIQUE_KEYS.items()
        )
        .groupBy("key_name", "key_1", "key_2")
        .agg(F.sum("copies").alias("row_count"), count("*").alias("version_count"))
        .filter(col("row_count") > 1)
    )


def _count_row_copies_per_key(
    df: DataFrame, keys: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Return the occurrence count of each distinct row, once per key with no null columns."""

    def build_key_record(
        name: str, first_column: str, second_column: str | None = None
    ) -> dict[str, Column | str]:
        return {
            "key_name": name,
            "key_1": col(first_column),
            "key_2": col(second_column) if second_column else lit(None).cast("string"),
            "is_filled": col(first_column).isNotNull()
            & col(second_column or first_column).isNotNull(),
        }

    key_columns = sorted({name for columns in keys.values() for name in columns})
    return (
        df.groupBy(fingerprint(df.columns), *key_columns)
        .agg(count("*").alias("copies"))
        .select(
            "copies",
            explode_records(
                build_key_record(name, *columns) for name, columns in keys.items()
            ),
        )
        .filter("is_filled")
    )


def dq_orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    """List the orphaned foreign keys in the raw tables, including null keys."""
    raw = RawTables(spark, source)

    def find_orphans(relationship: str, foreign_key: str, parent_key: str) -> DataFrame:
        child_table, child_column = foreign_key.split(".")
        parent_table, parent_column = parent_key.split(".")
        orphans_df = find_orphan_keys(
            raw.read(child_table), child_column, raw.read(parent_table), parent_column
        )
        return orphans_df.select(lit(relationship).alias("link"), "*")

    return union_all(
        find_orphans(relationship, *columns) for relationship, columns in LINKS.items()
    )


def orders_without_items(spark: SparkSession, source: str) -> DataFrame:
    """List the orders without a billable item, and whether staging dropped their items."""
    marketplace = Marketplace(spark, source)
    item_counts_df = (
        parse_order_items(marketplace.raw.read("raw_order_items"))
        .groupBy("order_id")
        .agg(
            count("*").alias("rows"),
            count_if(is_billable(col("price"), col("freight_value"))).alias("billable"),
        )
    )
    return (
        marketplace.orders()
        .join(item_counts_df, "order_id", "left")
        .filter(zeroifnull("billable") == 0)
        .select(
            "order_id",
            "order_status",
            zeroifnull("rows").alias("raw_item_rows"),
            when(col("rows").isNull(), "no_items")
            .otherwise("all_filtered")
            .alias("reason"),
        )
    )
