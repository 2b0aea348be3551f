"""Propagate deletes from the change feed to every table that references an order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
)

from shiplens.operators.frames import create_literal_df, union_all
from shiplens.operators.joins import lookup_join
from shiplens.sources.raw import RawTables
from shiplens.sources.scratch import output_folder, spill
from shiplens.sources.tables import Table
from shiplens.staging.updates import VERSION_COLUMNS, is_delete

_ORDER_KEYED_TABLES = (
    "raw_orders",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
    "review_followups",
)
_PURGED_TABLES = (*_ORDER_KEYED_TABLES, "order_updates", "raw_customers")


def erased_orders_purge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish copies of the tables without erased orders and return row counts per table.

    An order is erased if its latest update is a delete. Its items, payments, reviews and earlier
    updates are removed too, as is its customer record unless another order references it. Only its
    delete events remain in the feed, and its id is recorded in the ``erased_orders`` table.

    Rows are filtered before the copies in ``purged/`` are written, so removed rows never reach those
    files. The copies are replaced together, and only if the source has changed. Older versions may
    still contain orders erased since: expire them through retention, or use a new target.
    """
    raw = RawTables(spark, source)
    target = output_folder(spark, target)
    purged = RawTables(spark, f"{target}/purged")
    raw.require(_PURGED_TABLES)
    source_signatures = [raw.signature(name) for name in _PURGED_TABLES]
    if purged.facts().get("purged_from") != source_signatures:
        is_erased = max_by(is_delete(), struct(*VERSION_COLUMNS)).alias("is_erased")
        latest_state = raw.read("order_updates").groupBy("order_id").agg(is_erased)
        erasure_log = Table(spark, target, "erased_orders")
        erased_ids = erasure_log.replace(
            latest_state.filter("is_erased").select("order_id")
        )
        purged.replace(
            _remove_erased_orders(raw, erased_ids), purged_from=source_signatures
        )

    tagged_rows = union_all(
        tables.read(name).select(
            lit(name).alias("table_name"), lit(tables is raw).alias("was")
        )
        for tables in (raw, purged)
        for name in _PURGED_TABLES
    )
    rows_before = count_if("was")
    rows_after = count_if(~col("was"))
    counts = tagged_rows.groupBy("table_name").agg(
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("rows_removed"),
        rows_after.alias("rows_after"),
    )
    table_names = create_literal_df(spark, zip(_PURGED_TABLES), "table_name string")
    return table_names.join(counts, "table_name", "left").fillna(0)


def _remove_erased_orders(
    raw: RawTables, erased_ids: DataFrame
) -> dict[str, DataFrame]:
    erased_flags = erased_ids.withColumn("is_erased", lit(True))
    is_erased = isnotnull("is_erased")
    should_purge = col("goes")
    orders, updates = (
        lookup_join(raw.read(name), erased_flags, "order_id", "left")
        .withColumn("goes", condition)
        .drop("is_erased")
        for name, condition in (
            ("raw_orders", is_erased),
            ("order_updates", is_erased & ~is_delete()),
        )
    )
    customer_refs = orders.select("customer_id", should_purge).union(
        updates.select("customer_id", should_purge)
    )
    customers_to_purge = (
        customer_refs.groupBy("customer_id")
        .agg(bool_and(should_purge).alias("goes"))
        .filter(should_purge)
    )
    customers = lookup_join(
        raw.read("raw_customers"), spill(customers_to_purge), "customer_id", "left_anti"
    )
    filtered_tables = {
        name: lookup_join(raw.read(name), erased_ids, "order_id", "left_anti")
        for name in _ORDER_KEYED_TABLES
    }
    return filtered_tables | {
        "order_updates": updates.filter(~should_purge).drop("goes"),
        "raw_customers": customers,
    }
