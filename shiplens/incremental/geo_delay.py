"""Delivery delay by state, maintained incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from shiplens.incremental.feed import DEFAULT_BATCHES, consume_feed
from shiplens.incremental.totals import ContributionLedger, IncrementalAggregate
from shiplens.operators.joins import lookup_join
from shiplens.sources.raw import RawTables
from shiplens.sources.scratch import output_folder, spill
from shiplens.sources.tables import KeyedTable, Table
from shiplens.staging.orders import is_delivered, order_timeline
from shiplens.staging.updates import VERSION_COLUMNS, as_updates


def create_delay_ledger(spark: SparkSession, output_dir: str) -> ContributionLedger:
    """Create the ledger that tracks each order's state and delay in the ``current_geo_delay`` mart."""
    mart = IncrementalAggregate(
        Table(spark, output_dir, "current_geo_delay"),
        by=["customer_state"],
        sums=["delivered_orders", "delay_days"],
        derived={"avg_delay_days": col("delay_days") / col("delivered_orders")},
    )
    return ContributionLedger(
        KeyedTable(spark, output_dir, "geo_delay_entries", ["order_id"]),
        VERSION_COLUMNS,
        mart,
    )


def with_delay_entries(updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Add an ``entry`` column with each staged update's contribution to the mart, or null if none."""
    addresses = customers.select(
        "customer_id", struct("customer_state").alias("address")
    )
    is_eligible = (
        is_delivered() & col("latency_days").isNotNull() & col("address").isNotNull()
    )
    entry = struct(
        "address.customer_state",
        lit(1).alias("delivered_orders"),
        col("latency_days").alias("delay_days"),
    )
    orders = lookup_join(order_timeline(updates), addresses, "customer_id", "left")
    return orders.withColumn("entry", when(is_eligible, entry))


def filter_batch_customers(updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the customers referenced by a batch of updates.

    The ids are materialized so Spark knows their size and can broadcast a small batch instead of
    shuffling all customers.
    """
    customer_ids = spill(updates.select("customer_id").distinct())
    return customers.join(customer_ids, "customer_id", "left_semi")


def geo_delay_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update and return the delivery delay by state.

    For each changed order, the previous contribution is subtracted from the stored sums and the new
    one is added.
    """
    raw = RawTables(spark, source)
    customers = raw.read("raw_customers")
    ledger = create_delay_ledger(spark, output_folder(spark, target))
    if not ledger.entries.table.exists():
        ledger.post(with_delay_entries(as_updates(raw.read("raw_orders")), customers))

    def process_batch(updates: DataFrame, **checkpoint: str) -> None:
        ledger.post(
            with_delay_entries(updates, filter_batch_customers(updates, customers)),
            **checkpoint
        )

    consume_feed(raw, ledger.entries.table, batches, process_batch)
    ledger.settle()
    return ledger.totals.table.read().select(
        "customer_state", "avg_delay_days", "delivered_orders"
    )
