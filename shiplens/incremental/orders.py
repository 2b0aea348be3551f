"""Maintain a table of staged orders by upserting updates from the change feed."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc, when, zeroifnull

from shiplens.functions.dates import utc_date
from shiplens.incremental.feed import DEFAULT_BATCHES, consume_feed
from shiplens.operators.ranking import latest_per_key
from shiplens.sources.buckets import with_bucket, filter_by_keys
from shiplens.sources.raw import RawTables
from shiplens.sources.scratch import output_folder, spill
from shiplens.sources.tables import Table
from shiplens.staging.orders import (
    PURCHASE_TS,
    STAGED_COLUMNS,
    is_delivered,
    stage_orders,
)
from shiplens.staging.updates import VERSION_COLUMNS, as_updates


class OrderStore:
    """A table with one record per order, partitioned by purchase month.

    Updates affect recent orders, so a merge rewrites few partitions. Each record stores the version
    of the update it came from, and deleted orders are kept as tombstones in a separate partition.
    This allows stale, late-arriving updates to be detected.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = Table(spark, output_dir, "current_orders")
        self.first_load = Table(spark, output_dir, "loaded_months")

    def read(self) -> DataFrame:
        """Return the non-deleted orders with their ``last_update_id``."""
        records = self.table.read().filter(~col("is_deleted"))
        return records.select(*STAGED_COLUMNS, col("update_id").alias("last_update_id"))

    def load(self, raw_orders: DataFrame) -> None:
        """Run the initial load from the export if needed, and record its monthly order counts."""
        if not self.table.exists():
            records = _to_order_records(as_updates(raw_orders)).distinct()
            self.table.replace_parts(
                records.withColumn("part", _partition_key()), "part", []
            )
        if not self.first_load.exists():
            orders_by_month = self.read().groupBy(
                _purchase_month().alias("purchase_month")
            )
            counts = orders_by_month.agg(count("*").alias("orders_before"))
            self.first_load.replace(counts, folders=self.table.manifest().parts)

    def merge(self, updates: DataFrame, **metadata: Any) -> None:
        """Upsert staged updates. The merge is idempotent and independent of update order."""
        incoming = spill(_newest(_to_order_records(updates)))
        matched = spill(filter_by_keys(self.table.read(), incoming, "order_id"))
        # Safe to collect: at most one partition name per calendar month.
        partitions = matched.unionByName(incoming).select(_partition_key()).distinct()
        affected_partitions = [partition for (partition,) in partitions.collect()]
        existing = self.table.read(affected_partitions)
        latest_records = _newest(matched.unionByName(incoming))
        merged = existing.join(incoming, "order_id", "left_anti").unionByName(
            latest_records
        )
        self.table.replace_parts(
            merged.withColumn("part", _partition_key()),
            "part",
            affected_partitions,
            **metadata
        )

    def catch_up(self, raw: RawTables, batches: int) -> None:
        """Run the initial load if needed, then merge all pending updates."""
        self.load(raw.read("raw_orders"))
        consume_feed(raw, self.table, batches, self.merge)


def _to_order_records(updates: DataFrame) -> DataFrame:
    records = stage_orders(updates).select(
        *STAGED_COLUMNS, *VERSION_COLUMNS, "is_deleted"
    )
    return with_bucket(records, "order_id")


def _newest(records: DataFrame) -> DataFrame:
    return latest_per_key(records, ["order_id"], VERSION_COLUMNS)


def _purchase_month() -> Column:
    return trunc(utc_date(PURCHASE_TS), "month")


def _month_partition(month: Column) -> Column:
    return coalesce(month.cast("string"), lit("undated"))


def _partition_key() -> Column:
    return when(col("is_deleted"), "deleted").otherwise(
        _month_partition(_purchase_month())
    )


def orders_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the change feed into the orders table and return the current orders."""
    store = OrderStore(spark, output_folder(spark, target))
    store.catch_up(RawTables(spark, source), batches)
    return store.read()


def orders_month_backfill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the whole feed in a single batch and compare each purchase month with the export.

    A month is flagged as ``rewritten`` if its files have been replaced since the initial load.
    """
    store = OrderStore(spark, output_folder(spark, target))
    store.catch_up(RawTables(spark, source), batches=1)
    initial_partitions = store.first_load.facts()["folders"]
    current_partitions = store.table.manifest().parts
    unchanged_partitions = [
        name
        for name, path in initial_partitions.items()
        if current_partitions.get(name) == path
    ]
    current_orders = store.read().select(
        _purchase_month().alias("purchase_month"),
        lit(1).alias("orders_after"),
        is_delivered().cast("int").alias("delivered_after"),
    )
    count_columns = ("orders_before", "orders_after", "delivered_after")
    return (
        current_orders.unionByName(store.first_load.read(), allowMissingColumns=True)
        .groupBy("purchase_month")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_columns])
        .withColumn(
            "rewritten",
            ~_month_partition(col("purchase_month")).isin(unchanged_partitions),
        )
    )
