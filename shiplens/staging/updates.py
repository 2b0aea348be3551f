"""Staged order change feed (CDC)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from shiplens.functions.dates import ntz_to_utc_timestamp

# Sort key for updates to the same order; the greatest value is the latest update.
VERSION_COLUMNS = ("changed_at", "update_id")


def is_delete() -> Column:
    """Return whether an update deletes its order. Any other operation is a full-record upsert."""
    return col("operation") == "delete"


def stage_updates(order_updates: DataFrame) -> DataFrame:
    """Interpret the feed's timezone-naive timestamps as UTC and map ``operation`` to ``is_deleted``.

    The status is always null for deletes. The order's own timestamps remain raw strings.
    """
    return order_updates.withColumns(
        {
            "changed_at": ntz_to_utc_timestamp("changed_at"),
            "received_at": ntz_to_utc_timestamp("received_at"),
            "order_status": when(~is_delete(), col("order_status")),
            "is_deleted": is_delete(),
        }
    ).drop("operation")


def as_updates(raw_orders: DataFrame) -> DataFrame:
    """Convert exported orders to staged updates that sort before every real update."""
    return raw_orders.withColumns(
        {
            "update_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp"),
            "is_deleted": lit(False),
        }
    )
