"""Staged order items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shiplens.functions.parsing import parse_decimal, parse_integer
from shiplens.operators.frames import with_columns_once

NUMBER_COLUMNS = {
    "order_item_id": parse_integer,
    "price": parse_decimal,
    "freight_value": parse_decimal,
}


def is_billable(price: Column, freight: Column) -> Column:
    """Return whether an item's freight is positive and does not exceed its price."""
    return (freight > 0) & (freight <= price)


def parse_order_items(raw_items: DataFrame) -> DataFrame:
    """Parse the line number, price and freight. All rows and other columns pass through."""
    return raw_items.withColumns(
        {name: parse(name) for name, parse in NUMBER_COLUMNS.items()}
    )


def stage_order_items(raw_items: DataFrame) -> DataFrame:
    """Return typed, billable items. Duplicates and items with no matching order are kept."""
    amounts = {name: parse_decimal(name) for name in ("price", "freight_value")}
    return (
        with_columns_once(raw_items, amounts)
        .filter(is_billable(col("price"), col("freight_value")))
        .withColumn("order_item_id", parse_integer("order_item_id"))
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Aggregate ``item_count``, ``items_price_total`` and ``freight_total`` per order."""
    return items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        F.sum("price").alias("items_price_total"),
        F.sum("freight_value").alias("freight_total"),
    )
