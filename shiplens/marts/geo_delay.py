"""Delivery delay by customer state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shiplens.functions.dates import DayMode, day_diff
from shiplens.operators.frames import hash_key
from shiplens.staging.orders import DELIVERED_TS, ESTIMATED_TS, is_delivered


def delay_by_state(
    orders: DataFrame, customers: DataFrame, mode: DayMode = "calendar"
) -> DataFrame:
    """Return the mean days from estimated to actual delivery and the order count per state.

    Both sides are pre-aggregated before the join. Newly landed files may contain any number of
    duplicates of a customer record, and that customer's orders are counted once per duplicate.
    """
    delay = day_diff(DELIVERED_TS, ESTIMATED_TS, mode)
    customer_delays = (
        orders.filter(is_delivered())
        .select(hash_key("customer_id"), delay.alias("delay"))
        .groupBy("customer_id")
        .agg(F.sum("delay").alias("delay_total"), count("delay").alias("orders"))
        .filter(col("orders") > 0)
    )
    customer_counts = customers.groupBy(hash_key("customer_id"), "customer_state").agg(
        count("*").alias("copies")
    )
    total_delay, order_count = (
        F.sum(col(name) * col("copies")) for name in ("delay_total", "orders")
    )
    return (
        customer_counts.join(customer_delays, "customer_id")
        .groupBy("customer_state")
        .agg(
            (total_delay / order_count).alias("avg_delay_days"),
            order_count.alias("delivered_orders"),
        )
    )
