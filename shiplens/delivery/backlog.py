"""Daily backlog of open orders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lead,
    sequence,
    unix_date,
    when,
)

from shiplens.operators.frames import explode_records
from shiplens.operators.joins import lookup_join
from shiplens.sources.scratch import checkpoint
from shiplens.staging.marketplace import Marketplace

_BALANCE_COLUMNS = ("open_orders", "overdue_orders", "purchase_days")


def daily_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count each state's open and overdue orders at the end of every day with a sale.

    To avoid a range join between orders and dates, each order emits at most three deltas to its
    state's balances. A running sum by date within each state gives the backlog.
    """
    marketplace = Marketplace(spark, source)
    deltas = checkpoint(
        _compute_daily_deltas(marketplace.with_customer(marketplace.sales(), "left"))
    )
    calendar = _assign_report_indexes(deltas)
    report_dates = calendar.filter("is_reported").select(
        "report", col("date").alias("report_date")
    )

    state_window = Window.partitionBy("customer_state").orderBy("date")
    balances = lookup_join(deltas, calendar, "date").select(
        "customer_state",
        "report",
        coalesce(lead("report").over(state_window), "report_count").alias(
            "outdated_in"
        ),
        *[F.sum(name).over(state_window).alias(name) for name in _BALANCE_COLUMNS],
    )
    is_reportable = (col("open_orders") > 0) & (col("report") < col("outdated_in"))
    report_index = explode(sequence("report", col("outdated_in") - 1))
    daily_balances = balances.filter(is_reportable).withColumn("report", report_index)
    total_age = unix_date("report_date") * col("open_orders") - col("purchase_days")
    return lookup_join(daily_balances, report_dates, "report").select(
        "report_date",
        "customer_state",
        "open_orders",
        "overdue_orders",
        (total_age / col("open_orders")).alias("avg_age_days"),
    )


def _assign_report_indexes(deltas: DataFrame) -> DataFrame:
    """Map each delta date to the zero-based index of the first ``report`` that includes it.

    The unpartitioned windows are safe because their input has only one row per date.
    """
    dates = deltas.groupBy("date").agg(bool_or("has_sale").alias("is_reported"))
    preceding_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    report_count = count_if("is_reported")
    return dates.withColumns(
        {
            "report": report_count.over(preceding_window),
            "report_count": report_count.over(full_window),
        }
    )


def _compute_daily_deltas(orders: DataFrame) -> DataFrame:
    """Compute the net change in balances per state and date.

    ``purchase_days`` sums the open orders' purchase dates as epoch days, to derive their mean age.
    """
    open_date, delivery_date, estimate_date = map(
        col, ("purchase_date", "delivery_date", "estimate_date")
    )
    close_date = when(delivery_date.isNotNull(), greatest(delivery_date, open_date))
    due_date = when(estimate_date.isNotNull(), greatest(estimate_date, open_date))
    overdue_flag = (
        due_date.isNotNull() & (close_date.isNull() | (due_date < close_date))
    ).cast("int")

    def build_delta(date: Column, open_delta: int, overdue_delta: Column | int) -> dict:
        return {
            "date": date,
            "open_orders": open_delta,
            "overdue_orders": overdue_delta,
            "purchase_days": unix_date(open_date) * open_delta,
        }

    deltas = [
        build_delta(open_date, open_delta=1, overdue_delta=0),
        build_delta(due_date, open_delta=0, overdue_delta=overdue_flag),
        build_delta(close_date, open_delta=-1, overdue_delta=-overdue_flag),
    ]
    return (
        orders.select("customer_state", explode_records(deltas))
        .filter(col("date").isNotNull())
        .groupBy("customer_state", "date")
        .agg(
            bool_or(col("open_orders") > 0).alias("has_sale"),
            *[F.sum(name).alias(name) for name in _BALANCE_COLUMNS],
        )
    )
