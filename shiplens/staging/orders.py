"""Staged orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, trunc, when

from shiplens import statuses
from shiplens.functions.dates import utc_date
from shiplens.functions.parsing import parse_time

# Maps each staged timestamp column to its raw source column.
TIME_COLUMNS = {
    "order_purchase_ts_utc": "order_purchase_timestamp",
    "order_approved_ts_utc": "order_approved_at",
    "order_delivered_carrier_ts_utc": "order_delivered_carrier_date",
    "order_delivered_customer_ts_utc": "order_delivered_customer_date",
    "order_estimated_delivery_ts_utc": "order_estimated_delivery_date",
}
PURCHASE_TS, APPROVED_TS, CARRIER_TS, DELIVERED_TS, ESTIMATED_TS = TIME_COLUMNS
STAGED_COLUMNS = ("order_id", "customer_id", "order_status", *TIME_COLUMNS)


def is_delivered() -> Column:
    """Return whether ``order_status`` is exactly "delivered"."""
    return col("order_status") == statuses.DELIVERED


def stage_orders(raw_orders: DataFrame, flag_imputed: bool = False) -> DataFrame:
    """Parse timestamps and impute missing delivery times of delivered orders from the estimate.

    No rows are dropped and all other columns pass through, so this also works on a change feed.
    ``flag_imputed`` adds ``is_imputed``, which is true where the delivery time was imputed.
    """
    passthrough_columns = [
        name for name in raw_orders.columns if name not in TIME_COLUMNS.values()
    ]
    parsed = raw_orders.select(
        *passthrough_columns,
        *[parse_time(raw).alias(staged) for staged, raw in TIME_COLUMNS.items()]
    )
    imputed_ts = when(is_delivered() & col(DELIVERED_TS).isNull(), col(ESTIMATED_TS))
    column_exprs = {DELIVERED_TS: coalesce(DELIVERED_TS, imputed_ts)}
    if flag_imputed:
        column_exprs["is_imputed"] = imputed_ts.isNotNull()
    return parsed.withColumns(column_exprs)


def order_timeline(raw_orders: DataFrame) -> DataFrame:
    """Return staged orders with short column names and the dates and day counts used by reports.

    ``delivered_ts`` and its derived columns use the estimate where ``is_imputed`` is true;
    ``recorded_delivery_ts`` is never imputed. Day counts are differences between UTC calendar
    dates, and ``latency_days`` is negative for early deliveries.
    """
    staged = stage_orders(raw_orders, flag_imputed=True).withColumnsRenamed(
        {
            PURCHASE_TS: "purchase_ts",
            APPROVED_TS: "approved_ts",
            CARRIER_TS: "carrier_ts",
            DELIVERED_TS: "delivered_ts",
            ESTIMATED_TS: "estimated_ts",
        }
    )
    with_dates = staged.withColumns(
        {
            "recorded_delivery_ts": when(~col("is_imputed"), col("delivered_ts")),
            "purchase_date": utc_date("purchase_ts"),
            "delivery_date": utc_date("delivered_ts"),
            "estimate_date": utc_date("estimated_ts"),
        }
    )
    return with_dates.withColumns(
        {
            "purchase_month": trunc("purchase_date", "month"),
            "delivery_days": datediff("delivery_date", "purchase_date").cast("bigint"),
            "latency_days": datediff("delivery_date", "estimate_date").cast("bigint"),
            "is_late": col("delivery_date") > col("estimate_date"),
        }
    )
