"""Warehouse asset registry: each asset's inputs, transformation, schema and quality checks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if

from shiplens import statuses
from shiplens.functions.parsing import Parser, parse_time
from shiplens.marts.geo_delay import delay_by_state
from shiplens.marts.logistics import (
    score_deliveries,
    scores_beside_latency,
    compute_delivery_durations,
)
from shiplens.marts.retention import retention_by_person
from shiplens.marts.sellers import rate_sellers
from shiplens.marts.status_flow import count_steps
from shiplens.operators.outliers import global_baseline, is_high_outlier
from shiplens.quality.checks import (
    Catalog,
    Check,
    accepted_values,
    no_rows_match,
    not_null,
    positive,
    references,
    unique,
)
from shiplens.staging.items import NUMBER_COLUMNS, stage_order_items
from shiplens.staging.orders import TIME_COLUMNS, stage_orders
from shiplens.staging.products import stage_products


@dataclass(frozen=True)
class Asset:
    """A staging table or a mart.

    ``define`` receives the raw tables or assets named in ``inputs``, in that order. ``parsed``
    lists the string columns it parses from the first input, so that parse failures are reported.
    ``reread`` lists the inputs that its transformation and checks scan more than once.
    """

    name: str
    layer: str
    inputs: tuple[str, ...]
    define: Callable[..., DataFrame]
    columns: str
    checks: tuple[Check, ...]
    checked_against: tuple[str, ...] = ()
    reread: tuple[str, ...] = ()
    parsed: Mapping[str, Parser] = field(default_factory=dict)

    @property
    def depends_on(self) -> tuple[str, ...]:
        """The tables read by the asset's transformation or checks."""
        return self.inputs + self.checked_against


def _count_delivery_outliers(_: DataFrame, catalog: Catalog) -> Column:
    baseline = global_baseline(
        compute_delivery_durations(catalog("stg_orders")), "delivery_days_actual"
    )
    return count_if(is_high_outlier("delivery_days_actual", baseline))


_ASSET_DEFINITIONS = (
    Asset(
        name="stg_orders",
        layer="staging",
        inputs=("raw_orders",),
        define=stage_orders,
        parsed=dict.fromkeys(TIME_COLUMNS.values(), parse_time),
        columns="""
            order_id string, customer_id string, order_status string,
            order_purchase_ts_utc timestamp, order_approved_ts_utc timestamp,
            order_delivered_carrier_ts_utc timestamp, order_delivered_customer_ts_utc timestamp,
            order_estimated_delivery_ts_utc timestamp
        """,
        checks=(
            not_null("order_id"),
            unique("order_id"),
            not_null("order_status"),
            accepted_values("order_status", statuses.ACCEPTED),
            not_null("order_purchase_ts_utc"),
            no_rows_match(
                "delivered_has_time",
                "order_delivered_customer_ts_utc",
                "order_status = 'delivered' AND order_delivered_customer_ts_utc IS NULL",
            ),
        ),
    ),
    Asset(
        name="stg_order_items",
        layer="staging",
        inputs=("raw_order_items",),
        checked_against=("stg_orders",),
        define=stage_order_items,
        parsed=NUMBER_COLUMNS,
        columns="""
            order_id string, order_item_id bigint, product_id string, seller_id string,
            shipping_limit_date string, price double, freight_value double
        """,
        checks=(
            not_null("order_id"),
            references("maps_to_order", "order_id", "stg_orders"),
            not_null("order_item_id"),
            positive("order_item_id"),
            not_null("product_id"),
            not_null("seller_id"),
            not_null("price"),
            positive("price"),
            not_null("freight_value"),
            positive("freight_value"),
            no_rows_match(
                "freight_within_price", "freight_value", "freight_value > price"
            ),
        ),
    ),
    Asset(
        name="stg_products",
        layer="staging",
        inputs=("raw_products", "raw_category_translation"),
        define=stage_products,
        columns="""
            product_id string, product_category_name string, product_category_name_en string,
            product_name_lenght double, product_description_lenght double,
            product_photos_qty double, product_weight_g double, product_length_cm double,
            product_height_cm double, product_width_cm double
        """,
        checks=(not_null("product_id"), unique("product_id")),
    ),
    Asset(
        name="order_status_flow",
        layer="mart",
        inputs=("stg_orders",),
        define=count_steps,
        columns="source_status string, target_status string, order_count bigint",
        checks=(
            not_null("source_status"),
            not_null("target_status"),
            not_null("order_count"),
            positive("order_count"),
        ),
    ),
    Asset(
        name="logistics_efficiency",
        layer="mart",
        inputs=("stg_orders", "stg_order_items"),
        reread=("stg_orders",),
        define=score_deliveries,
        columns="""
            order_id string, customer_id string, order_purchase_ts_utc timestamp,
            order_delivered_customer_ts_utc timestamp, order_estimated_delivery_ts_utc timestamp,
            delivery_days_actual double, delivery_days_estimated double, latency_days double,
            latency_score double, freight_ratio double, items_price_total double,
            freight_total double
        """,
        checks=(
            not_null("order_id"),
            unique("order_id"),
            positive("delivery_days_actual"),
            Check(
                "no_outliers",
                "delivery_days_actual",
                _count_delivery_outliers,
                needs_rows=True,
            ),
            positive("delivery_days_estimated"),
            positive("freight_ratio"),
        ),
    ),
    Asset(
        name="review_vs_latency",
        layer="mart",
        inputs=("logistics_efficiency", "raw_order_reviews"),
        define=scores_beside_latency,
        columns="order_id string, review_score double, latency_days double",
        checks=(not_null("order_id"), unique("order_id"), not_null("latency_days")),
    ),
    Asset(
        name="geo_delivery_delay",
        layer="mart",
        inputs=("stg_orders", "raw_customers"),
        define=delay_by_state,
        columns="customer_state string, avg_delay_days double, delivered_orders bigint",
        checks=(
            not_null("customer_state"),
            not_null("avg_delay_days"),
            not_null("delivered_orders"),
            positive("delivered_orders"),
        ),
    ),
    Asset(
        name="customer_retention",
        layer="mart",
        inputs=("stg_orders", "raw_customers"),
        define=retention_by_person,
        columns="""
            customer_unique_id string, first_purchase_ts_utc timestamp,
            second_purchase_ts_utc timestamp, days_to_second_purchase double,
            has_second_purchase boolean
        """,
        checks=(
            not_null("customer_unique_id"),
            unique("customer_unique_id"),
            not_null("first_purchase_ts_utc"),
            not_null("has_second_purchase"),
        ),
    ),
    Asset(
        name="seller_performance",
        layer="mart",
        inputs=("stg_orders", "stg_order_items", "raw_order_reviews"),
        define=rate_sellers,
        columns="""
            seller_id string, avg_review_score double, avg_delivery_days double,
            fulfillment_speed_rank bigint, review_score_rank bigint, delivered_orders bigint
        """,
        checks=(not_null("seller_id"), unique("seller_id")),
    ),
)

ASSETS = {asset.name: asset for asset in _ASSET_DEFINITIONS}


def layer(name: str) -> list[str]:
    """Return the names of the assets in the given layer ("staging" or "mart")."""
    return [asset.name for asset in ASSETS.values() if asset.layer == name]


def build_stages() -> list[list[str]]:
    """Group all asset names into stages, each of which depends only on earlier stages."""
    depths = {name: _dependency_depth(name) for name in ASSETS}
    return [
        [name for name in ASSETS if depths[name] == depth]
        for depth in sorted(set(depths.values()))
    ]


def _dependency_depth(name: str) -> int:
    return (
        1 + max(map(_dependency_depth, ASSETS[name].depends_on))
        if name in ASSETS
        else 0
    )


def raw_tables_behind(name: str) -> set[str]:
    """Return the raw tables that an asset depends on, directly or transitively."""
    if name not in ASSETS:
        return {name}
    return set().union(*map(raw_tables_behind, ASSETS[name].depends_on))
