"""Route features available at purchase time.

A delivery has two legs: seller handling and transit. Handling time depends on the seller.
Transit time depends on the distance, the destination and the season.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    isnull,
    lit,
    log,
    log1p,
    min_by,
    pmod,
    struct,
    unix_seconds,
    weekofyear,
    when,
    xxhash64,
    zeroifnull,
)

from shiplens.functions.dates import SECONDS_PER_DAY, seconds_between, utc_date
from shiplens.functions.measures import great_circle_km
from shiplens.functions.parsing import parse_integer
from shiplens.operators.frames import hash_key
from shiplens.operators.joins import lookup_join
from shiplens.staging.geolocation import with_coordinates
from shiplens.staging.marketplace import Marketplace

# Encoding name -> (key columns, target leg, smoothing). Smoothing is a pseudo-count of orders at
# the global mean, which prevents overfitting on keys with few orders.
TARGET_ENCODINGS = {
    "seller": (["seller_id"], "handling", 2),
    "destination": (["customer_state"], "transit", 2),
    "lane": (["seller_state", "customer_state"], "transit", 2),
    "season": (["week_of_year"], "transit", 200),
}

_TYPICAL_KM = 500
_FOLDS = 8

# Features that vary between the routes of one order after target encoding.
_SELLER_FEATURES = ("seller", "lane", "km")


def build_routes(
    market: Marketplace, orders: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one route per order and seller, with the delivery outcome where known.

    An order with no known seller gets one route. ``handling`` and ``transit`` are the log1p of
    each leg's duration in days, or null if the timestamps are missing or out of order.
    ``extra_columns`` are passed through from ``orders``.
    """
    shipments = (
        market.raw.read("raw_order_items")
        .dropna(subset="seller_id")
        .groupBy("order_id", "seller_id")
        .agg(F.min(parse_integer("order_item_id")).alias("line"))
    )
    zip_centroids = market.zip_centres()
    geocoded_orders = with_coordinates(
        market.with_customer(orders, "left"), zip_centroids, "customer"
    )
    sellers = with_coordinates(market.raw.read("raw_sellers"), zip_centroids, "seller")
    # Join shipments to sellers first to avoid shuffling the wide order rows by seller.
    seller_shipments = lookup_join(shipments, sellers, "seller_id", "left")
    return geocoded_orders.join(seller_shipments, "order_id", "left").select(
        "order_id",
        "seller_id",
        "line",
        "seller_state",
        "customer_state",
        great_circle_km(
            "seller_lat", "seller_lng", "customer_lat", "customer_lng"
        ).alias("km"),
        "purchase_date",
        weekofyear("purchase_date").alias("week_of_year"),
        (pmod(unix_seconds("purchase_ts"), SECONDS_PER_DAY) / SECONDS_PER_DAY).alias(
            "daytime"
        ),
        "estimate_date",
        utc_date("carrier_ts").alias("carrier_date"),
        "delivery_date",
        "delivery_days",
        "is_late",
        _log_days("carrier_ts", "purchase_ts").alias("handling"),
        _log_days("recorded_delivery_ts", "carrier_ts").alias("transit"),
        *extra_columns,
    )


def compute_encoding_stats(past: DataFrame) -> dict[str, DataFrame]:
    """Compute per-fold ``counts`` and ``totals`` of the leg for each of ``TARGET_ENCODINGS``."""
    encoding_stats = {}
    order_columns = [hash_key("order_id"), _fold().alias("fold")]
    for name, (keys, leg, _) in TARGET_ENCODINGS.items():
        fold_targets = [when(col("fold") == fold, col(leg)) for fold in range(_FOLDS)]
        deduplicated = past.select(*order_columns, *keys, leg).distinct()
        encoding_stats[name] = deduplicated.groupBy(*keys).agg(
            array(*map(F.count, fold_targets)).alias("counts"),
            array(*[zeroifnull(F.sum(target)) for target in fold_targets]).alias(
                "totals"
            ),
        )
    return encoding_stats


def usual_legs(past: DataFrame) -> dict[str, float]:
    """Return the global mean log duration of each leg over historical routes."""
    means = [zeroifnull(avg(leg)).alias(leg) for leg in ("handling", "transit")]
    return past.agg(*means).first().asDict()


def with_target_encodings(
    routes: DataFrame,
    encoding_stats: Mapping[str, DataFrame],
    global_means: Mapping[str, float],
    in_records: bool,
) -> DataFrame:
    """Add a column per target encoding: the leg's smoothed deviation from its global mean.

    Set ``in_records`` for the routes that the statistics were computed from. These are encoded
    out-of-fold, so they are treated like unseen orders. Leave-one-out encoding would leak the
    target, as each encoding would shift with the order's own excluded value.
    """

    def sum_folds(array_column: str) -> Column:
        fold_mask = [
            _fold() != fold if in_records else lit(True) for fold in range(_FOLDS)
        ]
        return sum(
            zeroifnull(when(include, col(array_column)[fold]))
            for fold, include in enumerate(fold_mask)
        )

    count = sum_folds("counts")
    total = sum_folds("totals")
    for name, (keys, leg, smoothing) in TARGET_ENCODINGS.items():
        routes = (
            lookup_join(routes, encoding_stats[name], keys, "left", nulls_match=True)
            .withColumn(name, (total - count * global_means[leg]) / (count + smoothing))
            .drop("counts", "totals")
        )
    return routes


def aggregate_routes_by_order(routes: DataFrame) -> DataFrame:
    """Aggregate target-encoded routes per order to each seller feature's max, mean and first value.

    An order is complete only when its slowest shipment arrives, so the max keeps the original name.
    """
    order_columns = routes.drop(
        "seller_id", "line", "seller_state", *_SELLER_FEATURES
    ).columns
    line_sort_key = struct(isnull("line"), "line", "seller_id")
    # An order's routes span partitions, so map-side aggregation would only sort and widen the rows.
    repartitioned = routes.repartition("order_id")
    return repartitioned.groupBy(*order_columns).agg(
        F.count("*").alias("sellers"),
        *[F.max(name).alias(name) for name in _SELLER_FEATURES],
        *[avg(name).alias(f"mean_{name}") for name in _SELLER_FEATURES],
        *[
            min_by(name, line_sort_key).alias(f"first_{name}")
            for name in _SELLER_FEATURES
        ],
    )


def route_features() -> list[Column]:
    """Return the features of routes aggregated by order. Lane is a proxy for missing distance."""
    seller, lane = col("seller"), col("lane")
    distance = log1p(col("km") / _TYPICAL_KM)
    is_distance_missing = col("km").isNull()
    return [
        *map(col, TARGET_ENCODINGS),
        seller * seller,
        distance,
        seller * distance,
        is_distance_missing,
        when(is_distance_missing, lane),
        col("daytime"),
        *map(col, ("mean_seller", "mean_lane", "first_seller", "first_lane")),
        *[log1p(col(km) / _TYPICAL_KM) for km in ("mean_km", "first_km")],
        log("sellers"),
    ]


def _fold() -> Column:
    return pmod(xxhash64("order_id"), lit(_FOLDS))


def _log_days(end: str, start: str) -> Column:
    days = seconds_between(end, start) / SECONDS_PER_DAY
    return when(days >= 0, log1p(days))
