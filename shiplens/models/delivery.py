"""Predict delivery time and late-delivery risk at purchase time."""

from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import Any

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    pmod,
    when,
)

from shiplens import statuses
from shiplens.concurrency import run_concurrently
from shiplens.functions.measures import clamp_min, clamp, fraction_where
from shiplens.models.classifier import (
    evaluate_classifier,
    feature_vector,
    train_classifier,
    build_training_set,
    with_probability,
)
from shiplens.models.routes import (
    aggregate_routes_by_order,
    route_features,
    build_routes,
    compute_encoding_stats,
    usual_legs,
    with_target_encodings,
)
from shiplens.models.store import ModelStore
from shiplens.sources.scratch import spill
from shiplens.staging.marketplace import Marketplace
from shiplens.staging.orders import is_delivered, order_timeline

CUTOFF = date(2018, 7, 1)

# Cap on log-scale predictions, so that exponentiating them cannot overflow a double.
_MAX_LOG_VALUE = 700.0

# Number of random start-of-day snapshots sampled per historical order for training.
_NUM_SNAPSHOTS = 4

_RECORDED_TS_COLUMNS = ("purchase_ts", "recorded_delivery_ts")


def late_delivery_risk(
    spark: SparkSession, source: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the late-delivery probability of delivered orders purchased on or after ``cutoff``.

    The model is a logistic regression on the promised lead time and the route features, including
    target encodings. It is trained only on orders delivered before the cutoff.
    """
    market = Marketplace(spark, source)
    store = ModelStore(spark, target, "late_delivery_risk")
    train_routes, test_routes = _split_routes(
        market, market.deliveries(*_RECORDED_TS_COLUMNS, "estimated_ts"), cutoff
    )
    train_risk_model(train_routes, store)
    predictions = predict_risk(test_routes, store).select(
        "order_id", "is_late", "late_probability"
    )
    scored = store.table("scores").replace(predictions)
    store.report(evaluate_classifier(scored, "is_late", "late_probability"))
    return scored


def pending_order_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Score the late-delivery risk of each pending order, so that support can intervene early.

    Orders are scored as of the start of ``as_of``, which defaults to the latest purchase date.
    Orders already past their promised date are flagged ``is_broken`` and get probability 1.
    The rest are scored on their route, shipping status, days at the current stage and days
    remaining. The model is trained once per ``target``, on snapshots of historical deliveries
    taken on random days up to their promised dates.
    """
    market = Marketplace(spark, source)
    store = ModelStore(spark, target, "pending_order_risk")
    all_orders = order_timeline(market.raw.read("raw_orders"))
    as_of_date = lit(as_of or all_orders.agg(F.max("purchase_date")).first()[0]).cast(
        "date"
    )
    pending = market.orders(statuses.PENDING, ["purchase_ts", "estimated_ts"])
    # Shipped orders with no carrier timestamp fall back to the purchase timestamp.
    fallback_carrier_ts = when(
        col("order_status").isin(*statuses.SHIPPED), col("purchase_ts")
    )
    pending = pending.withColumn(
        "carrier_ts", coalesce("carrier_ts", fallback_carrier_ts)
    )
    pending = pending.filter(col("purchase_date") <= as_of_date)
    if store.has_model():
        routes = build_routes(market, pending)
    else:
        # Build delivered and pending routes together to shuffle items and customers only once.
        orders = market.deliveries(*_RECORDED_TS_COLUMNS, "estimated_ts").unionByName(
            pending
        )
        all_routes = spill(
            build_routes(
                market, orders.withColumn("is_past", is_delivered()), "is_past"
            )
        )
        delivered_routes, routes = (
            all_routes.filter(condition).drop("is_past")
            for condition in ("is_past", "NOT is_past")
        )
        _train_pending_model(
            delivered_routes.filter(col("delivery_date") < as_of_date), store
        )
    model, metadata = store.load(LogisticRegressionModel)

    examples = _apply_history_features(
        _with_progress_as_of(routes, as_of_date), store, metadata, _pending_features()
    )
    is_overdue = col("days_left") < 0
    return with_probability(examples, model, "risk").select(
        "order_id",
        "customer_state",
        "estimate_date",
        "has_shipped",
        col("days_left").cast("bigint"),
        is_overdue.alias("is_broken"),
        when(is_overdue, 1.0).otherwise(col("risk")).alias("late_probability"),
    )


def delivery_days_prediction(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = CUTOFF,
    reliability: float = 0.9,
) -> DataFrame:
    """Predict delivery days and a promised lead time for deliveries purchased since ``cutoff``.

    Delays are multiplicative, so the regression uses log-transformed days. The promised lead time
    adds a margin equal to the ``reliability`` quantile of the training residuals.
    """
    if not 0.5 <= reliability < 1:
        raise ValueError(
            "The reliability of a promise must be at least 0.5 and below 1"
        )
    market = Marketplace(spark, source)
    store = ModelStore(spark, target, "delivery_days")
    train_routes, test_routes = _split_routes(
        market, market.deliveries(*_RECORDED_TS_COLUMNS), cutoff
    )
    train_days_model(train_routes, store, reliability)
    predictions = predict_days(test_routes, store).withColumnRenamed(
        "delivery_days", "actual_days"
    )
    scored = store.table("scores").replace(
        predictions.select("order_id", "actual_days", "predicted_days", "promised_days")
    )
    store.report(_evaluate_days_model(scored, train_routes))
    return scored


def train_risk_model(train_routes: DataFrame, store: ModelStore) -> None:
    """Train the late-delivery classifier on delivered routes and save it."""
    examples, metadata = _fit_history_features(train_routes, store, _risk_features())
    store.save(train_classifier(examples, "is_late", len(_risk_features())), **metadata)


def predict_risk(routes: DataFrame, store: ModelStore) -> DataFrame:
    """Score routes with the saved model, adding ``late_probability``."""
    model, metadata = store.load(LogisticRegressionModel)
    examples = _apply_history_features(routes, store, metadata, _risk_features())
    return with_probability(examples, model, "late_probability")


def train_days_model(
    train_routes: DataFrame, store: ModelStore, reliability: float
) -> None:
    """Train the delivery-time regression on delivered routes and save it with its margins."""
    features = route_features()
    examples, metadata = _fit_history_features(train_routes, store, features)
    examples = build_training_set(
        examples, log1p(clamp_min("delivery_days", 0)), len(features)
    )
    model = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight").fit(
        examples
    )
    residual_quantiles = percentile_approx(
        col("label") - col("prediction"), [0.5, reliability]
    )
    median_margin, promise_margin = (
        model.transform(examples).agg(residual_quantiles).first()[0]
    )
    store.save(
        model,
        **metadata,
        margins={"predicted_days": median_margin, "promised_days": promise_margin},
    )


def predict_days(routes: DataFrame, store: ModelStore) -> DataFrame:
    """Score routes with the saved model, adding ``predicted_days`` and ``promised_days``."""
    model, metadata = store.load(LinearRegressionModel)
    predictions = model.transform(
        _apply_history_features(routes, store, metadata, route_features())
    )
    day_columns = {
        name: expm1(clamp(col("prediction") + margin, 0.0, _MAX_LOG_VALUE))
        for name, margin in metadata["margins"].items()
    }
    return predictions.withColumns(day_columns).drop("features", "prediction")


def _risk_features() -> list[Column]:
    promised_days = datediff("estimate_date", "purchase_date")
    return [*route_features(), log1p(clamp_min(promised_days, 0))]


def _train_pending_model(train_routes: DataFrame, store: ModelStore) -> None:
    orders, metadata = _fit_history_features(train_routes, store, route_features())
    promised_days = clamp_min(datediff("estimate_date", "purchase_date"), 0)
    day_offsets = [
        pmod(F.hash("order_id", lit(n)), promised_days + 1)
        for n in range(_NUM_SNAPSHOTS)
    ]
    snapshot_date = date_add("purchase_date", "waited")
    snapshots = orders.withColumn("waited", explode(array(*day_offsets))).filter(
        snapshot_date <= least("delivery_date", "estimate_date")
    )
    features = _pending_features()
    examples = _with_progress_as_of(snapshots, snapshot_date).withColumn(
        "features", feature_vector(features)
    )
    store.save(train_classifier(examples, "is_late", len(features)), **metadata)


def _with_progress_as_of(orders: DataFrame, as_of_date: Column) -> DataFrame:
    """Add each pending order's fulfilment progress as of the start of ``as_of_date``."""
    shipped_date = when(col("carrier_date") < as_of_date, col("carrier_date"))
    return orders.withColumns(
        {
            "has_shipped": shipped_date.isNotNull(),
            "days_at_stage": datediff(
                as_of_date, greatest("purchase_date", shipped_date)
            ),
            "days_left": datediff("estimate_date", as_of_date),
        }
    )


def _pending_features() -> list[Column]:
    has_shipped = col("has_shipped")
    log_durations = [
        log1p(clamp_min(name, 0)) for name in ("days_at_stage", "days_left")
    ]
    return [
        *route_features(),
        has_shipped,
        *log_durations,
        *[when(has_shipped, duration) for duration in log_durations],
    ]


def _split_routes(
    market: Marketplace, deliveries: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split routes into train (delivered before ``cutoff``) and test (purchased on or after it)."""
    routes = spill(build_routes(market, deliveries))
    delivered_before_cutoff = greatest("purchase_date", "delivery_date") < cutoff
    return routes.filter(delivered_before_cutoff), routes.filter(
        col("purchase_date") >= cutoff
    )


def _fit_history_features(
    train_routes: DataFrame, store: ModelStore, features: list[Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Compute and save the target-encoding statistics of the training routes.

    Returns one row per order with its ``features``, and the metadata to reload the statistics.
    """
    encoding_stats = compute_encoding_stats(train_routes)
    tables = {name: store.table(f"{name}_records") for name in encoding_stats}
    write_tasks = [
        partial(tables[name].replace, stats) for name, stats in encoding_stats.items()
    ]
    global_means, *saved_stats = run_concurrently(
        store.spark, [partial(usual_legs, train_routes), *write_tasks]
    )
    versions = {name: table.version() for name, table in tables.items()}
    routes = with_target_encodings(
        train_routes,
        dict(zip(encoding_stats, saved_stats)),
        global_means,
        in_records=True,
    )
    metadata = {"usual_legs": global_means, "record_versions": versions}
    return (
        aggregate_routes_by_order(routes).withColumn(
            "features", feature_vector(features)
        ),
        metadata,
    )


def _apply_history_features(
    routes: DataFrame,
    store: ModelStore,
    metadata: Mapping[str, Any],
    features: list[Column],
) -> DataFrame:
    """Build per-order ``features`` for new routes from the encoding statistics used in training."""
    encoding_stats = {
        name: store.table(f"{name}_records").read(version=version)
        for name, version in metadata["record_versions"].items()
    }
    routes = with_target_encodings(
        routes, encoding_stats, metadata["usual_legs"], in_records=False
    )
    return aggregate_routes_by_order(routes).withColumn(
        "features", feature_vector(features)
    )


def _evaluate_days_model(
    scored: DataFrame, train_routes: DataFrame
) -> dict[str, float | None]:
    """Compute MAE and promise coverage. The baseline always predicts the training median."""
    actual = col("actual_days")
    baseline = train_routes.agg(percentile_approx("delivery_days", 0.5)).scalar()
    metrics = scored.agg(
        count("*").alias("scored_rows"),
        avg(F.abs(actual - col("predicted_days"))).alias("mean_absolute_error"),
        avg(F.abs(actual - baseline)).alias("baseline_mean_absolute_error"),
        fraction_where(actual <= col("promised_days")).alias("promises_kept"),
    )
    return metrics.first().asDict()
