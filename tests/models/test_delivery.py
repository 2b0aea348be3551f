import random
from datetime import date, timedelta

import numpy as np
import pytest

from shiplens.models.delivery import (
    delivery_days_prediction,
    late_delivery_risk,
    pending_order_risk,
)
from shiplens.models.depots import depot_placement
from shiplens.sources.raw import RawTables
from tests.support.compare import assert_rows_equal, query_duckdb, rows
from tests.support.scoring import area_under_roc, distances, read_model_metrics
from tests.support.tables import add_file, customer, item, order

ORDER_TIMES = {"purchased": "2018-08-01 10:00:00", "estimate": "2018-08-11 00:00:00"}
SCORED_DELIVERIES_SQL = (
    "FROM deliveries WHERE purchase_ts >= '2018-07-01' AND recorded_ts IS NOT NULL"
)


def test_late_delivery_risk_meets_auc_and_calibration_targets(
    spark, large_sample, target
):
    scored = late_delivery_risk(spark, large_sample, target).toPandas()
    auc = area_under_roc(scored.is_late, scored.late_probability)
    assert auc >= 0.78
    assert scored.late_probability.mean() == pytest.approx(
        scored.is_late.mean(), abs=0.015
    )
    metrics = read_model_metrics(spark, target, "late_delivery_risk")
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_delivery_days_model_beats_median_baseline_with_90_percent_coverage(
    spark, large_sample, target
):
    sql = (
        "SELECT median(delivery_days) FROM deliveries WHERE recorded_ts < '2018-07-01'"
    )
    ((median,),) = rows(query_duckdb(large_sample, sql, deliveries="deliveries"))
    scored = delivery_days_prediction(spark, large_sample, target).toPandas()
    mae = (scored.actual_days - scored.predicted_days).abs().mean()
    assert mae <= 0.75 * (scored.actual_days - median).abs().mean()
    assert (scored.actual_days <= scored.promised_days).mean() == pytest.approx(
        0.9, abs=0.02
    )
    metrics = read_model_metrics(spark, target, "delivery_days")
    assert metrics["mean_absolute_error"] == pytest.approx(mae)


@pytest.mark.parametrize("tables", ["untidy", "empty"])
def test_all_recent_orders_are_scored_despite_missing_data(spark, request, tables):
    source = request.getfixturevalue(tables)
    risk_df = late_delivery_risk(spark, source)
    days_df = delivery_days_prediction(spark, source)
    late_sql = f"SELECT order_id, latency_days > 0 {SCORED_DELIVERIES_SQL} AND estimated_ts IS NOT NULL"
    assert_rows_equal(
        risk_df.drop("late_probability"),
        rows(query_duckdb(source, late_sql, deliveries="deliveries")),
    )
    assert risk_df.toPandas().late_probability.between(0, 1).all()
    expected = query_duckdb(
        source,
        f"SELECT order_id, delivery_days {SCORED_DELIVERIES_SQL}",
        deliveries="deliveries",
    )
    assert_rows_equal(days_df.select("order_id", "actual_days"), rows(expected))
    assert all(
        0 <= predicted <= promised < np.inf for *_, predicted, promised in rows(days_df)
    )


@pytest.fixture
def twins(shop):
    """Create a small training set and two orders that differ only in post-purchase timestamps."""
    training_orders = [
        order(
            f"o{day}",
            carrier=f"2018-01-{day // 2:02} 12:00:00",
            delivered=f"2018-01-{day:02} 12:00:00",
        )
        for day in range(4, 16)
    ]
    holdout_orders = [
        order(
            "fast",
            carrier="2018-08-02 00:00:00",
            delivered="2018-08-03 00:00:00",
            **ORDER_TIMES,
        ),
        order(
            "slow",
            carrier="2018-09-02 00:00:00",
            delivered="2018-10-03 00:00:00",
            **ORDER_TIMES,
        ),
    ]
    items = [item(order_id) for order_id, *_ in training_orders + holdout_orders]
    return shop(
        raw_orders=training_orders + holdout_orders,
        raw_order_items=items,
        raw_customers=[customer("c1")],
    )


@pytest.mark.parametrize("job", [late_delivery_risk, delivery_days_prediction])
def test_post_purchase_data_does_not_leak_into_predictions(spark, twins, job):
    first, second = rows(job(spark, twins))
    assert first[1] != second[1] and first[2:] == second[2:]


@pytest.fixture
def two_sellers(shop):
    """Create an order history where seller "slow" ships in 1-12 days and "quick" in 1-2 days."""
    randint = random.Random(2).randint
    orders = []
    items = []
    for i in range(300):
        seller, max_days = ("slow", 12) if i % 2 else ("quick", 2)
        shipped = date(2018, 1, 1) + timedelta(randint(1, max_days))
        delivered = shipped + timedelta(randint(2, 6))
        timestamps = {
            "carrier": f"{shipped} 12:00:00",
            "delivered": f"{delivered} 12:00:00",
        }
        orders.append(order(f"o{i}", **timestamps))
        items.append(item(f"o{i}", seller=seller))
    return shop(raw_orders=orders, raw_order_items=items)


def test_slow_second_seller_increases_late_risk(spark, two_sellers):
    holdout_orders = [
        order(order_id, delivered="2018-08-05 00:00:00", **ORDER_TIMES)
        for order_id in ("one", "both")
    ]
    lines = [("one", "1", "quick"), ("both", "1", "quick"), ("both", "2", "slow")]
    add_file(two_sellers, "raw_orders", holdout_orders)
    add_file(
        two_sellers,
        "raw_order_items",
        [item(*line, seller=seller) for *line, seller in lines],
    )
    risk = dict(rows(late_delivery_risk(spark, two_sellers).drop("is_late")))
    assert risk["both"] > 5 * risk["one"]


def test_overdue_orders_are_flagged_and_stalled_orders_have_higher_risk(
    spark, two_sellers
):
    def make_pending_order(
        order_id, purchase_day, due_day, status="approved", carrier=None
    ):
        timestamps = {
            "purchased": f"2018-08-{purchase_day} 10:00:00",
            "estimate": f"2018-08-{due_day} 00:00:00",
        }
        return order(
            order_id, status=status, carrier=carrier, delivered=None, **timestamps
        )

    orders = [
        make_pending_order("overdue", "01", "09"),
        make_pending_order("stalled", "01", "11"),
        make_pending_order("on its way", "04", "14", "shipped", "2018-08-08 00:00:00"),
        make_pending_order("fresh", "10", "20"),
        make_pending_order("not yet placed", "11", "21"),
    ]
    add_file(two_sellers, "raw_orders", orders)
    add_file(
        two_sellers,
        "raw_order_items",
        [item(order_id, seller="slow") for order_id, *_ in orders],
    )

    scored_df = pending_order_risk(spark, two_sellers, as_of=date(2018, 8, 10))

    assert_rows_equal(
        scored_df.select("order_id", "has_shipped", "days_left", "is_broken"),
        [
            ("overdue", False, -1, True),
            ("stalled", False, 1, False),
            ("on its way", True, 4, False),
            ("fresh", False, 10, False),
        ],
    )
    risk = dict(rows(scored_df.select("order_id", "late_probability")))
    assert (
        risk["overdue"]
        == 1
        > risk["stalled"]
        > 0.9
        > max(risk["fresh"], risk["on its way"])
    )


def test_pending_order_risk_trains_model_when_none_is_stored(spark, sample):
    pending = pending_order_risk(spark, sample).toPandas()
    sql = """
        SELECT order_id FROM orders WHERE purchase_ts IS NOT NULL AND estimated_ts IS NOT NULL
        AND order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
    """
    expected = query_duckdb(sample, sql, orders="distinct_orders")[
        "order_id"
    ].to_pylist()
    assert sorted(pending.order_id) == sorted(expected)
    assert (pending.late_probability[pending.is_broken] == 1).all()
    assert 0.01 < pending.late_probability[pending.days_left > 14].mean() < 0.15


def test_pending_order_risk_reads_items_and_customers_once(
    spark, two_sellers, monkeypatch
):
    tables_read, original_read = [], RawTables.read
    monkeypatch.setattr(
        RawTables,
        "read",
        lambda *args: tables_read.append(args[1]) or original_read(*args),
    )
    pending_order_risk(spark, two_sellers).collect()
    assert (
        tables_read.count("raw_order_items") == tables_read.count("raw_customers") == 1
    )


def test_stored_model_reproduces_pending_order_scores(spark, sample, target):
    initial_scores = pending_order_risk(spark, sample, target).collect()
    assert initial_scores
    assert_rows_equal(pending_order_risk(spark, sample, target), initial_scores)


@pytest.mark.parametrize(
    ("tables", "most_left"), [("large_sample", 0.15), ("untidy", 1e-9)]
)
def test_depots_are_weighted_centroids_of_nearest_zip_prefixes(
    spark, request, tables, most_left
):
    source = request.getfixturevalue(tables)
    placement_df = depot_placement(spark, source)
    sql = """
        SELECT zip_code_prefix, lat, lng, count(*) FROM sales JOIN raw_customers USING (customer_id)
        JOIN centres ON zip_code_prefix = customer_zip_code_prefix GROUP BY ALL
    """
    demand = rows(query_duckdb(source, sql, sales="sales", centres="zip_centroids"))
    assert_rows_equal(placement_df.select(*placement_df.columns[:4]), demand)

    prefixes = placement_df.toPandas()
    points = prefixes[["lat", "lng"]]
    order_counts = prefixes.order_count
    sites = prefixes.groupby("depot")[["depot_lat", "depot_lng"]].first()
    assert list(sites.index) == list(
        range(1, min(8, len(points.drop_duplicates())) + 1)
    )
    site_distances = distances(points, sites)
    assert (site_distances.argmin(axis=1) + 1 == prefixes.depot).all()
    for depot, site in sites.iterrows():
        centroid = np.average(
            points, axis=0, weights=order_counts * (prefixes.depot == depot)
        )
        assert np.linalg.norm(centroid - site.to_numpy()) <= 0.01
    single_site_distances = distances(
        points, [np.average(points, axis=0, weights=order_counts)]
    )[:, 0]
    assert order_counts @ site_distances.min(axis=1) ** 2 <= most_left * (
        order_counts @ single_site_distances**2
    )


def test_empty_input_returns_no_depots(spark, empty):
    assert rows(depot_placement(spark, empty)) == []
