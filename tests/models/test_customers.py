import numpy as np
import pytest

from shiplens.models.customers import (
    SEGMENT_MEASURES,
    customer_segments,
    repeat_purchase_propensity,
)
from shiplens.models.store import ModelStore
from tests.support.compare import assert_rows_equal, query_duckdb, rows
from tests.support.scoring import area_under_roc, distances
from tests.support.tables import add_file, customer, order
from tests.support.untidy import DirtyDataGenerator

PAST_BUYERS_SQL = """
    SELECT customer_unique_id,
           count(*) FILTER (purchase_ts < '2018-10-01') AS past,
           bool_or(purchase_ts >= '2018-10-01' AND purchase_ts < '2018-12-30')
    FROM purchases GROUP BY ALL HAVING past > 0
"""


def test_repeat_purchase_propensity_meets_auc_and_calibration_targets(
    spark, large_sample
):
    scored_df = repeat_purchase_propensity(spark, large_sample)
    expected = rows(query_duckdb(large_sample, PAST_BUYERS_SQL, purchases="purchases"))
    assert_rows_equal(scored_df.drop("repeat_probability"), expected)
    customers = scored_df.toPandas()
    assert area_under_roc(customers.bought_again, customers.repeat_probability) >= 0.85
    assert customers.repeat_probability.mean() == pytest.approx(
        customers.bought_again.mean(), abs=0.015
    )


def test_purchases_on_or_after_cutoff_do_not_affect_probabilities(spark, shop):
    source = shop(**DirtyDataGenerator(seed=3).tables())
    original_rows = rows(repeat_purchase_propensity(spark, source).drop("bought_again"))
    new_orders = [
        order(f"new{n}", f"c{n}", purchased="2018-10-01 00:00:00") for n in range(100)
    ]
    add_file(source, "raw_orders", new_orders)
    rescored_df = repeat_purchase_propensity(spark, source)
    assert_rows_equal(rescored_df.drop("bought_again"), original_rows, tolerance=1e-6)
    expected = rows(query_duckdb(source, PAST_BUYERS_SQL, purchases="purchases"))
    assert_rows_equal(rescored_df.drop("repeat_probability"), expected)


@pytest.mark.parametrize("tables", ["large_sample", "untidy"])
def test_customers_are_assigned_to_nearest_segment_centroid(
    spark, request, target, tables
):
    customers = customer_segments(
        spark, request.getfixturevalue(tables), target
    ).toPandas()
    log_features = np.log1p(customers[list(SEGMENT_MEASURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    means = points.groupby(customers.segment).mean()
    centroid_distances = distances(points, means)
    assert list(means.index) == [1, 2, 3, 4, 5]
    assert (centroid_distances.argmin(axis=1) + 1 == customers.segment).mean() >= 0.99
    assert (centroid_distances.min(axis=1) ** 2).sum() <= 0.36 * (
        points.to_numpy() ** 2
    ).sum()

    stored = (
        ModelStore(spark, target, "customer_segments")
        .table("centres")
        .read()
        .toPandas()
    )
    centroids = stored.pivot(index="segment", columns="measure", values="position")
    assert np.allclose(centroids[means.columns], means, atol=0.01)


def test_customers_with_identical_features_form_one_segment(spark, shop):
    source = shop(
        raw_orders=[order("a"), order("b", "c2")],
        raw_customers=[customer("c1"), customer("c2", "bo")],
    )
    assert_rows_equal(
        customer_segments(spark, source), [("ana", 0, 1, 0.0, 1), ("bo", 0, 1, 0.0, 1)]
    )


@pytest.mark.parametrize("job", [repeat_purchase_propensity, customer_segments])
def test_empty_input_returns_no_customers(spark, empty, job):
    assert rows(job(spark, empty)) == []
