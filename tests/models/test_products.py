from collections import Counter, defaultdict
from datetime import date

import pytest

from shiplens.models.demand import category_demand_forecast, forecast_totals
from shiplens.models.recommendations import CATEGORY_AFFINITY, product_recommendations
from tests.support.compare import assert_rows_equal, query_duckdb, rows
from tests.support.scoring import read_model_metrics
from tests.support.tables import item, order, product


class PurchaseSplit:
    """Each customer's products, split into training and holdout sets by first purchase date."""

    def __init__(self, source):
        sql = """
            SELECT customer_unique_id, product_id, product_category_name,
                   min(purchase_ts) < '2018-07-01'
            FROM purchases JOIN baskets USING (order_id) LEFT JOIN raw_products USING (product_id)
            GROUP BY ALL
        """
        self.owned = defaultdict(set)
        self.later = defaultdict(set)
        self.category = {}
        purchases = query_duckdb(source, sql, purchases="purchases", baskets="baskets")
        for customer, product_id, category, is_before_cutoff in rows(purchases):
            (self.owned if is_before_cutoff else self.later)[customer].add(product_id)
            self.category[product_id] = category
        self.buyers = Counter(
            product_id for products in self.owned.values() for product_id in products
        )

    def score(self, customer, product_id):
        category = self.category[product_id]
        owned = self.owned[customer]
        categorized = (
            other for other in self.buyers if self.category[other] is not None
        )
        same_category = {
            other for other in categorized if self.category[other] == category
        }
        category_weight = (
            len(owned & same_category)
            / len(owned)
            / (sum(map(self.buyers.get, same_category)) + 10)
        )
        global_weight = 1 / self.buyers.total()
        return self.buyers[product_id] * (
            CATEGORY_AFFINITY * category_weight
            + (1 - CATEGORY_AFFINITY) * global_weight
        )

    def hit_rate(self, recommend):
        customers = self.owned.keys() & self.later.keys()
        hits = [
            customer
            for customer in customers
            if self.later[customer] & set(recommend(customer))
        ]
        return len(hits) / len(customers)


def as_lists(recommendations_df):
    by_customer = defaultdict(list)
    for customer, rank, product_id in sorted(rows(recommendations_df)):
        by_customer[customer].append(product_id)
        assert rank == len(by_customer[customer])
    return by_customer


@pytest.mark.parametrize("tables", ["untidy", "empty"])
def test_recommendations_match_brute_force_scoring(spark, request, tables):
    source = request.getfixturevalue(tables)
    split = PurchaseSplit(source)
    recommendations = as_lists(product_recommendations(spark, source))
    assert recommendations.keys() <= split.owned.keys()
    for customer, owned in split.owned.items():
        scores = {
            product_id: split.score(customer, product_id)
            for product_id in split.buyers.keys() - owned
        }
        assert len(set(recommendations[customer])) == len(recommendations[customer])
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [
            scores[product_id] for product_id in recommendations[customer]
        ] == pytest.approx(top_scores)


def test_recommendations_beat_popularity_baseline(spark, large_sample, target):
    split = PurchaseSplit(large_sample)
    recommendations = as_lists(product_recommendations(spark, large_sample, target))
    best_sellers = sorted(
        split.buyers, key=lambda product_id: (-split.buyers[product_id], product_id)
    )
    baseline = split.hit_rate(
        lambda customer: [
            product_id
            for product_id in best_sellers
            if product_id not in split.owned[customer]
        ][:10]
    )
    assert split.hit_rate(recommendations.get) >= 1.3 * baseline
    personalized = [
        products
        for products in recommendations.values()
        if set(products) - set(best_sellers[:50])
    ]
    assert len(personalized) > 0.7 * len(recommendations)
    metrics = read_model_metrics(spark, target, "product_recommendations")
    assert metrics["hit_rate"] == pytest.approx(split.hit_rate(recommendations.get))
    assert metrics["baseline_hit_rate"] == pytest.approx(baseline)


def test_forecast_beats_trailing_mean_baseline(spark, large_sample, target):
    sql = """
        SELECT product_category_name AS category, date_trunc('week', purchase_ts)::DATE, count(*)
        FROM items JOIN sales USING (order_id) JOIN raw_products USING (product_id)
        WHERE category IS NOT NULL GROUP BY ALL
    """
    weekly_sales = rows(
        query_duckdb(large_sample, sql, items="billable_items", sales="sales")
    )
    units = {row[:2]: row[2] for row in weekly_sales}
    trailing_means = Counter()
    for category, week, count in weekly_sales:
        if week < date(2018, 11, 5):
            trailing_means[category] += count / 8 if week >= date(2018, 9, 10) else 0
    forecast = rows(category_demand_forecast(spark, large_sample, target))
    assert Counter(row[0] for row in forecast) == dict.fromkeys(trailing_means, 8)
    assert all(
        actual == units.get((category, week), 0)
        for category, week, actual, _ in forecast
    )
    error = sum(abs(actual - predicted) for *_, actual, predicted in forecast)
    baseline_error = sum(
        abs(actual - trailing_means[category]) for category, _, actual, _ in forecast
    )
    assert error <= 0.9 * baseline_error
    metrics = read_model_metrics(spark, target, "category_demand")
    assert metrics["baseline_absolute_error"] == pytest.approx(baseline_error)


def test_holdout_sales_count_as_actuals_but_are_excluded_from_training(spark, shop):
    holdout_items = [item("b", str(line)) for line in range(50)]
    source = shop(
        raw_orders=[
            order("a", purchased="2018-11-04 23:59:59"),
            order("b", purchased="2018-11-05 00:00:00"),
        ],
        raw_order_items=[item("a"), item("b", product="p2"), *holdout_items],
        raw_products=[product("p1"), product("p2", "novidades")],
    )
    forecast_df = category_demand_forecast(spark, source).drop("week_start")
    assert_rows_equal(forecast_df, [("livros", 50, 1.0)] + [("livros", 0, 1.0)] * 7)


def test_empty_input_returns_no_forecast(spark, empty):
    assert rows(category_demand_forecast(spark, empty)) == []


def test_forecast_totals_capture_trend_and_yearly_seasonality():
    history = {week: 2000 + 10 * week for week in range(-104, 0)}
    history[-50] *= 2
    assert forecast_totals(history, 4) == pytest.approx(
        [2000, 2010, 4040, 2030], rel=0.02
    )


def test_declining_forecast_is_clamped_at_zero():
    assert forecast_totals({week: -10 * week for week in range(-20, 0)}, 3)[1:] == [
        0.0,
        0.0,
    ]


def test_seasonal_peak_from_three_years_ago_affects_forecast():
    history = dict.fromkeys(range(-160, 0), 1000) | {2 - 3 * 52: 2000}
    *off_peak, peak = forecast_totals(history, 3)
    assert off_peak == pytest.approx([1000, 1000], rel=0.01) and 1200 < peak < 1800


def test_slope_shrinkage_decreases_with_longer_history():
    histories = [
        {week: 1000 + week for week in range(-weeks, 0)} for weeks in range(1, 15)
    ]
    forecasts = [forecast_totals(history, 2) for history in histories]
    slopes = [second - first for first, second in forecasts]
    assert slopes == sorted(set(slopes)) and slopes[0] == 0 and 0.9 < slopes[-1] < 1
