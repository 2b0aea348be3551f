"""Weekly demand forecast per product category.

A single category's weekly sales are too noisy to estimate trend or seasonality. The forecast is
therefore top-down: the marketplace total is forecast, then allocated by recent category share.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    floor,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from shiplens.models.store import ModelStore
from shiplens.operators.frames import explode_records
from shiplens.operators.joins import lookup_join
from shiplens.sources.scratch import checkpoint
from shiplens.staging.marketplace import Marketplace

FIRST_WEEK = date(2018, 11, 5)
BASELINE_WEEKS = 8

_WEEKS_PER_YEAR = 52
_TREND_HALF_LIFE_WEEKS = 2 * _WEEKS_PER_YEAR
_SHARE_HALF_LIFE_WEEKS = 26

# Ridge penalty on the slope: halves it with five weeks of history, negligible with twenty.
_SLOPE_PENALTY = 10.0

# Residuals from the trend within this many median absolute deviations are treated as noise.
_NOISE_STDDEVS = 2.5


def category_demand_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_week: date = FIRST_WEEK,
    weeks: int = 8,
) -> DataFrame:
    """Forecast weekly units per category from ``first_week``, alongside the actual units.

    The quality report compares the error against a baseline that repeats the trailing mean.
    """
    week, units = col("week"), col("units")
    weekly_units = checkpoint(
        _aggregate_weekly_units(Marketplace(spark, source), first_week)
    )
    # Safe to collect: only one row per calendar week.
    history = dict(weekly_units.filter(week < 0).groupBy("week").sum("units").collect())
    totals = forecast_totals(history, weeks)

    def sum_units_between(start_week: int, end_week: int) -> Column:
        return F.sum(when(week.between(start_week, end_week), units).otherwise(0))

    decayed_units = F.sum(
        when(week < 0, units * F.pow(2.0, week / _SHARE_HALF_LIFE_WEEKS))
    )
    categories = weekly_units.groupBy("product_category_name").agg(
        decayed_units.alias("faded_units"),
        (sum_units_between(-BASELINE_WEEKS, -1) / BASELINE_WEEKS).alias(
            "baseline_units"
        ),
        array(*[sum_units_between(offset, offset) for offset in range(weeks)]).alias(
            "actual"
        ),
    )
    share = zeroifnull(
        try_divide("faded_units", weekly_units.agg(decayed_units).scalar())
    )
    forecasts = explode_records(
        {
            "week_start": date_add(lit(first_week), 7 * offset),
            "actual_units": col("actual")[offset],
            "forecast_units": col("share") * total,
        }
        for offset, total in enumerate(totals)
    )
    store = ModelStore(spark, target, "category_demand")
    saved_forecast = store.table("forecast").replace(
        categories.filter(col("faded_units").isNotNull())
        .withColumn("share", share)
        .select("product_category_name", forecasts, "baseline_units")
    )
    store.report(_evaluate_forecast(saved_forecast))
    return saved_forecast.drop("baseline_units")


def forecast_totals(history: dict[int, int], weeks: int) -> list[float]:
    """Forecast total units for weeks 0, 1, ... from weeks -1, -2, ... (missing weeks count as 0).

    The forecast is a linear trend with a seasonal adjustment from the same week in earlier years,
    to the extent that it exceeded the noise threshold. All weeks are used, weighted by recency.
    """
    if not history:
        return [0.0] * weeks
    past_weeks = np.arange(min(history), 0)
    units = np.array([history.get(week, 0) for week in past_weeks])
    recency = 2.0 ** ((past_weeks + 1) / _TREND_HALF_LIFE_WEEKS)
    outlier_scores = np.zeros(len(past_weeks))
    # The second fit downweights the outlier weeks found by the first.
    for _ in range(2):
        trend = _fit_trend(past_weeks, units, recency * (1 - outlier_scores) ** 2)
        expected = np.maximum(trend(past_weeks), 1.0)
        outlier_scores = _signal_fraction(units, expected, recency)
    # The first week of sales may be partial, so exclude it from the seasonality estimate.
    outlier_scores[0] = 0

    def estimate_seasonal_lift(week: int) -> float:
        same_week_idx = np.flatnonzero((week - past_weeks) % _WEEKS_PER_YEAR == 0)
        if not outlier_scores[same_week_idx].any():
            return 0.0
        weights = (
            outlier_scores[same_week_idx]
            * recency[same_week_idx]
            / recency[same_week_idx[-1]]
        )
        return weights.max() * np.average(
            units[same_week_idx] / expected[same_week_idx] - 1, weights=weights
        )

    return [
        max(float(trend(week) * (1 + estimate_seasonal_lift(week))), 0.0)
        for week in range(weeks)
    ]


def _fit_trend(
    past_weeks: np.ndarray, units: np.ndarray, weights: np.ndarray
) -> np.poly1d:
    mean_week = np.average(past_weeks, weights=weights)
    mean_units = np.average(units, weights=weights)
    sum_of_squares = weights @ (past_weeks - mean_week) ** 2
    slope = (
        weights
        @ ((past_weeks - mean_week) * (units - mean_units))
        / (sum_of_squares + _SLOPE_PENALTY)
    )
    return np.poly1d([slope, mean_units - slope * mean_week])


def _signal_fraction(
    units: np.ndarray, expected: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the fraction of each week's residual that is signal rather than noise, in [0, 1)."""
    # Count noise grows with the square root of the mean, so this puts all weeks on one scale.
    scaled_residuals = np.abs(units - expected) / np.sqrt(expected)
    median_residual = np.quantile(
        scaled_residuals, 0.5, weights=weights, method="inverted_cdf"
    )
    noise_threshold = max(_NOISE_STDDEVS * median_residual, 1.0)
    return 1 - (noise_threshold / np.maximum(scaled_residuals, noise_threshold)) ** 2


def _aggregate_weekly_units(market: Marketplace, first_week: date) -> DataFrame:
    """Count ``units`` sold per non-null category and ``week``, where ``first_week`` is week 0."""
    products = market.raw.read("raw_products").dropna(subset="product_category_name")
    week = floor(datediff("purchase_date", lit(first_week)) / 7)
    sold_items = lookup_join(market.items("product_id"), market.sales(), "order_id")
    return (
        lookup_join(sold_items, products, "product_id")
        .groupBy("product_category_name", week.alias("week"))
        .agg(count("*").alias("units"))
    )


def _evaluate_forecast(forecast: DataFrame) -> dict[str, float | None]:
    actual = col("actual_units")
    metrics = forecast.agg(
        F.sum(actual).alias("actual_units"),
        F.sum(F.abs(actual - col("forecast_units"))).alias("absolute_error"),
        F.sum(F.abs(actual - col("baseline_units"))).alias("baseline_absolute_error"),
    )
    return metrics.first().asDict()
