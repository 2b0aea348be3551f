import random
import statistics
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shiplens.operators.outliers import clip_until_stable, drop_high_outliers
from shiplens.operators.sampling import stratified_sample
from shiplens.operators.sketches import heavy_hitters
from shiplens.operators.statistics import (
    correlations,
    exact_quantiles,
    kaplan_meier,
    most_frequent,
)
from tests.support.compare import assert_rows_equal, rows


def create_grouped_df(spark, groups, value_type="bigint"):
    data = [(key, value) for key, values in groups.items() for value in values]
    return spark.createDataFrame(data, f"owner string, value {value_type}")


def test_quantiles_match_numpy_interpolation(spark, many_tasks):
    randrange = random.Random(2).randrange
    groups = {
        "hot": [randrange(300) for _ in range(1000)],
        None: [4, 4, 9, 1],
        "lone": [7],
    }
    df = create_grouped_df(spark, {**groups, "blank": [None]})
    probabilities = {"low": 0.0, "middle": 0.5, "tail": 0.95, "high": 1.0}
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(exact_quantiles(df, ["owner"], "value", probabilities), expected)


def test_most_frequent_breaks_ties_by_smallest_value(spark):
    df = create_grouped_df(spark, {"a": [3, 3, 2, 2, 1, None, None, None]})
    assert_rows_equal(most_frequent(df, ["owner"], "value"), [("a", 2)])


def test_correlations_match_pandas_and_are_null_for_constants(spark, many_tasks):
    rng = np.random.default_rng(3)
    points = pd.DataFrame({"owner": "a", "x": rng.integers(0, 40, 500)})
    points["y"] = points.x // 8 + rng.integers(0, 3, 500)
    constant = pd.DataFrame({"owner": "b", "x": [1, 2], "y": 5})
    actual = correlations(
        spark.createDataFrame(pd.concat([points, constant])), ["owner"], "x", "y"
    )
    expected = float(points.x.corr(points.y)), float(
        points.x.rank().corr(points.y.rank())
    )
    assert_rows_equal(actual, [("a", 500, *expected), ("b", 2, None, None)])


def test_censored_subjects_leave_the_risk_set_without_an_event(spark):
    subjects = [(1, True), (2, False), (3, True), (3, False), (5, True)]
    df = spark.createDataFrame(subjects, "days int, event boolean")
    survival_df = kaplan_meier(df, "days", "event")
    assert_rows_equal(
        survival_df, [(1, 5, 1, 0.8), (3, 3, 1, 0.8 * 2 / 3), (5, 1, 1, 0.0)]
    )


def test_outlier_filter_drops_only_values_strictly_above_cutoff(spark):
    boundary_values = [0] * 17 + [3, -3]
    groups = {
        "edge": boundary_values,
        "lone": [999],
        "low": [5] * 30 + [-999, None],
        None: [5] * 30,
    }
    filtered_df = drop_high_outliers(
        create_grouped_df(spark, {**groups, None: [5] * 30 + [999]}), "value", ["owner"]
    )
    assert_rows_equal(filtered_df, rows(create_grouped_df(spark, groups)))


def test_single_pass_clipping_matches_iterative_sigma_clipping(spark):
    values = [5, 6, 7] * 40 + [2**power for power in range(4, 20)]
    inliers, iterations = values, 0
    while max(inliers) > (
        cutoff := statistics.mean(inliers) + 3 * statistics.stdev(inliers)
    ):
        inliers, iterations = [
            value for value in inliers if value <= cutoff
        ], iterations + 1
    clipped_df = clip_until_stable(
        create_grouped_df(spark, {"a": values}), "value", ["owner"]
    )
    assert iterations > 5
    assert_rows_equal(
        clipped_df.select("rounds", "kept", "removed", "stddev"),
        [
            (
                iterations,
                len(inliers),
                len(values) - len(inliers),
                statistics.stdev(inliers),
            )
        ],
    )


def test_stratified_sample_is_deterministic_and_weights_sum_to_stratum_sizes(spark):
    df = create_grouped_df(spark, {"common": range(1000), "rare": range(1000, 1003)})
    sample_df = stratified_sample(df, "owner", "value", 20)
    assert_rows_equal(
        stratified_sample(df.repartition(7), "owner", "value", 20), rows(sample_df)
    )
    sizes_df = sample_df.groupBy("owner").agg(F.count("*"), F.sum("weight"))
    assert_rows_equal(sizes_df, [("common", 20, 1000.0), ("rare", 3, 3.0)])


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark):
    rng = random.Random(4)
    values = [int(rng.paretovariate(0.6)) for _ in range(20_000)] + list(
        range(-20_000, 0)
    )
    rng.shuffle(values)
    exact_counts = Counter(values)
    min_count = 0.01 * len(values)
    actual = rows(
        heavy_hitters(create_grouped_df(spark, {"a": [*values, None]}), "value", 0.01)
    )
    assert {value for value, count in exact_counts.items() if count >= min_count} <= {
        row[0] for row in actual
    }
    for value, estimate, total in actual:
        assert total == len(values)
        assert exact_counts[value] >= min_count / 2
        assert abs(estimate - exact_counts[value]) <= min_count / 4


def test_empty_input_returns_no_heavy_hitters(spark):
    assert rows(heavy_hitters(create_grouped_df(spark, {}), "value", 0.01)) == []
