import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from shiplens.operators.clustering import fit_k_means, nearest_centroid
from shiplens.operators.effects import fit_two_way_effects
from shiplens.operators.regression import fit_least_squares
from tests.support.compare import assert_rows_equal


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(5)
    data = pd.DataFrame({"a": rng.normal(1000, 1, 200), "b": rng.integers(0, 2, 200)})
    data["y"] = 3 + 0.5 * data.a - 2 * data.b + rng.normal(size=200)
    expected, (residual_ss,), *_ = np.linalg.lstsq(
        np.c_[np.ones(200), data.a, data.b], data.y
    )
    fit = fit_least_squares(spark.createDataFrame(data), ["a", "b"], "y")
    assert list(fit.coefficients.values()) == pytest.approx(expected)
    assert fit.r_squared == pytest.approx(1 - residual_ss / data.y.var(ddof=0) / 200)


@pytest.mark.parametrize("max_direct", [5, 4], ids=["directly", "iteratively"])
def test_two_way_effects_match_ridge_solution(spark, max_direct):
    rng = np.random.default_rng(6)
    sellers = rng.integers(0, 12, 400)
    states = (sellers // 3 + rng.integers(0, 2, 400)) % 5
    days = 2 * states + sellers % 4 + rng.integers(0, 4, 400)
    design = np.c_[np.eye(12)[sellers], np.eye(5)[states]]
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(17), design.T @ (days - days.mean())
    )

    data = zip(
        sellers.tolist(), [state or None for state in states.tolist()], days.tolist()
    )
    df = spark.createDataFrame(data, "seller int, state int, days bigint")
    fitted_df = fit_two_way_effects(
        df, "seller", "state", "days", penalty=10, max_direct=max_direct
    )
    expected = enumerate((days.mean() + effects[:12]).tolist())
    assert_rows_equal(
        fitted_df.select("seller", "adjusted_mean"), expected, tolerance=1e-7
    )


def test_centroids_are_weighted_means_of_well_separated_clusters(spark):
    points = [
        (0.0, 0.0, 3),
        (4.0, 0.0, 1),
        (50.0, 50.0, 1),
        (50.0, 52.0, 1),
        (-70.0, 9.0, 5),
    ]
    df = spark.createDataFrame(points, "x double, y double, orders int")
    centroids = fit_k_means(df, ["x", "y"], col("orders"), k=3, resolution=0.5)
    assert np.allclose(centroids, [(-70, 9), (1, 0), (50, 51)])


@pytest.mark.parametrize(("k", "clusters"), [(3, 3), (6, 4)])
def test_points_in_one_grid_cell_form_up_to_k_nonempty_clusters(spark, k, clusters):
    df = spark.createDataFrame(
        [(0.1,), (0.1,), (0.1001,), (0.1002,), (0.1004,)], "x double"
    )
    centroids = fit_k_means(df, ["x"], lit(1.0), k, resolution=1.0)
    assigned_clusters_df = df.select(
        nearest_centroid(["x"], centroids)["cluster"]
    ).distinct()
    assert len(centroids) == assigned_clusters_df.count() == clusters
