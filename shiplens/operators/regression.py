"""Ordinary least squares in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop


@dataclass(frozen=True)
class LinearFit:
    """Regression result. ``coefficients`` starts with "intercept"; undefined values are None."""

    row_count: int
    coefficients: dict[str, float | None]
    r_squared: float | None


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearFit:
    """Regress ``label_col`` on ``feature_cols`` with an intercept. None of them may contain nulls.

    Spark aggregates the means and covariances, which determine the fit. If features are collinear,
    the minimum-norm solution is returned.
    """
    columns = [*feature_cols, label_col]
    covariances = array(*[covar_pop(*sorted((a, b))) for a in columns for b in columns])
    row_count, means, flat_cov = df.agg(
        count("*"), array(*map(avg, columns)), covariances
    ).first()
    if not row_count:
        return LinearFit(0, dict.fromkeys(["intercept", *feature_cols]), None)
    cov_matrix = np.reshape(flat_cov, (len(columns), len(columns)))
    feature_label_cov = cov_matrix[:-1, -1]
    label_variance = cov_matrix[-1, -1]
    slopes = np.linalg.lstsq(cov_matrix[:-1, :-1], feature_label_cov)[0]
    intercept = float(means[-1] - slopes @ means[:-1])
    return LinearFit(
        row_count,
        {"intercept": intercept, **dict(zip(feature_cols, slopes.tolist()))},
        float(slopes @ feature_label_cov / label_variance) if label_variance else None,
    )
