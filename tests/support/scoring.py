"""Evaluate predictions and clusterings independently of Spark."""

import numpy as np
import pandas as pd

from shiplens.models.store import ModelStore
from tests.support.compare import rows


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive example scores above a negative one."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def distances(points, centroids) -> np.ndarray:
    """Return the Euclidean distance from each point to each centroid."""
    return np.linalg.norm(np.asarray(points)[:, None] - np.asarray(centroids), axis=2)


def read_model_metrics(spark, target: str, model_name: str) -> dict[str, float | None]:
    """Read the evaluation metrics that a job stored for its model."""
    return dict(rows(ModelStore(spark, target, model_name).table("quality").read()))
