"""Train, apply and evaluate logistic regression models for binary classification."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, avg, col, lit, zeroifnull

from shiplens.sources.scratch import checkpoint

_DUMMY_EXAMPLE_WEIGHT = 1e-3


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric or boolean columns into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(
        array(*[zeroifnull(feature.cast("double")) for feature in features])
    )


def build_training_set(
    examples: DataFrame, label: Column, feature_count: int
) -> DataFrame:
    """Return ``features``, ``label`` and ``weight``, checkpointed for reuse across iterations.

    Two all-zero dummy examples with negligible weight, labelled 0 and 1, keep the fit well defined
    when the training data is empty or contains only one class.
    """
    dummy_examples = examples.sparkSession.range(0, 2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), feature_count)).alias("features"),
        col("id").cast("double").alias("label"),
        lit(_DUMMY_EXAMPLE_WEIGHT).alias("weight"),
    )
    return checkpoint(
        dummy_examples.union(
            examples.select("features", label.cast("double"), lit(1.0))
        )
    )


def train_classifier(
    examples: DataFrame, label_column: str, feature_count: int, **settings
) -> LogisticRegressionModel:
    """Fit a model that predicts the boolean ``label_column`` from the ``features`` vector."""
    settings = {"regParam": 1e-4, "tol": 1e-5, **settings}
    estimator = LogisticRegression(family="binomial", weightCol="weight", **settings)
    return estimator.fit(build_training_set(examples, col(label_column), feature_count))


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, output_column: str
) -> DataFrame:
    """Replace ``features`` with the predicted probability of the positive class."""
    other_columns = df.drop("features").columns
    return model.transform(df).select(
        *other_columns, vector_to_array("probability")[1].alias(output_column)
    )


def evaluate_classifier(
    scored: DataFrame, label_column: str, probability_column: str
) -> dict[str, float | None]:
    """Compute calibration metrics and ROC AUC. The AUC is None unless both classes are present."""
    labelled = scored.select(
        col(label_column).cast("double").alias("label"), probability_column
    )
    count, positive_rate, mean_probability = labelled.agg(
        F.count("*"), avg("label"), avg(probability_column)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_column)
    return {
        "scored_rows": count,
        "true_share": positive_rate,
        "mean_probability": mean_probability,
        "area_under_roc": (
            evaluator.evaluate(labelled) if count and 0 < positive_rate < 1 else None
        ),
    }
