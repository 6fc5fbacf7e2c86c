"""Regularised logistic regression on engineered features that tolerate dirty input."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

from smeltery.functions.labels import standardise

# Models are trained on events before this time and score the rest.
DEFAULT_SPLIT = datetime(2025, 2, 20, tzinfo=UTC)

# L2 regularisation strength, in equivalent training rows. It weakens as the training set grows.
_PRIOR_ROWS = 10.0


def share(value: str, fallback: float) -> str:
    """Return SQL that yields ``value`` if it is in [0, 1], or ``fallback`` if null or out of range."""
    return f"double(if({value} >= 0 AND {value} <= 1, {value}, {fallback}))"


def label_indicator_expr(column: str, label: str) -> str:
    """Return SQL that yields 1 if ``column`` equals ``label``, ignoring case and padding, else 0."""
    return f"double({standardise(column)} <=> '{label}')"


def with_features(
    df: DataFrame, features: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns`` and assemble the feature expressions into a ``features`` array."""
    return df.selectExpr(
        *passthrough_columns, f"array({', '.join(features)}) AS features"
    )


def fit(examples: DataFrame, feature_count: int) -> GeneralizedLinearRegressionModel:
    """Fit a model that predicts the probability of ``label`` being 1 from ``features``.

    Two class-balanced, low-weight synthetic rows at each feature extreme keep the fit well defined
    with an empty training set, a single class or a constant feature.
    """
    synthetic_rows = examples.sparkSession.range(4, numPartitions=1).selectExpr(
        f"array_repeat(double(id div 2), {feature_count})", "double(id % 2)", "0.01D"
    )
    weighted = examples.selectExpr("features", "double(label) AS label", "1D AS weight")
    training_df = (
        weighted.union(synthetic_rows)
        .withColumn("features", array_to_vector("features"))
        .persist()
    )
    try:
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            regParam=_PRIOR_ROWS / training_df.count(),
            tol=1e-4,
            predictionCol="probability",
        )
        return regression.fit(training_df)
    finally:
        training_df.unpersist()


def predict(model: GeneralizedLinearRegressionModel, df: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` to a DataFrame with a ``features`` column."""
    return model.transform(df.withColumn("features", array_to_vector("features")))
