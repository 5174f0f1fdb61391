"""Linear models fitted with Spark ML and applied as plain column expressions.

Training uses convex objectives and no randomness. Coefficients are rounded to a few significant
digits so that Spark's nondeterministic summation order doesn't affect the predictions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, greatest, least, lit, log

from wattline.functions.numeric import row_sum

LABEL_COL = "label"

_SIGNIFICANT_DIGITS = 5
_RIDGE_PENALTY = 1e-4
_IRLS_ITERATIONS = 2


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. The default model always scores 0."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        return row_sum(lit(self.intercept), *terms)

    def probability(self) -> Column:
        """Convert the score from log-odds to a probability with the sigmoid function."""
        return 1 / (1 + exp(-self.score()))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
) -> LinearModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(examples))
    raw_params = (model.intercept, *model.coefficients)
    intercept, *weights = (
        float(f"{value:.{_SIGNIFICANT_DIGITS}g}") for value in raw_params
    )
    return LinearModel(intercept, dict(zip(features, weights, strict=True)))


def fit_median(
    examples: DataFrame, features: Sequence[str], small_error: float
) -> LinearModel:
    """Fit an approximate median regression on ``label`` for robustness to outliers.

    Uses iteratively reweighted least squares (IRLS), weighting each example by the inverse of its
    absolute residual, with residuals floored at ``small_error``. Empty input yields a model that
    scores 0.
    """
    min_label, max_label = examples.agg(F.min(LABEL_COL), F.max(LABEL_COL)).first()
    if min_label == max_label:
        return LinearModel(min_label or 0.0)
    estimator = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    weight = lit(1.0)
    for _ in range(1 + _IRLS_ITERATIONS):
        model = _fit(estimator, examples.withColumn("weight", weight), features)
        weight = small_error / greatest(
            F.abs(col(LABEL_COL) - model.score()), lit(small_error)
        )
    return model


def fit_logistic(examples: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit a logistic regression on ``label``, or use the smoothed base rate if a class is empty."""
    positives = count_if(col(LABEL_COL) == 1)
    negatives = count_if(col(LABEL_COL) == 0)
    minority_count, log_odds = examples.agg(
        least(positives, negatives), log((positives + 1) / (negatives + 1))
    ).first()
    if minority_count == 0:
        return LinearModel(log_odds)
    return _fit(LogisticRegression(regParam=1e-3, maxIter=30), examples, features)
