"""Fit a linear model with MLlib and hand it back as a column expression, which scores inside generated code."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    nanvl,
    when,
)

from bellwether.learning.convergence import warn_not_converged
from bellwether.session import cached

_RIDGE = 1e-4
_MAX_PASSES = 100


def clip(number: Column, limit: float) -> Column:
    """`number` held within plus or minus `limit`; 0 where it is unknown."""
    known = coalesce(nanvl(number, lit(None)), lit(0.0))
    return greatest(least(known, lit(limit)), lit(-limit))


def _fit(estimator: Estimator, examples: DataFrame, features: Sequence[str]) -> Model:
    return estimator.fit(
        examples.withColumn("features", array_to_vector(array(*features)))
    )


def _linear_predictor(model: Model, features: Sequence[str]) -> Column:
    # Rounding hides the last-digit noise that the order of partial sums leaves, so that reruns agree.
    terms = (
        col(name) * round(float(weight), 7)
        for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, 7)))


def fit_regression(
    training: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """The least-squares prediction of `label`; 0 if there is nothing to learn from."""
    with cached(training.select(*features, label.alias("label"))) as examples:
        lowest, highest = examples.agg(F.min("label"), F.max("label")).first()
        if lowest == highest:
            return lit(lowest or 0.0)
        return _linear_predictor(
            _fit(
                LinearRegression(solver="normal", regParam=_RIDGE), examples, features
            ),
            features,
        )


def fit_probability(
    training: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """The logistic probability of a boolean `label`. With one class or none, it is Laplace's estimate.

    Each class's target is Laplace's estimate too (Platt, 1999), so the weights stay finite even where the
    features separate the classes.
    """
    with cached(training.select(*features, label.alias("is_positive"))) as examples:
        classes = dict(examples.groupBy("is_positive").count().collect())
        if len(classes) < 2:
            return lit((classes.get(True, 0) + 1) / (sum(classes.values()) + 2))
        target = when(col("is_positive"), 1 - 1 / (classes[True] + 2)).otherwise(
            1 / (classes[False] + 2)
        )
        # With this few features, Newton's method settles in a dozen passes where gradient steps take a hundred.
        newton = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE, maxIter=_MAX_PASSES, tol=1e-6
        )
        model = _fit(newton, examples.withColumn("label", target), features)
    if model.summary.numIterations >= _MAX_PASSES:
        warn_not_converged("the logistic regression", _MAX_PASSES)
    return 1 / (1 + exp(-_linear_predictor(model, features)))
