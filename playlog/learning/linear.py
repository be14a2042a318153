"""Linear models that are fitted by MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, exp, lit

REGULARIZATION = 1e-3
REWEIGHTING_PASSES = 15
MAX_ITERATIONS = 500
TOLERANCE = 1e-2


def _build_training_set(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    feature_array = array(*[feature.cast("double") for feature in features])
    labelled = examples.withColumn("label", label.cast("double"))
    return labelled.withColumn("features", array_to_vector(feature_array))


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, weights)
    )
    return sum(terms, lit(intercept))


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as a column expression.

    Returns a constant probability if either class is missing from the training data.
    Raises ``ArithmeticError`` if the fit does not converge.
    """
    num_examples, num_positive = examples.agg(count("*"), count_if(label)).first()
    if num_positive in (0, num_examples):
        return lit((num_positive + 1) / (num_examples + 2))
    # With so few features, reweighted least squares needs far fewer passes than a gradient method.
    estimator = GeneralizedLinearRegression(
        family="binomial",
        regParam=REGULARIZATION,
        maxIter=REWEIGHTING_PASSES,
        tol=TOLERANCE,
    )
    training_set = _build_training_set(examples, features, label)
    model = estimator.fit(training_set)
    if model.summary.numIterations >= REWEIGHTING_PASSES:
        # Fall back to L-BFGS: unlike IRLS, its regularization stays effective on separable data.
        estimator = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_ITERATIONS)
        model = estimator.fit(training_set.select("features", "label"))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"the regression did not converge in {MAX_ITERATIONS} iterations"
            )
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def fit_ridge_regression(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    reg_param: float,
) -> Column:
    """Fit a ridge regression in a single pass and return its prediction as a column expression."""
    estimator = LinearRegression(
        regParam=reg_param, solver="normal", weightCol="weight"
    )
    model = estimator.fit(
        _build_training_set(examples.withColumn("weight", weight), features, label)
    )
    return _weighted_sum(features, model.coefficients, model.intercept)
