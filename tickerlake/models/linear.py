"""Linear models fitted with Spark ML and returned as column expressions."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, exp, lit

from tickerlake.functions.aggregates import sum_columns, has_multiple_values

_LOG = logging.getLogger("tickerlake")

# A small L2 penalty keeps the fit well defined when features are constant or collinear.
_RIDGE = 1e-4
# The last digits of a distributed floating-point sum depend on task order. Rounding the
# coefficients makes forecasts reproducible across runs.
_DECIMALS = 5


def fit_linear(examples: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Return the least-squares prediction of `label`, or warn and return 0 if it does not vary."""
    return _fit(
        LinearRegression(solver="normal", regParam=_RIDGE), examples, features, label
    )


def fit_probability(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Return the logistic probability of `label`, or warn and return 0.5 if it does not vary."""
    estimator = LogisticRegression(regParam=_RIDGE, tol=1e-5)
    return 1 / (1 + exp(-_fit(estimator, examples, features, label)))


def _fit(
    estimator, examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    train_df = examples.filter(label.isNotNull()).select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    n_examples, has_multiple_labels = train_df.agg(
        count("*"), has_multiple_values("label")
    ).first()
    if not has_multiple_labels:
        _LOG.warning(
            "No model is fitted: the labels of its %d examples do not vary", n_examples
        )
        return lit(0.0)
    model = estimator.fit(train_df)
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    terms = (col(name) * weight for name, weight in zip(features, weights))
    return sum_columns(terms) + round(model.intercept, _DECIMALS)
