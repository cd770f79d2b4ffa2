"""Logistic regression whose result is a column expression."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from tallymill.scratch import materialize

# The order in which tasks finish moves the last digits of a fit; these are the ones it keeps.
_ROUNDING_DECIMALS = 5


def fit_logistic_regression(
    examples: DataFrame, label: Column, features: Mapping[str, Column], penalty: float
) -> Column:
    """Fit on `examples`, and return the chance of `label` for any row with the same features.

    Scoring by expression stays inside generated code. Without examples of both outcomes there is
    nothing to learn, and every row gets the smoothed base rate.
    """
    values = [feature.cast("double") for feature in features.values()]
    training = materialize(
        examples.select(
            label.cast("double").alias("label"),
            array_to_vector(array(*values)).alias("features"),
        )
    )
    positives, total = training.agg(count_if(col("label") == 1), count("*")).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))

    model = LogisticRegression(regParam=penalty).fit(training)
    score = lit(round(model.intercept, _ROUNDING_DECIMALS))
    for weight, value in zip(
        model.coefficients.toArray().tolist(), values, strict=True
    ):
        score += round(weight, _ROUNDING_DECIMALS) * value
    return 1 / (1 + exp(-score))
