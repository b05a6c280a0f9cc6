"""Logistic regression over named feature columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit


def fit_probability(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as a column expression.

    Scoring needs only column arithmetic. If the training data is empty or has a single class,
    the result is the Laplace-smoothed positive rate.
    """
    n_rows, n_positive = df.agg(count("*"), count_if(label_col)).first()
    if n_positive in (0, n_rows):
        return lit((n_positive + 1) / (n_rows + 2))
    train_df = df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(
        regParam=max(1e-3, 1 / n_rows), maxIter=50, tol=1e-5
    ).fit(train_df)
    # Round for reproducibility: the last digits depend on task completion order.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    terms = (col(name) * weight for name, weight in zip(feature_cols, weights))
    return 1 / (1 + exp(-sum(terms, lit(intercept))))
