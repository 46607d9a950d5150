"""Logistic regression that returns the fitted model as a Column expression."""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 25


def fit_probability(train_df: DataFrame, reg_param: float, standardise: bool) -> Column:
    """Fit ``label`` on the ``features`` vector and return an expression for the positive-class probability.

    The fitted model references the SparkSession, which is no longer serializable once it has
    observed any metrics. Scoring with only the model's weights avoids the task serialization error.
    """
    model = LogisticRegression(
        regParam=reg_param,
        standardization=standardise,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    ).fit(train_df)
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = F.unwrap_udt(F.col("features"))
    # Dense vectors have no indices, so fall back to the element's position.
    terms = F.transform(
        vector["values"],
        lambda value, i: value * weights[F.coalesce(vector["indices"][i], i)],
    )
    margin = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + F.exp(-margin))
