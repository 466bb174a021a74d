"""Fit Spark ML models and return them as column expressions, so scoring needs no UDF."""

import warnings
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.sources.workspace import cached

# Clip log-odds to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 15.0


def log_odds(probability: Column) -> Column:
    """Return the logit of a probability strictly between 0 and 1."""
    return F.log(probability / (1 - probability))


def smoothed_rate(
    successes: Column, trials: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return a rate smoothed towards ``prior``, which counts as ``prior_weight`` trials."""
    return (successes + prior_weight * prior) / (trials + prior_weight)


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving log1p transform to compress heavy-tailed values."""
    return F.signum(value) * F.log1p(F.abs(value.cast("double")))


def fit_logistic_probability(
    train_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    ridge: float = 0.001,
    max_iterations: int = 50,
) -> Column:
    """Fit a logistic regression and return the predicted probability of ``label`` as a column.

    Null features are imputed as 0. If either class is missing from the training data, return the
    smoothed positive rate. If the fit reaches ``max_iterations``, warn and use the last coefficients.
    """
    feature_cols = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features.values()
    ]
    assembled_df = train_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
    )
    with cached(assembled_df):
        row_count, positive_count = assembled_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positive_count in (0, row_count):
            return F.lit((positive_count + 1) / (row_count + 2))
        model = LogisticRegression(
            regParam=ridge, maxIter=max_iterations, tol=1e-5
        ).fit(assembled_df)
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"logistic regression stopped at its limit of {max_iterations} iterations"
        )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), feature_cols)
    )
    logit = sum(terms, F.lit(model.intercept))
    return 1 / (
        1
        + F.exp(
            -F.greatest(F.least(logit, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS))
        )
    )


def standardize_features(
    df: DataFrame, features: Mapping[str, Column]
) -> dict[str, Column]:
    """Return z-scores using the population standard deviation; nulls and constant features map to 0."""
    moments = df.agg(
        *(F.array(F.avg(v), F.stddev_pop(v)) for v in features.values())
    ).first()
    return {
        name: (
            F.coalesce((feature - mean) / stddev, F.lit(0.0)) if stddev else F.lit(0.0)
        )
        for (name, feature), (mean, stddev) in zip(features.items(), moments)
    }
