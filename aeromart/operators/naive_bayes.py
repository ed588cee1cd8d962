"""Categorical naive Bayes, fitted from counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, log, struct


def class_probabilities(
    counts: DataFrame, features: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Fit the model with Laplace (add-one) smoothing and score every feature combination.

    ``counts`` should be materialized. It has one row per combination and one column per class
    holding the number of training rows; combinations included only for scoring have zero counts.
    Null is treated as a regular feature value. The result contains the combination in the
    ``features`` struct and a probability in each class column.
    """
    feature_values = counts.withColumn("features", struct(*features)).unpivot(
        ["features", *classes], list(features), "feature", "value"
    )
    feature_values = feature_values.select(
        "features", struct("feature", "value").alias("item"), *classes
    )
    smoothed_counts = feature_values.groupBy("item").agg(
        *[(F.sum(name) + 1).alias(name) for name in classes]
    )
    totals = smoothed_counts.groupBy("item.feature").agg(
        *[F.sum(n).alias(f"all_{n}") for n in classes]
    )
    log_likelihoods = smoothed_counts.join(
        totals, col("item.feature") == col("feature")
    ).select(
        "item", *[log(col(name) / col(f"all_{name}")).alias(name) for name in classes]
    )

    # The priors' common denominator cancels when the scores are normalised.
    priors = counts.agg(
        struct(*[(F.sum(name) + 1).alias(name) for name in classes])
    ).scalar()
    scores = (
        feature_values.select("features", "item")
        .join(log_likelihoods, "item")
        .groupBy("features")
        .agg(*[F.sum(name).alias(name) for name in classes])
        .withColumn("prior", priors)
    )
    max_score = greatest(*classes)
    weights = {
        name: col(f"prior.{name}") * exp(col(name) - max_score) for name in classes
    }
    total_weight = sum(map(col, classes))
    return scores.withColumns(weights).select(
        "features", *[(col(name) / total_weight).alias(name) for name in classes]
    )
