"""Binary logistic regression shared by the lapse and attendance models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.operators.joins import union_all

# Feature hashing fixes the model size regardless of the cardinality of categorical columns.
NUM_HASHED_FEATURES = 4096


def _hash_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=feature_cols, outputCol="features"
    )
    return hasher.transform(df)


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> LogisticRegressionModel:
    """Fit a logistic regression on rows with `feature_cols`, a boolean `label` and a `weight`.

    One pseudo-observation per class, with weight 0.5 and null features, acts as a prior. It keeps
    the fit well defined when the training set is empty or contains only one class.
    """
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("label"), F.lit(0.5).alias("weight")
    )
    augmented_df = union_all([train_df, prior_df]).withColumn(
        "label", F.col("label").cast("double")
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
    )
    return estimator.fit(_hash_features(augmented_df, feature_cols))


def with_probability(
    model: LogisticRegressionModel,
    df: DataFrame,
    feature_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    scored_df = model.transform(_hash_features(df, feature_cols))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
