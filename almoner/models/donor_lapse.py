"""Donor lapse (churn) model: predict which donors will make no donation in a given year.

Features are computed as of January 1, from earlier donations only. The model is trained on the
feature snapshots and outcomes of the preceding years, then scores the target year's snapshot.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.decimals import coalesce_zero
from almoner.models.logistic import fit_classifier, with_probability
from almoner.sources.scratch import materialize
from almoner.sources.tables import Tables

TRAINING_YEARS = 2
FEATURES = (
    "years_silent",
    "log_days_silent",
    "years_known",
    "log_gifts",
    "log_gifts_last_year",
    "log_gifts_year_before",
    "donor_type",
)


def build_lapse_features(tables: Tables, year: int) -> DataFrame:
    """Build one feature row per donor and `as_of_year`, for donors with prior donations.

    `as_of_year` covers `year` and the training years before it.
    """
    yearly_df = (
        tables.donation.where(F.col("donation_date").isNotNull())
        .groupBy("donor_id", F.year("donation_date").alias("gift_year"))
        .agg(
            F.count("*").alias("gifts"),
            F.min("donation_date").alias("first_gift"),
            F.max("donation_date").alias("last_gift"),
        )
        .withColumn(
            "as_of_year", F.explode(F.lit(list(range(year - TRAINING_YEARS, year + 1))))
        )
    )
    years_back = F.col("as_of_year") - F.col("gift_year")
    as_of_date = F.make_date("as_of_year", F.lit(1), F.lit(1))

    def count_donations(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("gifts"))))

    recency_days = F.datediff(
        as_of_date, F.max(F.when(years_back > 0, F.col("last_gift")))
    )
    tenure_days = F.datediff(as_of_date, F.min("first_gift"))
    features_df = yearly_df.groupBy("donor_id", "as_of_year").agg(
        count_donations(years_back > 0).alias("prior_gifts"),
        (count_donations(years_back == 0) == 0).alias("lapsed"),
        (recency_days / 365).alias("years_silent"),
        F.log1p(recency_days).alias("log_days_silent"),
        (tenure_days / 365).alias("years_known"),
        F.log1p(count_donations(years_back > 0)).alias("log_gifts"),
        F.log1p(count_donations(years_back == 1)).alias("log_gifts_last_year"),
        F.log1p(count_donations(years_back == 2)).alias("log_gifts_year_before"),
    )
    donors_df = tables.donor.select("donor_id", "donor_type")
    return materialize(
        features_df.where(F.col("prior_gifts") > 0).join(donors_df, "donor_id")
    )


def fit_lapse(features_df: DataFrame, year: int) -> LogisticRegressionModel:
    """Fit on the years before `year`, so its donations don't leak into features or labels."""
    train_df = features_df.where(F.col("as_of_year") < year).select(
        *FEATURES, F.col("lapsed").alias("label"), F.lit(1.0).alias("weight")
    )
    return fit_classifier(train_df, FEATURES)


def score_lapse(
    model: LogisticRegressionModel, features_df: DataFrame, year: int
) -> DataFrame:
    """Return each donor's `lapse_probability` and actual `lapsed` outcome for `year`."""
    target_year_df = features_df.where(F.col("as_of_year") == year)
    return with_probability(
        model, target_year_df, FEATURES, "lapse_probability"
    ).select("donor_id", "prior_gifts", "lapsed", "lapse_probability")
