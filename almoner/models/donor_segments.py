"""Donor segmentation using k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.decimals import as_total, coalesce_zero
from almoner.session import concurrent_map
from almoner.sources.scratch import materialize
from almoner.sources.tables import Tables, create_local_dataframe

RFM_FEATURES = ("recency", "frequency", "money")

# Grid cell width, in standard deviations.
CELL_SIZE = 0.05
# K-means converges to a local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 4


def build_rfm_features(tables: Tables, as_of: dt.date) -> DataFrame:
    """Compute each donor's raw metrics and standardized `RFM_FEATURES`.

    Only donations with a date and a positive amount are included.
    """
    donors_df = materialize(
        tables.donation.where(
            F.col("donation_date").isNotNull() & (F.col("amount") > 0)
        )
        .groupBy("donor_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("donation_date")).alias("recency_days"),
            F.count("*").alias("gift_count"),
            as_total(F.sum("amount")).alias("total_amount"),
        )
    )
    unscaled_cols = (F.col("recency_days"), F.ln("gift_count"), F.ln("total_amount"))
    stats = donors_df.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in unscaled_cols)
    ).first()
    return donors_df.withColumns(
        {
            feature: coalesce_zero(
                F.try_divide(value - (mean or 0.0), F.lit(stddev or 0.0))
            )
            for feature, value, (mean, stddev) in zip(
                RFM_FEATURES, unscaled_cols, stats, strict=True
            )
        }
    )


def fit_centroids(donors_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Fit one centroid per `segment` on `RFM_FEATURES`, numbered by ascending monetary value.

    Donors are first binned into a fine grid. K-means then iterates over the weighted cells,
    whose count grows very slowly with the number of donors.
    """
    spark = donors_df.sparkSession
    cells_df = materialize(
        donors_df.groupBy(
            *(F.floor(F.col(feature) / CELL_SIZE) for feature in RFM_FEATURES)
        )
        .agg(
            F.array(*map(F.avg, RFM_FEATURES)).alias("point"),
            F.count("*").alias("weight"),
        )
        .select("point", "weight")
    ).withColumn("features", array_to_vector("point"))

    # With at most `num_segments` cells, skip k-means and use each cell as a centroid.
    centroids = [cell.point for cell in cells_df.select("point").take(num_segments + 1)]
    if len(centroids) > num_segments:
        estimators = [
            KMeans(k=num_segments, weightCol="weight", seed=s, tol=0.01)
            for s in range(KMEANS_RESTARTS)
        ]
        models = concurrent_map(
            spark, lambda estimator: estimator.fit(cells_df), estimators
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    centroids.sort(key=lambda centroid: centroid[RFM_FEATURES.index("money")])
    return create_local_dataframe(
        spark,
        [(segment_id, *centroid) for segment_id, centroid in enumerate(centroids)],
        ", ".join(["segment int", *(f"{feature} double" for feature in RFM_FEATURES)]),
    ).coalesce(1)


def assign_segments(donors_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Assign each donor the `segment` of the nearest centroid."""
    distances = [
        F.struct(
            sum(
                (F.col(feature) - centroid[feature]) ** 2 for feature in RFM_FEATURES
            ).alias("distance"),
            F.lit(centroid.segment).alias("segment"),
        )
        for centroid in centroids_df.collect()
    ]
    nearest = (
        F.array_min(F.array(*distances))["segment"]
        if distances
        else F.lit(None).cast("int")
    )
    return donors_df.withColumn("segment", nearest).drop(*RFM_FEATURES)
