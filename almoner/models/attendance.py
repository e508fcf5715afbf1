"""Attendance prediction for registered volunteers.

The features are a volunteer's past presence and absence counts, and their stated availability
crossed with whether the event falls on a weekend.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.decimals import coalesce_zero
from almoner.functions.text import make_year_start
from almoner.models.logistic import fit_classifier, with_probability
from almoner.operators.joins import join_summary
from almoner.sources.scratch import materialize
from almoner.sources.tables import Tables

FEATURES = ("log_presences", "log_absences", "slot")

# F.weekday numbers days from Monday = 0.
SATURDAY = 5


def _attendance_outcomes(tables: Tables, date_filter: Column) -> DataFrame:
    """Return the PRESENT and ABSENT participations for events matching `date_filter`."""
    events_df = tables.project_events.where(date_filter).select(
        "event_id", (F.weekday("event_date") >= SATURDAY).alias("weekend")
    )
    status = F.col("participation_status")
    outcomes_df = tables.event_volunteers.where(
        status.isin("PRESENT", "ABSENT")
    ).select(
        "ev_id", "event_id", "volunteer_id", (status == "PRESENT").alias("attended")
    )
    return join_summary(outcomes_df, events_df, ["event_id"], "inner")


def _feature_columns(presences: Column, absences: Column) -> list[Column]:
    return [
        F.log1p(coalesce_zero(presences)).alias("log_presences"),
        F.log1p(coalesce_zero(absences)).alias("log_absences"),
        F.concat_ws("/", "availability", F.col("weekend").cast("string")).alias("slot"),
    ]


def _count_outcomes(attended: bool) -> Column:
    return F.sum(F.when(F.col("attended") == attended, F.col("times")).otherwise(0))


def attendance_history(tables: Tables, year: int) -> DataFrame:
    """Count outcomes before `year` by `weekend` and `attended` (at most four rows per volunteer)."""
    return materialize(
        _attendance_outcomes(tables, F.col("event_date") < make_year_start(year))
        .groupBy("volunteer_id", "weekend", "attended")
        .agg(F.count("*").alias("times"))
    )


def fit_attendance(tables: Tables, history_df: DataFrame) -> LogisticRegressionModel:
    """Fit the attendance model on leave-one-out features from each volunteer's history.

    Identical examples are aggregated into weighted rows, so training iterates over a small table.
    """
    volunteer_window = Window.partitionBy("volunteer_id")
    attended = F.col("attended").cast("int")
    feature_cols = _feature_columns(
        _count_outcomes(True).over(volunteer_window) - attended,
        _count_outcomes(False).over(volunteer_window) - (1 - attended),
    )
    train_df = (
        history_df.join(tables.volunteer, "volunteer_id")
        .select(*feature_cols, F.col("attended").alias("label"), "times")
        .groupBy(*FEATURES, "label")
        .agg(F.sum("times").cast("double").alias("weight"))
    )
    return fit_classifier(materialize(train_df), FEATURES)


def score_attendance(
    model: LogisticRegressionModel, tables: Tables, history_df: DataFrame, year: int
) -> DataFrame:
    """Return `attend_probability` and the actual outcome for participations from `year` onward."""
    totals_df = history_df.groupBy("volunteer_id").agg(
        _count_outcomes(True).alias("presences"),
        _count_outcomes(False).alias("absences"),
    )
    volunteers_df = tables.volunteer.join(totals_df, "volunteer_id", "left")
    holdout_df = _attendance_outcomes(
        tables, F.col("event_date") >= make_year_start(year)
    )
    features_df = join_summary(
        holdout_df, volunteers_df, ["volunteer_id"], "inner"
    ).select(
        "ev_id",
        "event_id",
        "volunteer_id",
        "attended",
        *_feature_columns(F.col("presences"), F.col("absences")),
    )
    return with_probability(model, features_df, FEATURES, "attend_probability").drop(
        *FEATURES
    )
