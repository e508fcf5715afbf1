"""Expense category prediction from description words and a bucketed amount.

The model is naive Bayes, stored as a sparse table with one row per observed (word, label) pair.
Training and scoring use aggregations and joins, so they scale to any number of labels and words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.text import make_year_start, normalized_label
from almoner.operators.joins import join_summary
from almoner.sources.scratch import materialize
from almoner.sources.tables import Tables

# Jelinek-Mercer smoothing: the weight of a word's overall frequency in P(word | label).
# A word scores the same under every label it never occurred with, so those pairs need no row.
SMOOTHING = 0.1
# Appended to every expense. It matches only the most frequent label, which acts as the fallback.
_SENTINEL_WORD = ""


def split_expenses(tables: Tables, year: int) -> tuple[DataFrame, DataFrame]:
    """Split expenses into a training set (labelled, dated before `year`) and a scoring set.

    `known_label` is the expense's category, trimmed and lowercased.
    """
    words = F.regexp_extract_all(
        F.lower(F.coalesce("description", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    amount_bucket = F.concat_ws(
        ":", F.lit("size:"), F.floor(F.log2(F.abs("amount") + 1)).cast("string")
    )
    label = normalized_label("category")
    date = F.col("expense_date")
    is_training = label.isNotNull() & date.isNotNull() & (date < make_year_start(year))
    columns = [
        "expense_id",
        label.alias("known_label"),
        F.array_append(F.array_distinct(words), amount_bucket).alias("words"),
    ]
    expenses_df = tables.expenses
    return expenses_df.where(is_training).select(*columns), expenses_df.where(
        ~is_training
    ).select(*columns)


def fit_categories(train_df: DataFrame) -> DataFrame:
    """Fit the model table: `evidence` (log lift) per `word` and `label`, and the label's log `prior`."""
    counts_df = materialize(
        train_df.select(F.col("known_label").alias("label"), _explode_words())
        .groupBy("word", "label")
        .agg(F.count("*").alias("uses"))
    )
    is_word = F.col("word") != _SENTINEL_WORD
    label_stats_df = counts_df.groupBy("label").agg(
        _to_fixed_point(F.log(F.sum(F.when(~is_word, F.col("uses"))))).alias("prior"),
        F.sum(F.when(is_word, F.col("uses"))).alias("label_uses"),
    )
    word_counts_df = (
        counts_df.where(is_word).groupBy("word").agg(F.sum("uses").alias("word_uses"))
    )
    word_frequency = (
        F.col("word_uses") / counts_df.where(is_word).agg(F.sum("uses")).scalar()
    )
    lift = (
        (1 - SMOOTHING)
        * F.col("uses")
        / F.col("label_uses")
        / (SMOOTHING * word_frequency)
    )
    joined_df = join_summary(
        join_summary(counts_df, word_counts_df, ["word"], "inner"),
        label_stats_df,
        ["label"],
    )
    top_label_df = label_stats_df.orderBy(F.desc("prior"), "label").limit(1)
    return joined_df.select(
        "word", "label", "prior", _to_fixed_point(F.log1p(lift)).alias("evidence")
    ).union(top_label_df.select(F.lit(_SENTINEL_WORD), "label", "prior", F.lit(0)))


def predict_categories(model_df: DataFrame, expenses_df: DataFrame) -> DataFrame:
    """Return each expense's `predicted_label`, or null if the training set was empty."""
    group_keys = ["expense_id", "known_label"]
    return (
        expenses_df.select(*group_keys, _explode_words())
        .join(model_df, "word", "left")
        .groupBy(*group_keys, "label")
        .agg((F.max("prior") + F.sum("evidence")).alias("score"))
        .groupBy(*group_keys)
        .agg(F.max(F.struct("score", "label"))["label"].alias("predicted_label"))
    )


def _explode_words() -> Column:
    return F.explode(F.array_append("words", _SENTINEL_WORD)).alias("word")


def _to_fixed_point(log_value: Column) -> Column:
    """Scale by 1e9 and cast to long, so that summation order can't change a prediction."""
    return (log_value * 1e9).cast("long")
