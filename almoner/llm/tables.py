"""Helpers for reading corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.session import apply_scale_settings


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`, applying the library's scale settings to `spark`."""
    apply_scale_settings(spark)
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a stored table that has so few input splits that it would leave cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df
