"""Wine table profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import wine as plan
from staylens.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "wine_red"), read_table(spark, data_dir, "wine_white")


def wine_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged, labelled wine samples."""
    return plan.wine_samples(*_tables(spark, data_dir))


def quality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per raw taster score."""
    return plan.quality_histogram(*_tables(spark, data_dir))


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures per feature and label."""
    return plan.feature_box_stats(*_tables(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the merged table."""
    return plan.missing_profile(*_tables(spark, data_dir))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact single-feature AUC per colour."""
    return plan.feature_auc(*_tables(spark, data_dir))
