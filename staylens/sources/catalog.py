"""Catalog helpers: a schema for a job's tables, stacked temporary views, and their clean-up."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def create_schema(spark: SparkSession, name: str) -> None:
    """Create the catalog schema ``name`` when it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")


def register_views(frames: Mapping[str, DataFrame]) -> list[str]:
    """Register each frame as a temporary view under its key; returns the view names.

    Views are lazy: a SQL query over stacked views is inlined and optimised
    as one plan, exactly like the DataFrame it came from.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)


def drop_views(spark: SparkSession, names: Iterable[str]) -> None:
    """Drop temporary views (missing ones are ignored)."""
    for name in names:
        spark.catalog.dropTempView(name)
