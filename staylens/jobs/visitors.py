"""Jobs about the site's visitors, over the click and user topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import visitors as plan
from staylens.sources.tables import read_table


def platinum_page_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the site fails its best customers: errors of Platinum members per page and five minutes."""
    return plan.member_page_errors(read_table(spark, data_dir, "clickstream"), read_table(spark, data_dir, "user_updates"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How visitors move through the site: steps between pages within a session."""
    return plan.page_transitions(read_table(spark, data_dir, "clickstream"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that share addresses, directly or through others, to find people or scrapers behind several accounts."""
    return plan.linked_accounts(read_table(spark, data_dir, "clickstream"))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every user's record, for reports as of any past date."""
    return plan.user_history(read_table(spark, data_dir, "user_updates"))
