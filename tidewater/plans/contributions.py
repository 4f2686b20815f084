"""Reports on returning contributors and on the way of pull requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import contributions
from tidewater.sources.tables import activity_events


def contributor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """New contributors of each week and how many of them return later."""
    return contributions.contributor_retention(activity_events(spark, base_dir))


def fork_to_pull_request(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """Forks of each repository that led to a pull request there."""
    return contributions.fork_to_pull_request(activity_events(spark, base_dir), days)


def pull_request_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pull requests opened per month and repository, and how long they took to close."""
    return contributions.pull_request_lead_time(activity_events(spark, base_dir))
