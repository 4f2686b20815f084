"""Daily rollups per user and repository over the whole archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import extract, rollups
from tidewater.sources.tables import activity_events


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.kept_flat(activity_events(spark, base_dir))


def base_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, user and repo: kept events per type with an actor id; null when none."""
    return rollups.base_pivot(_kept(spark, base_dir))


def base_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, user and repo: zero-filled counts per type and a fork flag."""
    return rollups.base_counts(_kept(spark, base_dir))


def user_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and user: opened PRs and issues; fork-only users left out."""
    return rollups.user_daily(_kept(spark, base_dir))


def user_daily_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and user: opened PRs and issues; fork-only users kept with zeros."""
    return rollups.user_daily_all(_kept(spark, base_dir))


def repo_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and repo: opened PRs, opened issues and distinct forking users."""
    return rollups.repo_daily(_kept(spark, base_dir))
