"""Identity history over the whole archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import extract, history
from tidewater.sources.tables import activity_events


def _all_types(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = activity_events(spark, base_dir)
    return extract.with_time(extract.flatten(raw, event_id=True))


def login_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every login of every account with first and last time seen."""
    return history.login_history(_all_types(spark, base_dir))


def repo_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every name of every repository with first and last time seen."""
    return history.repo_name_history(_all_types(spark, base_dir))


def shared_logins_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins used by several accounts within one month."""
    return history.shared_logins_monthly(_all_types(spark, base_dir))


def display_login_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member days whose display login changed since the previous active day."""
    kept = extract.kept_flat(activity_events(spark, base_dir), display_login=True)
    return history.display_login_changes(kept)


def repo_renames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rename of a repository with the time the new name appeared."""
    return history.repo_renames(_all_types(spark, base_dir))
