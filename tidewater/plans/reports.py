"""Monthly, weekly and leaderboard reports over the whole archive.

Star reports count loadable events only (time, actor id and login, repo id
and name all present).  In an insert-only star every (id, name) member has
exactly one surrogate key, so these reports equal the same reports over the
loaded star; they are computed from the events directly and need no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import extract, reports
from tidewater.sources.tables import activity_events


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.kept_flat(activity_events(spark, base_dir))


def _star(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.loadable(_kept(spark, base_dir))


def flat_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept events flattened, with parsed time, day and month."""
    return extract.flat_extract(activity_events(spark, base_dir))


def user_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_monthly(_star(spark, base_dir))


def repo_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.repo_monthly(_star(spark, base_dir))


def login_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.login_monthly(_kept(spark, base_dir))


def repo_name_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.repo_name_monthly(_kept(spark, base_dir))


def active_users_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.active_users_weekly(_star(spark, base_dir))


def active_repos_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active repos per week over every kept type, as the stored report counts."""
    return reports.active_repos_weekly(_star(spark, base_dir))


def active_pr_repos_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active repos per week counting opened PRs only."""
    return reports.active_repos_weekly(_star(spark, base_dir), event_type="PullRequestEvent")


def active_users_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.active_users_monthly(_kept(spark, base_dir))


def active_pr_repos_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.active_pr_repos_monthly(_kept(spark, base_dir))


def top_repos_weekly(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.top_repos_weekly(_star(spark, base_dir), k)


def top_users_weekly(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.top_users_weekly(_star(spark, base_dir), k)


def top_repo_months(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.top_months_overall(_kept(spark, base_dir), "repo_name", k)


def top_user_months(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.top_months_overall(_kept(spark, base_dir), "actor_login", k)


def top_repo_names_per_month(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.top_per_month(_kept(spark, base_dir), "repo_name", k)


def top_logins_per_month(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.top_per_month(_kept(spark, base_dir), "actor_login", k)


def events_on_day(spark: SparkSession, base_dir: str, day: str = "2024-02-29") -> DataFrame:
    return reports.events_on_day(_star(spark, base_dir), day)


def documents_on_day(spark: SparkSession, base_dir: str, day: str = "2024-02-29") -> DataFrame:
    docs = extract.documents(activity_events(spark, base_dir))
    return reports.documents_on_day(docs, day)
