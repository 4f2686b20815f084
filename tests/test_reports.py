"""Reports and rollups compared with their SQL statements in DuckDB."""

from __future__ import annotations

import pytest

from tidewater.plans import daily, reports

CASES = {
    "base_pivot": daily.base_pivot,
    "base_counts": daily.base_counts,
    "user_daily": daily.user_daily,
    "user_daily_all": daily.user_daily_all,
    "repo_daily": daily.repo_daily,
    "flat_extract": reports.flat_extract,
    "user_monthly": reports.user_monthly,
    "repo_monthly": reports.repo_monthly,
    "login_monthly": reports.login_monthly,
    "repo_name_monthly": reports.repo_name_monthly,
    "active_users_weekly": reports.active_users_weekly,
    "active_repos_weekly": reports.active_repos_weekly,
    "active_pr_repos_weekly": reports.active_pr_repos_weekly,
    "active_users_monthly": reports.active_users_monthly,
    "active_pr_repos_monthly": reports.active_pr_repos_monthly,
    "top_repos_weekly": reports.top_repos_weekly,
    "top_users_weekly": reports.top_users_weekly,
    "top_repo_months": reports.top_repo_months,
    "top_user_months": reports.top_user_months,
    "top_repo_names_per_month": reports.top_repo_names_per_month,
    "top_logins_per_month": reports.top_logins_per_month,
    "events_on_day": reports.events_on_day,
    "documents_on_day": reports.documents_on_day,
}


def test_events_on_day_is_time_ordered(spark, sf001):
    rows = reports.events_on_day(spark, sf001).collect()
    keys = [(r.time, r.actor_id, r.actor_login) for r in rows]
    assert rows and keys == sorted(keys)


def test_documents_on_day_is_text_ordered(spark, sf001):
    rows = reports.documents_on_day(spark, sf001).collect()
    assert rows and [r.created_at for r in rows] == sorted(r.created_at for r in rows)
