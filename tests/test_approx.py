"""Approximate counts stay within their error bounds of the exact counts."""

from __future__ import annotations

import pytest

from tidewater.plans import approx, reports
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weekly_users_within_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {r.week: r.active_users for r in reports.active_users_weekly(spark, base).collect()}
    est = {r.week: r.active_users for r in approx.approx_active_users_weekly(spark, base).collect()}
    assert est.keys() == exact.keys()
    for week, n in exact.items():
        assert abs(est[week] - n) <= 0.05 * n
        if n < 100:
            assert est[week] == n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monthly_users_within_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {r.month: r.active_users for r in reports.active_users_monthly(spark, base).collect()}
    est = {r.month: r.active_users for r in approx.approx_active_users_monthly(spark, base).collect()}
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def test_heavy_repos_bounds(spark, sf001):
    con = duck(sf001)
    rows = con.execute(
        "WITH s AS (SELECT CAST(date_trunc('week', try_strptime(substr(created_at, 1, 19),"
        " '%Y-%m-%dT%H:%M:%S')) AS DATE) AS week, repo.id AS repo_id, repo.name AS repo_name"
        " FROM activity_events WHERE type = 'PullRequestEvent' AND payload.action = 'opened'"
        " AND regexp_matches(created_at, '(Z|[+]00:00)$') AND actor.id IS NOT NULL"
        " AND actor.login IS NOT NULL AND repo.id IS NOT NULL AND repo.name IS NOT NULL)"
        " SELECT week, repo_id, repo_name, count(*) AS n, sum(count(*)) OVER (PARTITION BY week)"
        " AS total FROM s GROUP BY 1, 2, 3").fetchall()
    got = {(r.week, r.repo_id, r.repo_name): r.est_pull_requests
           for r in approx.approx_heavy_repos_weekly(spark, sf001).collect()}
    for week, rid, name, n, total in rows:
        share = n / total
        if share >= 0.01:
            assert abs(got[(week, rid, name)] - n) <= 0.005 * total
        if share < 0.005:
            assert (week, rid, name) not in got
