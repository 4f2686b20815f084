"""Reports over a loaded insert-only star equal the same reports over the
loadable events; raw archive files read back with the fixed schema."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater.operators import extract, reports, rollups, star, star_reports
from tidewater.plans import loads
from tidewater.sources import files
from tidewater.sources.store import Warehouse
from tidewater.sources.tables import activity_events


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))


@pytest.fixture(scope="module")
def loaded(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = tempfile.mkdtemp(prefix="star-reports-")
    loads.staged_star_load(spark, base, days_per_batch=25, warehouse_dir=out)
    wh = Warehouse(spark, out)
    events = extract.loadable(extract.kept_flat(activity_events(spark, base)))
    return wh, events


def test_weekly_actives_from_star(spark, loaded):
    wh, events = loaded
    fact = wh.read("fact_events", star.FACTS)
    assert rows(star_reports.active_users_weekly(fact)) == rows(reports.active_users_weekly(events))
    assert rows(star_reports.active_repos_weekly(fact)) == rows(reports.active_repos_weekly(events))
    assert rows(star_reports.active_repos_weekly(fact, wh.read("events_dict"), "PullRequestEvent")) \
        == rows(reports.active_repos_weekly(events, "PullRequestEvent"))


def test_monthly_and_top_k_from_star(spark, loaded):
    wh, events = loaded
    fact = wh.read("fact_events", star.FACTS)
    assert rows(star_reports.repo_monthly(fact, wh.read("repos"), wh.read("events_dict"))) == \
        rows(reports.repo_monthly(events))
    got = star_reports.top_repos_weekly(fact, wh.read("repos"), wh.read("events_dict"))
    assert rows(got.select("week", "repo_name", "sum_pull_request", "rn")) == \
        rows(reports.top_repos_weekly(events))


def test_sql_over_a_view_of_the_rollup(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    kept = extract.kept_flat(activity_events(spark, base)).filter(F.col("actor_id").isNotNull())
    daily = rollups.user_daily(kept)
    got = rollups.sql_over(daily, "user_days", "SELECT count(DISTINCT actor_id) AS n FROM user_days")
    assert got.first().n == daily.select("actor_id").distinct().count()


def test_scan_raw_month_reads_gzip_days(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    # Made-up archive lines for the test: two days, one cut-off line, one
    # file without payload.
    days = {
        "2024-02-29": ['{"id":"1","type":"ForkEvent","actor":{"id":1,"login":"a"},'
                       '"repo":{"id":5,"name":"o/r"},"created_at":"2024-02-29T10:00:00Z"}',
                       '{"id":"2","type":"PullRequestEvent","actor":{"id":1,"login":"a"},'
                       '"repo":{"id":5,"name":"o/r"},"payload":{"action":"opened"},'
                       '"created_at":"2024-02-29T10:00:01Z"}',
                       '{"id":"3","type":"Pull'],
        "2024-02-28": ['{"id":"4","type":"IssuesEvent","actor":{"id":2,"login":"b"},'
                       '"repo":{"id":6,"name":"o/s"},"payload":{"action":"opened"},'
                       '"created_at":"2024-02-28T23:00:00Z"}'],
    }
    for day, lines in days.items():
        os.makedirs(f"{root}/{day}")
        with gzip.open(f"{root}/{day}/{day}-10.json.gz", "wt") as f:
            f.write("\n".join(lines) + "\n")
    raw = files.scan_raw_month(spark, root, "2024-02")
    kept = sorted(r.event_id for r in extract.kept_flat(raw, event_id=True).collect())
    assert kept == ["1", "2", "4"]
    assert files.scan_raw_day(spark, root, "2024-02-28").count() == 1


def test_dictionary_with_and_without_header(spark):
    d = tempfile.mkdtemp(prefix="dict-")
    with open(f"{d}/with.csv", "w") as f:
        f.write("name\nPullRequestEvent\nIssuesEvent\nStarEvent\nForkEvent\n")
    with open(f"{d}/without.csv", "w") as f:
        f.write("PullRequestEvent\nIssuesEvent\nStarEvent\nForkEvent\n")
    a = sorted(r.name for r in files.read_dictionary(spark, f"{d}/with.csv", True).collect())
    b = sorted(r.name for r in files.read_dictionary(spark, f"{d}/without.csv", False).collect())
    assert a == b == ["ForkEvent", "IssuesEvent", "PullRequestEvent", "StarEvent"]
