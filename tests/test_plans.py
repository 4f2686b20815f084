"""Physical plans: filters reach the scan, top-k is limited before the
shuffle, no Python runs on the rows, and day filters prune partitions."""

from __future__ import annotations

import tempfile

from tidewater.plans import daily, monthly, reports, quality
from tidewater.sources.tables import activity_events


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kept_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(daily.repo_daily(spark, sf001))
    assert "PushedFilters: [Or(EqualTo(type,ForkEvent)" in text
    assert "org:" not in text and "public" not in text


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf001):
    text = plan(reports.top_repos_weekly(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_global_top_k_uses_take_ordered(spark, sf001):
    text = plan(reports.top_repo_months(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_no_python_on_rows(spark, sf001):
    for df in (daily.repo_daily(spark, sf001), reports.top_users_weekly(spark, sf001),
               quality.daily_quality_report(spark, sf001)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_events_without_copies_are_not_shuffled(spark, sf001):
    text = plan(quality.dedup_events(spark, sf001))
    assert "LeftAnti, BuildRight" in text and "SortMergeJoin" not in text


def test_day_prefix_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan(reports.events_on_day(spark, sf001, "2024-02-29"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "StringStartsWith(created_at,2024-02-29)" in text


def test_month_reads_prune_day_partitions(spark, sf001):
    out = tempfile.mkdtemp(prefix="prune-")
    monthly.run_monthly_rollups(spark, activity_events(spark, sf001), out, "2024-02")
    df = monthly._read(spark, f"{out}/repo_daily", "2024-02", ["day", "repo_id"])
    text = plan(df)
    assert "PartitionFilters: [isnotnull(day" in text


def test_windows_are_partitioned(spark, sf001):
    from tidewater.plans import history, dimensions
    for df in (reports.top_repos_weekly(spark, sf001), reports.top_logins_per_month(spark, sf001),
               history.display_login_changes(spark, sf001), history.login_history(spark, sf001),
               dimensions.check_dimension_constraints(spark, sf001)):
        text = plan(df)
        assert "], [], [" not in text


def test_lookups_salt_hot_keys(spark, sf001):
    from tidewater.plans import dimensions
    text = plan(dimensions.resolve_repo_keys(spark, sf001))
    assert "_salt" in text


def test_lines_are_parsed_once(spark, sf001):
    from tidewater.plans import archive
    df = archive.parse_archive_lines(spark, sf001)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
