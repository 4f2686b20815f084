"""Hand-written edge cases: leap day, same-second events, duplicates,
renames, a Monday tie and null actions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import extract, quality, reports, rollups, warehouse
from tidewater.operators.keys import assign_keys
from tests.fixtures import raw_events

D = dt.date


def kept(spark):
    return extract.kept_flat(raw_events(spark), display_login=True, event_id=True)


def test_kept_filter(spark):
    ids = sorted(r.event_id for r in kept(spark).collect())
    assert ids == sorted(["1", "2", "4", "5", "5", "8", "9", "10", "11"])


def test_pivot_and_counts(spark):
    pivot = rollups.base_pivot(kept(spark)).collect()
    counts = rollups.base_counts(kept(spark)).collect()
    assert len(pivot) == len(counts) == 6
    bob_p = [r for r in pivot if r.actor_login == "bob"][0]
    assert (bob_p.ForkEvent, bob_p.PullRequestEvent, bob_p.IssuesEvent) == (3, None, None)
    bob_c = [r for r in counts if r.actor_login == "bob"][0]
    assert (bob_c.sum_fork, bob_c.sum_pull_request, bob_c.sum_issues, bob_c.dist_fork) == (3, 0, 0, 1)


def test_user_and_repo_daily(spark):
    assert rollups.user_daily(kept(spark)).count() == 5
    assert rollups.user_daily_all(kept(spark)).count() == 6
    repo = rollups.repo_daily(kept(spark)).collect()
    assert len(repo) == 4
    leap = [r for r in repo if r.day == D(2024, 2, 29)][0]
    assert (leap.PullRequestEvent_sum, leap.IssuesEvent_sum, leap.ForkEvent_count) == (1, 1, 1)


def test_repo_name_monthly_counts_fork_events(spark):
    rows = reports.repo_name_monthly(kept(spark)).collect()
    feb = [r for r in rows if r.month == "2024-02" and r.repo_name == "o/a"][0]
    assert feb.SUM_ForkEvent == 3


def test_weekly_actives(spark):
    star = extract.loadable(kept(spark))
    users = {r.week: r.active_users for r in reports.active_users_weekly(star).collect()}
    assert users == {D(2024, 2, 26): 3, D(2024, 3, 4): 2}
    repos = {r.week: r.active_repos for r in reports.active_repos_weekly(star).collect()}
    assert repos == {D(2024, 2, 26): 3, D(2024, 3, 4): 1}
    prs = {r.week: r.active_repos
           for r in reports.active_repos_weekly(star, "PullRequestEvent").collect()}
    assert prs == {D(2024, 2, 26): 2, D(2024, 3, 4): 1}


def test_monthly_actives(spark):
    users = {r.month: r.active_users for r in reports.active_users_monthly(kept(spark)).collect()}
    repos = {r.month: r.active_repos_count
             for r in reports.active_pr_repos_monthly(kept(spark)).collect()}
    assert users == {"2024-02": 2, "2024-03": 4}
    assert repos == {"2024-02": 1, "2024-03": 2}


def test_weekly_tie_broken_by_id(spark):
    rows = reports.top_users_weekly(extract.loadable(kept(spark))).filter(
        F.col("week") == D(2024, 3, 4)).orderBy("rn").collect()
    assert [(r.actor_login, r.rn) for r in rows] == [("eve", 1), ("dee", 2)]


def test_dimensions(spark):
    empty_a = spark.createDataFrame([], "id bigint, actor_id bigint, actor_login string")
    empty_r = spark.createDataFrame([], "id bigint, repo_id bigint, repo_name string")
    actors = warehouse.load_dimension(empty_a, kept(spark), warehouse.ACTOR_MEMBER)
    repos = warehouse.load_dimension(empty_r, kept(spark), warehouse.REPO_MEMBER)
    assert actors.count() == 5 and repos.count() == 3
    again = warehouse.load_dimension(actors, kept(spark), warehouse.ACTOR_MEMBER)
    assert sorted(again.collect()) == sorted(actors.collect())


def test_versions_by_event_day(spark):
    empty = spark.createDataFrame(
        [], "id bigint, actor_id bigint, actor_login string, display_login string, "
            "dwh_start date, dwh_end date")
    batch = kept(spark).withColumn("load_date", F.col("day"))
    dim = warehouse.apply_versions(empty, batch).collect()
    assert len(dim) == 6
    ann = sorted((r.display_login, r.dwh_start, r.dwh_end) for r in dim if r.actor_login == "ann")
    assert ann == [("ANN", D(2024, 3, 1), D(9999, 12, 31)), ("Ann", D(2024, 2, 29), D(2024, 3, 1))]


def test_fact_dedup_keeps_lowest_type(spark):
    facts = warehouse.dedup_candidates(extract.loadable(kept(spark))).collect()
    assert len(facts) == 7
    same_second = [r for r in facts if r.actor_login == "ann" and r.time == dt.datetime(2024, 2, 29, 10)]
    assert [r.type for r in same_second] == ["IssuesEvent"]


def test_assign_keys_matches_row_number(spark):
    df = spark.createDataFrame([(i % 37, f"n{i}") for i in range(500)], "repo_id long, repo_name string")
    keyed = assign_keys(df, ["repo_id", "repo_name"], 101, buckets=7).collect()
    expected = sorted((r.repo_id, r.repo_name) for r in keyed)
    by_id = sorted(keyed, key=lambda r: r.id)
    assert [(r.repo_id, r.repo_name) for r in by_id] == expected
    assert [r.id for r in by_id] == list(range(101, 601))


def test_unordered_keys_are_dense_and_unique(spark):
    df = spark.createDataFrame([(i, f"n{i}") for i in range(300)], "repo_id long, repo_name string")
    ids = sorted(r.id for r in assign_keys(df, ["repo_id", "repo_name"], 1, ordered=False).collect())
    assert ids == list(range(1, 301))


def test_salted_join_equals_plain_join(spark):
    from tidewater.operators.skew import salted_join
    # One key holds most rows, as the busiest repository does.
    big = spark.createDataFrame([(1 if i % 3 else i, f"r{i}") for i in range(3000)] + [(None, "x")],
                                "k long, v string")
    small = spark.createDataFrame([(k, f"name{k}") for k in range(0, 3000, 7)] + [(1, "hot")],
                                  "k long, name string")
    def key(r):
        return tuple((v is None, v) for v in r)
    plain = sorted((tuple(r) for r in big.join(small, ["k"], "left").collect()), key=key)
    salted = sorted((tuple(r) for r in salted_join(big, small, ["k"], "left", salts=8).collect()),
                    key=key)
    assert salted == plain


def test_results_do_not_depend_on_partition_count(spark):
    raw = raw_events(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in rollups.repo_daily(extract.kept_flat(raw)).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in rollups.repo_daily(extract.kept_flat(raw)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_row_hash_tells_null_from_empty(spark):
    from tidewater.functions.events import row_hash
    df = spark.createDataFrame([(1, None), (1, ""), (1, "a"), (1, "a")], "i long, s string")
    hashes = [r[0] for r in df.select(row_hash("i", "s")).collect()]
    assert len(set(hashes)) == 3 and hashes[2] == hashes[3]


def test_stage_from_csv_replaces(spark):
    import tempfile
    from tidewater.operators.star import stage_from_files
    from tidewater.sources.store import Warehouse
    d = tempfile.mkdtemp(prefix="stage-")
    with open(f"{d}/a.csv", "w") as f:
        f.write("name\nPullRequestEvent\nForkEvent\n")
    wh = Warehouse(spark, f"{d}/wh")
    assert stage_from_files(wh, "events_dict_staging", f"{d}/a.csv", "csv", "event string",
                            header=True).count() == 2
    assert stage_from_files(wh, "events_dict_staging", f"{d}/a.csv", "csv", "event string",
                            header=True).count() == 2


def test_hot_keys_are_bounded(spark):
    from tidewater.operators.skew import hot_keys
    # A third of the rows on one key, the rest spread thinly.
    df = spark.createDataFrame([(0 if i % 3 == 0 else i, ) for i in range(6000)], "k long")
    hot = [r.k for r in hot_keys(df, ["k"], share=0.01).collect()]
    assert hot == [0]
    spread = spark.createDataFrame([(i % 50,) for i in range(5000)], "k long")
    assert hot_keys(spread, ["k"], share=0.01).count() <= 101


def test_only_complete_objects_are_decoded(spark):
    from tidewater.operators import archive
    # Lines made up for the test; some are damaged on purpose.
    good = {'{"id":"1","actor":{"id":5,"login":"a"}}': 5, '{"id":"1","actor":{"id":"7"}} ': 7,
            '{"id":"1","actor":{"id":"x","login":"a"}}': None, '{"id":"1","actor":"z"}': None,
            '{}': None}
    bad = ['{"id":"1"} trailing', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}', '{"id":"1"}]',
           '{"id":"1","ac', '', '[{"id":"1"}]', 'null', '5', None]
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate([*good, *bad])],
                                  "file string, line_no long, line string")
    rows = archive.parse_archive_lines(lines).orderBy("line_no").collect()
    assert [r.actor_id for r in rows] == list(good.values())
    assert [r.line for r in archive.quarantine(lines).orderBy("line_no").collect()] == bad


@pytest.mark.parametrize("slots", [1, 3, 1 << 20])
def test_dedup_keeps_one_row_per_id(spark, monkeypatch, slots):
    monkeypatch.setattr(quality, "ID_SLOTS", slots)
    ids = ["1", "2", "2", "3", "", None, None, "4", "4", "4"]
    rows = [(i, "WatchEvent", None, (7, None) if i else None, i, "f") for i in ids]
    raw = spark.createDataFrame(rows, "id string, type string, actor struct<id: bigint, login: string>, "
                                      "repo struct<id: bigint, name: string>, created_at string, archive_file string")
    got = quality.dedup_events(raw).collect()
    assert sorted(tuple(r) for r in got if r.id) == [(i, "WatchEvent", i, None, None, 7, None, "f") for i in "1234"]
    assert sorted(str(r.id) for r in got if not r.id) == ["", "None"]
    assert quality.dedup_events(raw.limit(0)).count() == 0
