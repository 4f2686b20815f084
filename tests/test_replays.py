"""Loads are safe to replay and give the same tables batch by batch as in
one pass; streams resume after a stop without loss or repeats."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater.operators import extract, incremental, star, warehouse
from tidewater.plans import extracts, loads, monthly
from tidewater.sources.store import Warehouse
from tidewater.sources.tables import activity_events, actor_dim_prior, archive_lines
from tests.fixtures import raw_events


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_versions_day_by_day_equal_one_pass(spark, small):
    events = star.batch_events(activity_events(spark, small))
    prior = actor_dim_prior(spark, small)
    one_pass = warehouse.apply_versions(prior, events)
    days = sorted(r[0] for r in events.select("load_date").distinct().collect())
    dim = prior
    for i in range(0, len(days), 10):
        dim = warehouse.apply_versions(dim, events.filter(F.col("load_date").isin(days[i:i + 10])))
        dim = spark.createDataFrame(dim.collect(), prior.schema)
    assert rows(dim, ["id"]) == rows(one_pass, ["id"])
    assert dim.select("id").distinct().count() == dim.count()
    # Loading the last batch again changes nothing.
    again = warehouse.apply_versions(dim, events.filter(F.col("load_date") == days[-1]))
    assert rows(again) == rows(dim)


def test_versioned_star_replay_changes_nothing(spark, small, tmp_path):
    options = {"database": "replayed_star", "location": str(tmp_path)}
    first = rows(loads.versioned_star_load(spark, small, **options))
    tables = {t: rows(spark.table(f"replayed_star.{t}")) for t in ("repos", "events_dict", "fact_events")}
    assert rows(loads.versioned_star_load(spark, small, **options)) == first
    assert {t: rows(spark.table(f"replayed_star.{t}")) for t in tables} == tables


def test_staged_replay_appends_again(spark):
    out = tempfile.mkdtemp(prefix="sstar-")
    wh = Warehouse(spark, out)
    star.create_star(wh)
    names = spark.createDataFrame([("PullRequestEvent",), ("IssuesEvent",), ("StarEvent",),
                                   ("ForkEvent",)], "name string")
    raw = raw_events(spark)
    star.load_staged_batch(wh, raw, names)
    assert star.staged_star(wh).count() == 9
    assert wh.read("actors").count() == 5 and wh.read("repos").count() == 3
    star.load_staged_batch(wh, raw, names)
    assert star.staged_star(wh).count() == 18
    assert wh.read("actors").count() == 5


def test_unique_facts_replay(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ustar-"))
    star.create_star(wh)
    names = spark.createDataFrame([("PullRequestEvent",)], "name string")
    star.load_unique_facts_batch(wh, raw_events(spark), names)
    assert star.staged_star(wh).count() == 7
    star.load_unique_facts_batch(wh, raw_events(spark), names)
    assert star.staged_star(wh).count() == 7


def test_merge_again_changes_nothing(spark, small):
    out = tempfile.mkdtemp(prefix="merge-")
    store = f"{out}/store"
    raw = activity_events(spark, small)
    incremental.merge_events_by_id(spark, store, raw)
    before = rows(spark.read.parquet(store))
    incremental.merge_events_by_id(spark, store, raw.filter(F.col("archive_file").startswith("2024-03")))
    assert rows(spark.read.parquet(store)) == before


def test_repo_daily_reprocess_is_stable(spark, small):
    out = tempfile.mkdtemp(prefix="rollup-")
    raw = activity_events(spark, small)
    incremental.update_repo_daily(spark, out, raw)
    before = rows(spark.read.parquet(f"{out}/rollup"))
    incremental.update_repo_daily(spark, out, raw.filter(F.col("archive_file").startswith("2024-02-2")))
    assert rows(spark.read.parquet(f"{out}/rollup")) == before


def test_daily_extract_refuses_to_overwrite(spark, small):
    out = tempfile.mkdtemp(prefix="extract-")
    extracts.daily_extract(spark, small, out_dir=out)
    with pytest.raises(Exception):
        extracts.daily_extract(spark, small, out_dir=out)


def test_month_rerun_keeps_other_months(spark, small):
    out = tempfile.mkdtemp(prefix="month-")
    feb = rows(monthly.monthly_rollups(spark, small, "2024-02", out_dir=out))
    march = rows(monthly.monthly_rollups(spark, small, "2024-03", out_dir=out))
    assert rows(monthly.monthly_rollups(spark, small, "2024-02", out_dir=out)) == feb
    assert rows(monthly._read(spark, f"{out}/repo_daily", "2024-03",
                              ["day", "repo_id", "repo_name", "pull_request_sum", "issues_sum",
                               "fork_count"])) == march
    gaps = spark.read.parquet(f"{out}/gaps").filter(F.col("month") == "2024-03")
    assert gaps.filter(F.col("day") == F.lit("2024-03-10").cast("date")).count() == 24


def _split_lines(spark, base, parts: int, within_hours: bool = False) -> list[str]:
    """Archive lines written as ``parts`` Parquet files, whole hours in each or
    the lines of every hour spread over all."""
    lines = archive_lines(spark, base)
    files = sorted(r[0] for r in lines.select("file").distinct().collect())
    out = []
    for i in range(parts):
        chunk = files[i::parts]
        d = tempfile.mkdtemp(prefix=f"lines{i}-")
        own = F.col("line_no") % parts == i if within_hours else F.col("file").isin(chunk)
        lines.filter(own).coalesce(1).write.mode("overwrite").parquet(d)
        out.append(d)
    return out


def test_repo_daily_buckets_do_not_change_results(spark, small):
    raw = activity_events(spark, small)
    outs = []
    for buckets in (1, 5):
        out = tempfile.mkdtemp(prefix=f"rollup{buckets}-")
        for prefix in ("2024-02", "2024-03"):
            incremental.update_repo_daily(spark, out, raw.filter(F.col("archive_file").startswith(prefix)),
                                          buckets=buckets)
        outs.append(rows(spark.read.parquet(f"{out}/rollup").select(*incremental.ROLLUP_COLS)))
    assert outs[0] == outs[1]
