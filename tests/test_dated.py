"""Loads of archive days into the warehouse tables: dates, replays, touched parts."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tidewater.plans.catalog import load_hourly_files

OPEN = dt.date(9999, 12, 31)
D1, D2, D3 = (dt.date(2024, 2, d) for d in (27, 28, 29))


def line(time, kind, actor, login, display, repo, name, action="opened"):
    """One archive line made up for the tests."""
    return json.dumps({"id": "1", "type": kind, "actor": {"id": actor, "login": login, "display_login": display},
                       "repo": {"id": repo, "name": name}, "payload": {"action": action}, "created_at": time})


DAYS = {
    D1: [line("2024-02-27T10:00:00Z", "PullRequestEvent", 1, "ann", "Ann", 10, "o/a"),
         line("2024-02-27T10:00:00Z", "IssuesEvent", 1, "ann", "Ann", 10, "o/a"),
         line("2024-02-27T11:00:00Z", "ForkEvent", 2, "bob", "Bob", 10, "o/a", None), "{cut", "",
         line("2024-02-27T11:00:00Z", "PullRequestEvent", 3, "cy", "Cy", 12, "o/c", "closed")],
    # A late repeat with a lower type name, a new name, and a repository whose only event lacks a user.
    D2: [line("2024-02-27T10:00:00Z", "ForkEvent", 1, "ann", "Ann", 10, "o/a", None),
         line("2024-02-28T10:00:00Z", "IssuesEvent", 1, "ann", "ANN", 10, "o/a"),
         line("2024-02-28T10:00:00Z", "ForkEvent", None, "x", "X", 11, "o/b", None)],
    D3: [line("2024-02-29T10:00:00Z", "IssuesEvent", 2, "bob", "Bob", 11, "o/b"),
         line("not a time", "IssuesEvent", 2, "bob", "Bob", 11, "o/b")],
}


@pytest.fixture
def archive(spark, tmp_path):
    """A folder that days are delivered to, and a load from it."""
    database = f"dated_{uuid.uuid4().hex[:8]}"
    (tmp_path / "kinds.csv").write_text("PullRequestEvent\nStarEvent\n")

    def load(*days):
        for day in days:
            os.makedirs(tmp_path / "archive" / str(day))
            with gzip.open(tmp_path / "archive" / str(day) / f"{day}-3.json.gz", "wt") as f:
                f.write("\n".join(DAYS[day]) + "\n")
        return load_hourly_files(spark, f"{tmp_path}/archive", f"{tmp_path}/kinds.csv", False, database,
                                 f"{tmp_path}/warehouse")

    load.database, load.location = database, f"{tmp_path}/warehouse"
    return load


def tables(spark, load):
    return {t: sorted(map(repr, spark.table(f"{load.database}.{t}").collect()))
            for t in ("actors", "repos", "events_dict", "fact_events")}


@pytest.mark.parametrize("steps", [[(D1,), (D2,), (D3,)], [(D1, D2, D3)]], ids=["daily", "together"])
def test_days_are_dated(spark, archive, steps):
    for days in steps:
        star = archive(*days)
    rows = sorted((r.time.day, r.actor_login, r.repo_name, r.event, r.loaded_on, r.repo_since) for r in star.collect())
    assert rows == [(27, "ann", "o/a", "IssuesEvent", D1, D1), (27, "bob", "o/a", "ForkEvent", D1, D1),
                    (28, "ann", "o/a", "IssuesEvent", D2, D1), (29, "bob", "o/b", "IssuesEvent", D3, D2)]
    actors = spark.table(f"{archive.database}.actors").collect()
    assert sorted((r.actor_login, r.display_login, r.dwh_start, r.dwh_end) for r in actors) == [
        ("ann", "ANN", D2, OPEN), ("ann", "Ann", D1, D2), ("bob", "Bob", D1, OPEN)]
    kinds = spark.table(f"{archive.database}.events_dict").collect()
    assert sorted((r.event, r.dwh_start) for r in kinds) == [
        ("ForkEvent", D1), ("IssuesEvent", D1), ("PullRequestEvent", D1), ("StarEvent", D1)]
    assert len({r.id for r in actors}) == 3 and len({r.id for r in kinds}) == 4
    assert spark.read.parquet(f"{archive.location}/quarantine").count() == 2
    assert spark.read.parquet(f"{archive.location}/set_aside").count() == 2
    before = tables(spark, archive)
    assert archive().count() == 4 and tables(spark, archive) == before


def test_stopped_load_is_repeated(spark, archive, monkeypatch):
    from tidewater.operators import dated
    archive(D1)

    def stop(*args):
        raise RuntimeError("stopped")
    whole = dated.files.replace_partitions
    # The last write of a load stops it: facts are stored, their digests and the day aren't.
    monkeypatch.setattr(dated.files, "replace_partitions", lambda df, path, by: (
        stop() if path.endswith(dated.FACT_KEYS) else whole(df, path, by)))
    with pytest.raises(RuntimeError):
        archive(D2, D3)
    monkeypatch.undo()
    assert archive().count() == 4
    fact = spark.table(f"{archive.database}.fact_events")
    assert fact.count() == 4 == fact.select("id").distinct().count()


def test_load_rewrites_touched_buckets_only(spark, archive):
    archive(D1)
    def written():
        return {r.path: r.modificationTime for r in spark.read.format("binaryFile").option("recursiveFileLookup", True)
                .load(f"{archive.location}/actors").select("path", "modificationTime").collect()
                if "bucket=" in r.path}
    first = written()
    assert len(first) == 2
    archive(D2)
    second = written()
    # Ann's display name changed; Bob's bucket stayed as it was.
    assert len(second) == 2 and len(set(first.items()) & set(second.items())) == 1


def test_stored_facts_are_not_joined_to_their_members(spark, archive):
    archive(D1)
    keys = spark.read.parquet(f"{archive.location}/fact_keys")
    assert keys.count() == 2 and set(keys.columns) == {"digest", "day", "load_date"}
    assert keys.filter(F.col("digest").isNull()).count() == 0
