"""Dimension loads whose new ids are open: stored rows stay, new members
match a plain SQL statement of who is new, ids are unique, and loading the
same events again changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.operators import extract, warehouse
from tidewater.plans import dimensions, loads
from tidewater.sources.tables import activity_events, actor_dim_prior, repo_dim_prior
from tests.conftest import duck

NEW_REPOS = """
SELECT DISTINCT repo.id, repo.name FROM activity_events
WHERE (type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened'))
  AND repo.id IS NOT NULL AND repo.name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM repo_dim_prior p WHERE p.repo_id = repo.id AND p.repo_name = repo.name)
"""

NEW_ACTORS = """
SELECT DISTINCT actor.id, actor.login FROM activity_events
WHERE (type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened'))
  AND actor.id IS NOT NULL AND actor.login IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM actor_dim_prior p WHERE p.actor_id = actor.id AND p.actor_login = actor.login)
"""


def test_repo_dimension(spark, odd):
    merged = dimensions.load_repo_dimension(spark, odd)
    prior = {tuple(r) for r in repo_dim_prior(spark, odd).select("id", "repo_id", "repo_name").collect()}
    rows = {tuple(r) for r in merged.collect()}
    assert prior <= rows
    new = {(r[1], r[2]) for r in rows - prior}
    assert new == set(duck(odd).execute(NEW_REPOS).fetchall())
    assert len({r[0] for r in rows}) == len(rows)
    again = warehouse.load_dimension(merged, extract.kept_flat(activity_events(spark, odd)),
                                     warehouse.REPO_MEMBER)
    assert {tuple(r) for r in again.collect()} == rows


def test_actor_members(spark, odd):
    merged = dimensions.load_actor_members(spark, odd)
    rows = {tuple(r) for r in merged.collect()}
    prior_members = {(r.actor_id, r.actor_login) for r in actor_dim_prior(spark, odd).collect()}
    members = {(r[1], r[2]) for r in rows}
    assert prior_members <= members
    assert members - prior_members == set(duck(odd).execute(NEW_ACTORS).fetchall())
    assert len({r[0] for r in rows}) == len(rows) == len(members)


@pytest.mark.parametrize("header", [True, False])
def test_event_dictionary(spark, tmp_path, header):
    types = ["PullRequestEvent", "IssuesEvent", "StarEvent", "ForkEvent", "ForkEvent"]
    file = tmp_path / "types.csv"
    file.write_text("\n".join(["name"] * header + types) + "\n")
    loaded = dimensions.load_event_dictionary(spark, str(file), header)
    first = {r.event: r.id for r in loaded.collect()}
    assert set(first) == {"PullRequestEvent", "IssuesEvent", "StarEvent", "ForkEvent"}
    assert len(set(first.values())) == 4 and None not in first.values()
    dim = spark.createDataFrame([(i, e) for e, i in first.items()], "id bigint, event string")
    names = spark.createDataFrame([("ForkEvent",), ("ReleaseEvent",), (None,)], "name string")
    grown = {r.event: r.id for r in warehouse.load_dictionary(dim, names).collect()}
    assert {k: grown[k] for k in first} == first
    assert set(grown) == set(first) | {"ReleaseEvent"}
    assert len(set(grown.values())) == 5


def test_actor_history_rules(spark, odd):
    dim = loads.load_actor_history(spark, odd)
    prior = actor_dim_prior(spark, odd)
    violations = {r.rule: r.violations
                  for r in warehouse.check_dimension_constraints(dim, repo_dim_prior(spark, odd))
                  .filter(F.col("table_name") == "actors").collect()}
    before = {r.rule: r.violations
              for r in warehouse.check_dimension_constraints(prior, repo_dim_prior(spark, odd))
              .filter(F.col("table_name") == "actors").collect()}
    for rule in ("id_not_null", "id_unique", "version_unique", "open_unique", "no_overlap",
                 "valid_interval"):
        assert violations[rule] == before[rule] == 0, rule
    # Stored versions keep their ids; only open ones may be closed.
    old = {r.id: r for r in prior.collect()}
    for r in dim.collect():
        if r.id in old:
            o = old[r.id]
            assert (r.actor_id, r.actor_login, r.dwh_start) == (o.actor_id, o.actor_login, o.dwh_start)
