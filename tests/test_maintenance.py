"""Merging of small files and replacement of redelivered ones."""

from __future__ import annotations

import json

import pytest

from tests.compare import assert_same
from tests.conftest import duck
from tidewater.operators.redelivery import EventStore
from tidewater.plans import maintenance, statement

SCHEMA = "n bigint, day date"


def rows(df):
    return sorted((r.n, str(r.day)) for r in df.collect())


def event(number, day, login="ann"):
    """One archive line made up for the tests."""
    return json.dumps({"id": str(number), "type": "ForkEvent", "actor": {"id": 1, "login": login},
                       "repo": {"id": 2, "name": "o/a"}, "created_at": f"2024-02-{day}T10:00:00Z"})


LINES = [("a", 1, 1, event(1, 27)), ("a", 1, 2, event(2, 27)), ("a", 1, 3, "{"), ("b", 1, 1, event(2, 27, "bob")),
         # The second delivery takes event 2 away and moves event 1; the third brings event 3 only.
         ("a", 2, 1, event(1, 28)), ("a", 3, 1, event(3, 29)), ("b", 2, 4, event(4, 28))]


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 1, 2), (1, 2, 2, 3, 1)])
def test_order_of_deliveries_does_not_matter(spark, tmp_path, order):
    store = EventStore(spark, str(tmp_path))
    lines = spark.createDataFrame(LINES, "file string, delivery bigint, line_no bigint, line string")
    for delivery in order:
        store.apply(lines.filter(lines.delivery == delivery))
    assert sorted((r.event_id, r.file, r.day.day) for r in store.events().collect()) == [("3", "a", 29), ("4", "b", 28)]


def test_withdrawn_event_shows_its_other_line(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    lines = spark.createDataFrame(LINES, "file string, delivery bigint, line_no bigint, line string")
    store.apply(lines.filter("delivery = 1"))
    assert {r.event_id: r.actor_login for r in store.events().collect()} == {"1": "ann", "2": "ann"}
    store.apply(lines.filter("delivery = 2 and file = 'a'"))
    assert {r.event_id: r.actor_login for r in store.events().collect()} == {"1": "ann", "2": "bob"}
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


@pytest.mark.parametrize("job", [maintenance.compact_flat_extract, maintenance.restate_redelivered_files])
def test_matches_sql(spark, sf001, job):
    assert_same(job(spark, sf001), duck(sf001), statement(job.__name__))
