"""Shared contributors against a comparison of all repositories."""

from __future__ import annotations

import random

import pytest

from tidewater.operators.related import related_repos

SCHEMA = ("id string, type string, actor struct<id: bigint, login: string>, "
          "repo struct<id: bigint, name: string>, payload struct<action: string>")


def forks(spark, pairs):
    rows = [(str(i), "ForkEvent", (actor, f"user{actor}"), (repo, "made/up"), None)
            for i, (repo, actor) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA)


def all_compared(pairs, k):
    people = {}
    for repo, actor in pairs:
        people.setdefault(repo, set()).add(actor)
    rows = []
    for repo, own in people.items():
        near = sorted((-len(own & b) / len(own | b), other, len(own & b))
                      for other, b in people.items() if other != repo and own & b)
        rows += [(repo, rn, other, shared, -score) for rn, (score, other, shared) in enumerate(near[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("seed", range(3))
def test_busy_account_and_equal_sets(spark, seed):
    """Account 0 takes part nearly everywhere, and many repositories have the same contributors."""
    draw = random.Random(seed)
    pairs = [(repo, 0) for repo in range(120) if draw.random() < 0.8]
    pairs += [(repo, min(int(draw.paretovariate(0.7)), 60)) for repo in range(120) for _ in range(draw.choice([0, 1, 2, 6]))]
    got = sorted(tuple(row) for row in related_repos(forks(spark, pairs), k=3).collect())
    assert got == all_compared(pairs, 3)


def test_nothing_shared(spark):
    assert related_repos(forks(spark, [(1, 1), (2, 2)])).isEmpty()
    assert related_repos(forks(spark, [(1, 1)]).limit(0)).isEmpty()
