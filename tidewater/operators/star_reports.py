"""Reports over a stored insert-only star (facts plus dimensions).

Facts are aggregated on their surrogate keys first; only the aggregated
rows, far fewer than the facts, are joined to the dimensions for names.
Type filters go through the dictionary by name (a semi-join on the
dictionary key), never through a hard-coded key value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.events import month_start, week_start
from tidewater.schemas import FORK, ISSUES, PULL_REQUEST


def filter_by_dictionary(fact: DataFrame, types: DataFrame, name: str) -> DataFrame:
    """Facts whose type key belongs to the dictionary entry ``name``."""
    keys = types.filter(F.col("event") == F.lit(name)).select(F.col("id").alias("event_type_key"))
    return fact.join(F.broadcast(keys), "event_type_key", "left_semi")


def active_users_weekly(fact: DataFrame) -> DataFrame:
    """Distinct actor keys per Monday week (a login change is a new key)."""
    return (fact.select(week_start("time").alias("week"), "actor_key").distinct()
                .groupBy("week").agg(F.count(F.lit(1)).alias("active_users")))


def active_repos_weekly(fact: DataFrame, types: DataFrame | None = None,
                        event_type: str | None = None) -> DataFrame:
    """Distinct repo keys per Monday week, optionally for one type name."""
    if event_type is not None:
        fact = filter_by_dictionary(fact, types, event_type)
    return (fact.select(week_start("time").alias("week"), "repo_key").distinct()
                .groupBy("week").agg(F.count(F.lit(1)).alias("active_repos")))


def _typed_counts(fact: DataFrame, types: DataFrame, period, key: str) -> DataFrame:
    per_key = fact.groupBy(period.alias("period"), key, "event_type_key").agg(
        F.count(F.lit(1)).alias("n"))
    t = types.select(F.col("id").alias("event_type_key"), F.col("event"))
    return per_key.join(F.broadcast(t), "event_type_key")


def repo_monthly(fact: DataFrame, repos: DataFrame, types: DataFrame) -> DataFrame:
    """Opened PRs, issues and fork events per UTC month and repo."""
    counts = _typed_counts(fact, types, month_start("time"), "repo_key")
    per_repo = counts.groupBy("period", "repo_key").agg(
        F.sum(F.when(F.col("event") == PULL_REQUEST, F.col("n")).otherwise(0)).alias("SUM_PullRequestEvent"),
        F.sum(F.when(F.col("event") == ISSUES, F.col("n")).otherwise(0)).alias("SUM_IssuesEvent"),
        F.sum(F.when(F.col("event") == FORK, F.col("n")).otherwise(0)).alias("SUM_ForkEvent"))
    r = repos.select(F.col("id").alias("repo_key"), "repo_id", "repo_name")
    return (per_repo.join(r, "repo_key")
                    .select(F.col("period").alias("month"), "repo_id", "repo_name",
                            "SUM_PullRequestEvent", "SUM_IssuesEvent", "SUM_ForkEvent"))


def top_repos_weekly(fact: DataFrame, repos: DataFrame, types: DataFrame, k: int = 20) -> DataFrame:
    """Top k repository names by opened PRs per Monday week."""
    prs = filter_by_dictionary(fact, types, PULL_REQUEST)
    per_key = prs.groupBy(week_start("time").alias("week"), "repo_key").agg(
        F.count(F.lit(1)).alias("n"))
    named = per_key.join(repos.select(F.col("id").alias("repo_key"), "repo_name"), "repo_key")
    per_name = named.groupBy("week", "repo_name").agg(F.sum("n").alias("sum_pull_request"))
    w = Window.partitionBy("week").orderBy(F.col("sum_pull_request").desc(),
                                           F.col("repo_name").asc_nulls_last())
    return per_name.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= k)
