"""Daily rollups per user and per repository.

Input is a flat kept extract with ``day`` (see ``extract.kept_flat``).  A user
is the pair (actor_id, actor_login) and a repo is (repo_id, repo_name); group
keys compare null-safely, so a null part is an ordinary group value.  Every
aggregate is a hash aggregate with a map-side partial step, so a hot account
or repository is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.schemas import FORK, ISSUES, PULL_REQUEST

USER = ("actor_id", "actor_login")
REPO = ("repo_id", "repo_name")


def _is(t: str):
    return F.col("type") == F.lit(t)


def base_pivot(flat: DataFrame) -> DataFrame:
    """Counts per day, user and repo and per type, of events with a non-null
    actor id; a type without such an event is null."""
    has_actor = F.col("actor_id").isNotNull()
    aggs = [F.nullif(F.count_if(_is(t) & has_actor), F.lit(0)).alias(t)
            for t in (FORK, PULL_REQUEST, ISSUES)]
    return flat.groupBy("day", *USER, *REPO).agg(*aggs)


def base_counts(flat: DataFrame) -> DataFrame:
    """Zero-filled counts per day, user and repo, with a 0/1 flag for forking."""
    out = flat.groupBy("day", *USER, *REPO).agg(
        F.count_if(_is(PULL_REQUEST)).alias("sum_pull_request"),
        F.count_if(_is(ISSUES)).alias("sum_issues"),
        F.count_if(_is(FORK)).alias("sum_fork"),
    )
    return out.withColumn("dist_fork", (F.col("sum_fork") >= 1).cast("int"))


def user_daily(flat: DataFrame, pr_name: str = "PullRequestEvent_sum",
               issues_name: str = "IssuesEvent_sum") -> DataFrame:
    """PRs and issues per day and user; users who only forked get no row."""
    return (flat.filter(F.col("type").isin(PULL_REQUEST, ISSUES))
                .groupBy("day", *USER)
                .agg(F.count_if(_is(PULL_REQUEST)).alias(pr_name),
                     F.count_if(_is(ISSUES)).alias(issues_name)))


def user_daily_all(flat: DataFrame) -> DataFrame:
    """PRs and issues per day and user; fork-only users stay with zeros."""
    return flat.groupBy("day", *USER).agg(
        F.count_if(_is(PULL_REQUEST)).alias("sum_pull_request"),
        F.count_if(_is(ISSUES)).alias("sum_issues"))


def user_daily_from_counts(counts: DataFrame) -> DataFrame:
    """``user_daily_all`` from the base counts, without touching the events."""
    return counts.groupBy("day", *USER).agg(
        F.sum("sum_pull_request").alias("sum_pull_request"),
        F.sum("sum_issues").alias("sum_issues"))


def repo_daily_from_counts(counts: DataFrame,
                           names=("PullRequestEvent_sum", "IssuesEvent_sum",
                                  "ForkEvent_count")) -> DataFrame:
    """Per day and repo: PRs, issues and distinct forking users.

    The distinct users come from the 0/1 fork flag of the per-user base
    counts, so no distinct aggregate is needed.
    """
    pr, issues, forks = names
    return counts.groupBy("day", *REPO).agg(
        F.sum("sum_pull_request").alias(pr),
        F.sum("sum_issues").alias(issues),
        F.sum("dist_fork").cast("bigint").alias(forks))


def repo_daily(flat: DataFrame, names=("PullRequestEvent_sum", "IssuesEvent_sum",
                                       "ForkEvent_count")) -> DataFrame:
    """Per day and repo: opened PRs, opened issues and distinct users who forked
    (a null actor is one user)."""
    return repo_daily_from_counts(base_counts(flat), names)


def order_by_activity(rollup: DataFrame, pr_col: str) -> DataFrame:
    """Day ascending, then PR total descending, rows without PRs last."""
    return rollup.orderBy(F.col("day").asc(), F.col(pr_col).desc_nulls_last())


def sql_over(df: DataFrame, view: str, statement: str) -> DataFrame:
    """The result of the caller's SQL over ``df``, registered as ``view``."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(statement)
