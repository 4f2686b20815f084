"""Approximate distinct counts and heavy hitters.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``):
one sketch per day is built in a single pass with partial aggregation, and
weeks or months are unions of day sketches, so longer periods never revisit
the events.  With ``lg_k = 14`` the relative standard error is about 0.8%,
and below a few hundred distinct values the sketch keeps exact coupons, so
small counts come out exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.events import month_start, month_text, week_start
from tidewater.schemas import PULL_REQUEST
from tidewater.sources.files import replace_partitions

LG_K = 14


def daily_sketches(df: DataFrame, period: Column, member: Column, lg_k: int = LG_K) -> DataFrame:
    """One HLL sketch of ``member`` per value of ``period``."""
    return df.groupBy(period.alias("period")).agg(
        F.hll_sketch_agg(member, lg_k).alias("sketch"))


def union_estimate(sketches: DataFrame, group: Column, name: str) -> DataFrame:
    """Estimates of the unions of sketches per ``group``."""
    return (sketches.groupBy(group.alias("g"))
                    .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(name)))


def approx_active_users_weekly(star: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct (actor_id, actor_login) per Monday week."""
    member = F.xxhash64("actor_id", "actor_login")
    days = daily_sketches(star, F.col("day"), member, lg_k)
    return union_estimate(days, week_start(F.col("period").cast("timestamp")),
                          "active_users").withColumnRenamed("g", "week")


def approx_active_users_monthly(kept: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct actor ids per text month; a null id is one value
    (its hash is a constant)."""
    kept = kept.filter(F.col("created_at").isNotNull())
    days = daily_sketches(kept, F.substring("created_at", 1, 10), F.xxhash64("actor_id"), lg_k)
    return union_estimate(days, month_text(F.col("period")),
                          "active_users").withColumnRenamed("g", "month")


def store_daily_sketches(star: DataFrame, path: str, lg_k: int = LG_K) -> None:
    """Write one sketch of users and one of repositories for each day of
    ``star``; days stored before are replaced, others stay."""
    sketches = star.groupBy("day").agg(
        F.hll_sketch_agg(F.xxhash64("actor_id", "actor_login"), lg_k).alias("users"),
        F.hll_sketch_agg(F.xxhash64("repo_id", "repo_name"), lg_k).alias("repos"))
    replace_partitions(sketches, path)


def sketch_estimates(sketches: DataFrame) -> DataFrame:
    """Estimated active users and repositories of each day, week and month
    from stored daily sketches."""
    starts = F.create_map(F.lit("day"), F.col("day"), F.lit("week"), week_start("day"),
                          F.lit("month"), month_start("day"))
    return (sketches.select("users", "repos", F.explode(starts).alias("period", "start"))
                    .groupBy("period", "start")
                    .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
                         F.hll_sketch_estimate(F.hll_union_agg("repos")).alias("active_repos")))


def heavy_repos_weekly(star: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Repositories with at least ``min_share`` of a week's opened PRs.

    Counts per (week, repo) are exact: the partial aggregation already
    shrinks each task's rows to one per repo and week before the shuffle, so
    a sketch would save little; the reported counts have zero error."""
    prs = star.filter(F.col("type") == F.lit(PULL_REQUEST)).withColumn("week", week_start("time"))
    per_repo = prs.groupBy("week", "repo_id", "repo_name").agg(
        F.count(F.lit(1)).alias("est_pull_requests"))
    totals = prs.groupBy("week").agg(F.count(F.lit(1)).alias("total"))
    # One row per week: a tiny side of the join.
    return (per_repo.join(F.broadcast(totals), "week")
                    .filter(F.col("est_pull_requests") >= F.col("total") * F.lit(min_share))
                    .select("week", "repo_id", "repo_name", "est_pull_requests"))
