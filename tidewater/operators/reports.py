"""Monthly and weekly reports, active counts and leaderboards.

Two families exist.  Star reports work on loaded events (all five star keys
present) with ``time``; weeks start on Monday and months are the first day
of the UTC month.  Document reports work on kept events and use the text
month 'YYYY-MM' cut from ``created_at``.

Top-k per group uses ``row_number`` with ``rn <= k``; Catalyst turns this
into a WindowGroupLimit, so every map task forwards at most k rows per group
to the shuffle instead of the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.events import month_start, month_text, week_start
from tidewater.schemas import FORK, ISSUES, PULL_REQUEST


def _is(t: str) -> Column:
    return F.col("type") == F.lit(t)


def user_monthly(star: DataFrame) -> DataFrame:
    """Opened PRs and issues per UTC month and user; fork-only users get zeros."""
    return (star.withColumn("month", month_start("time"))
                .groupBy("month", "actor_id", "actor_login")
                .agg(F.count_if(_is(PULL_REQUEST)).alias("SUM_PullRequestEvent"),
                     F.count_if(_is(ISSUES)).alias("SUM_IssuesEvent")))


def repo_monthly(star: DataFrame) -> DataFrame:
    """Opened PRs, opened issues and fork events per UTC month and repo."""
    return (star.withColumn("month", month_start("time"))
                .groupBy("month", "repo_id", "repo_name")
                .agg(F.count_if(_is(PULL_REQUEST)).alias("SUM_PullRequestEvent"),
                     F.count_if(_is(ISSUES)).alias("SUM_IssuesEvent"),
                     F.count_if(_is(FORK)).alias("SUM_ForkEvent")))


def login_monthly(kept: DataFrame) -> DataFrame:
    """Opened PRs and issues per text month and login alone (accounts sharing a
    login merge); fork-only logins get zeros."""
    return (kept.withColumn("month", month_text("created_at"))
                .groupBy("month", "actor_login")
                .agg(F.count_if(_is(PULL_REQUEST)).alias("SUM_PullRequestEvent"),
                     F.count_if(_is(ISSUES)).alias("SUM_IssuesEvent")))


def repo_name_monthly(kept: DataFrame) -> DataFrame:
    """Opened PRs, issues and fork events per text month and repository name."""
    return (kept.withColumn("month", month_text("created_at"))
                .groupBy("month", "repo_name")
                .agg(F.count_if(_is(PULL_REQUEST)).alias("SUM_PullRequestEvent"),
                     F.count_if(_is(ISSUES)).alias("SUM_IssuesEvent"),
                     F.count_if(_is(FORK)).alias("SUM_ForkEvent")))


def _distinct_per(df: DataFrame, period: Column, keys: tuple[str, ...], name: str) -> DataFrame:
    """Distinct key tuples per period, as a distinct then a count.

    Both steps are hash aggregates with partial aggregation; a null key part
    is an ordinary value (unlike ``count(DISTINCT ...)``).
    """
    return (df.select(period.alias("period"), *keys).distinct()
              .groupBy("period").agg(F.count(F.lit(1)).alias(name)))


def active_users_weekly(star: DataFrame) -> DataFrame:
    """Distinct users (actor id and login) per Monday week."""
    return _distinct_per(star, week_start("time"), ("actor_id", "actor_login"),
                         "active_users").withColumnRenamed("period", "week")


def active_repos_weekly(star: DataFrame, event_type: str | None = None) -> DataFrame:
    """Distinct repos (id and name) per Monday week, all kept types by default
    or only ``event_type``."""
    if event_type is not None:
        star = star.filter(_is(event_type))
    return _distinct_per(star, week_start("time"), ("repo_id", "repo_name"),
                         "active_repos").withColumnRenamed("period", "week")


def active_users_monthly(kept: DataFrame) -> DataFrame:
    """Distinct account ids per text month; a null id counts as one value."""
    kept = kept.filter(F.col("created_at").isNotNull())
    return _distinct_per(kept, month_text("created_at"), ("actor_id",),
                         "active_users").withColumnRenamed("period", "month")


def active_pr_repos_monthly(kept: DataFrame) -> DataFrame:
    """Distinct repository ids with an opened PR per text month."""
    kept = kept.filter(F.col("created_at").isNotNull() & _is(PULL_REQUEST))
    return _distinct_per(kept, month_text("created_at"), ("repo_id",),
                         "active_repos_count").withColumnRenamed("period", "month")


def pr_counts(df: DataFrame, period: Column, keys: tuple[str, ...]) -> DataFrame:
    """Opened PRs per period and entity."""
    return (df.filter(_is(PULL_REQUEST))
              .groupBy(period.alias("period"), *keys)
              .agg(F.count(F.lit(1)).alias("sum_pull_request")))


def top_per_group(counts: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (row_number, no gaps)."""
    w = Window.partitionBy(group).orderBy(*order)
    return (counts.withColumn("rn", F.row_number().over(w))
                  .filter(F.col("rn") <= F.lit(k)))


def top_repos_weekly(star: DataFrame, k: int = 20) -> DataFrame:
    """Top k repository names by opened PRs within each Monday week."""
    counts = pr_counts(star, week_start("time"), ("repo_name",)).withColumnRenamed("period", "week")
    return top_per_group(counts, "week",
                         [F.col("sum_pull_request").desc(), F.col("repo_name").asc_nulls_last()], k)


def top_users_weekly(star: DataFrame, k: int = 20) -> DataFrame:
    """Top k users by opened PRs within each Monday week."""
    counts = (pr_counts(star, week_start("time"), ("actor_id", "actor_login"))
              .withColumnRenamed("period", "week"))
    return top_per_group(counts, "week",
                         [F.col("sum_pull_request").desc(), F.col("actor_id").asc_nulls_last(),
                          F.col("actor_login").asc_nulls_last()], k)


def _text_month_prs(kept: DataFrame, key: str) -> DataFrame:
    kept = kept.filter(F.col("created_at").isNotNull())
    return pr_counts(kept, month_text("created_at"), (key,)).withColumnRenamed("period", "month")


def top_months_overall(kept: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The k (month, key) pairs with the most opened PRs over all months."""
    counts = _text_month_prs(kept, key)
    return (counts.orderBy(F.col("sum_pull_request").desc(), F.col("month").asc(),
                           F.col(key).asc_nulls_last())
                  .limit(k)
                  .select("month", key, "sum_pull_request"))


def top_per_month(kept: DataFrame, key: str, k: int = 20) -> DataFrame:
    """Top k values of ``key`` by opened PRs within each text month."""
    counts = _text_month_prs(kept, key)
    return top_per_group(counts, "month",
                         [F.col("sum_pull_request").desc(), F.col(key).asc_nulls_last()], k
                         ).select("month", key, "sum_pull_request", "rn")


def events_on_day(star: DataFrame, day: str) -> DataFrame:
    """One UTC day's loaded events with time, user, repo name and type, in time
    order.  The text prefix of created_at is added as a filter so that the
    Parquet scan can skip row groups of other days."""
    day_rows = star.filter(F.col("created_at").startswith(day)
                           & (F.col("day") == F.lit(day).cast("date")))
    return (day_rows.select("time", "actor_id", "actor_login", "repo_name",
                            F.col("type").alias("event"))
                    .orderBy("time", "actor_id", "actor_login"))


def documents_on_day(docs: DataFrame, day: str) -> DataFrame:
    """Documents whose created_at text starts with ``day``, ordered by it."""
    return (docs.filter(F.col("created_at").startswith(day))
                .select("created_at", "actor_id", "actor_login", "repo_id", "repo_name",
                        F.substring("created_at", 1, 10).alias("daySubstring"))
                .orderBy("created_at"))
