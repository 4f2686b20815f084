"""How contributors and pull requests move on: who returns, who turns a fork
into a pull request, and how long pull requests stay open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.events import event_time, month_start, week_start
from tidewater.schemas import FORK, OPENED, PULL_REQUEST

CLOSED = "closed"


def contributor_retention(raw: DataFrame) -> DataFrame:
    """Per week of first pull request and weeks since: how many of that week's
    new contributors opened a pull request again."""
    active = (_pull_requests(raw, OPENED)
              .select(F.col("actor.id").alias("actor_id"), week_start("time").alias("week"))
              .filter("actor_id is not null").distinct())
    # A contributor has one row a week, so these windows stay small.
    first = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("actor_id")))
    counts = (first.withColumn("weeks_later", (F.datediff("week", "cohort_week") / 7).cast("int"))
                   .groupBy("cohort_week", "weeks_later").agg(F.count(F.lit(1)).alias("active_contributors")))
    # From here on there is at most one row per pair of weeks.
    last = F.max(F.expr("date_add(cohort_week, 7 * weeks_later)")).over(Window.partitionBy())
    cohorts = (counts.withColumn("last", last).filter("weeks_later = 0")
                     .select("cohort_week", F.col("active_contributors").alias("cohort_size"),
                             F.explode(F.sequence(F.lit(0), (F.datediff("last", "cohort_week") / 7).cast("int")))
                             .alias("weeks_later")))
    return (cohorts.join(counts, ["cohort_week", "weeks_later"], "left")
                   .select("cohort_week", "weeks_later", "cohort_size",
                           F.coalesce("active_contributors", F.lit(0)).alias("active_contributors")))


def fork_to_pull_request(raw: DataFrame, days: int = 14) -> DataFrame:
    """Per repository: accounts that forked it, those that opened a pull request
    there within ``days``, and the median hours between."""
    keys = ["repo_id", "actor_id"]
    ids = [F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"), "time"]
    forks = _timed(raw).filter(F.col("type") == FORK).select(*ids)
    waits = _waits(forks.dropna(), _pull_requests(raw, OPENED).select(*ids), keys)
    soon = F.when(F.col("wait") <= days * 86_400, F.col("wait"))
    return (waits.groupBy("repo_id")
                 .agg(F.count(F.lit(1)).alias("forkers"), F.count(soon).alias("contributors"),
                      _median_hours(soon).alias("median_hours")))


def pull_request_lead_time(raw: DataFrame) -> DataFrame:
    """Per month of opening and repository: pull requests opened, those closed
    since, and the median hours they were open."""
    keys = ["repo_id", "number"]
    ids = [F.col("repo.id").alias("repo_id"), F.col("payload.number").alias("number"), "time"]
    waits = _waits(_pull_requests(raw, OPENED).select(*ids).dropna(),
                   _pull_requests(raw, CLOSED).select(*ids), keys)
    return (waits.groupBy(month_start("start").alias("month"), "repo_id")
                 .agg(F.count(F.lit(1)).alias("opened"), F.count("wait").alias("closed"),
                      _median_hours(F.col("wait")).alias("median_hours")))


def _timed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("time", event_time("created_at")).filter("time is not null")


def _pull_requests(raw: DataFrame, action: str) -> DataFrame:
    return _timed(raw.filter((F.col("type") == PULL_REQUEST) & (F.col("payload.action") == action)))


def _waits(starts: DataFrame, ends: DataFrame, keys: list[str]) -> DataFrame:
    """Per key its first ``start`` and the seconds until the first end at or
    after it (null without one).

    All three steps use one partitioning by ``keys``.
    """
    first = starts.groupBy(*keys).agg(F.min("time").alias("start"))
    ends = ends.withColumnRenamed("time", "end").distinct()
    return (first.join(ends, keys, "left")
                 .groupBy(*keys, "start")
                 .agg(F.min(F.when(F.col("end") >= F.col("start"), F.col("end"))).alias("end"))
                 .withColumn("wait", F.unix_timestamp("end") - F.unix_timestamp("start")))


def _median_hours(seconds: Column) -> Column:
    """Exact median; whole seconds are counted by value, so a busy repository
    needs memory for its different waits, not for its rows."""
    return F.median(seconds) / 3_600
