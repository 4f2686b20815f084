"""The month job: one month of archive events to a day-partitioned extract,
a base aggregate, and daily per-user and per-repo rollups.

Every output is partitioned by day and written with dynamic partition
overwrite, so a rerun (after a stop part-way, or for the same month again)
replaces exactly the days it writes and leaves other months untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.events import file_hour
from tidewater.operators import archive, extract, rollups
from tidewater.sources import files
from tidewater.sources.tables import typed_events
from tidewater.session import new_run_dir

USER_COLS = ["day", "actor_id", "actor_login"]


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    first = dt.date.fromisoformat(f"{month}-01")
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def month_events(raw: DataFrame, month: str, days: list[str] | None = None) -> DataFrame:
    """Kept events whose UTC time falls in ``month`` (optionally only ``days``).

    The created_at text prefix is a redundant filter that the Parquet scan can
    use; the UTC day of the parsed time decides."""
    first, last = month_bounds(month)
    kept = extract.kept_flat(raw.filter(F.col("created_at").startswith(month)))
    kept = kept.filter(F.col("day").between(F.lit(first), F.lit(last)))
    if days is not None:
        kept = kept.filter(F.col("day").isin([dt.date.fromisoformat(d) for d in days]))
    return kept


def month_gaps(spark: SparkSession, raw: DataFrame, month: str) -> DataFrame:
    """Hours of the month for which no archive file delivered any row."""
    first, last = month_bounds(month)
    expected = archive.expected_hours(spark, first.isoformat(), last.isoformat())
    names = raw.filter(F.col("archive_file").startswith(month)).select("archive_file").distinct()
    delivered = (names.select(file_hour("archive_file").alias("h"))
                      .select(F.to_date("h").alias("day"), F.hour("h").alias("hour")))
    return expected.join(delivered, ["day", "hour"], "left_anti").select("day", "hour", "path")


def run_monthly_rollups(spark: SparkSession, raw: DataFrame, out: str, month: str,
                        days: list[str] | None = None, zero_filled: bool = False) -> None:
    """Write the month's extract, base aggregate, user and repo rollups, and
    its gap report below ``out``.

    The extract is written first and the aggregates read it back, pruned to
    the month's days, so the raw archive is scanned once.  ``zero_filled``
    selects the second variant: 1-or-null type markers in the extract,
    zero-filled base counts, and user totals that keep fork-only users.
    """
    first, last = month_bounds(month)
    kept = month_events(raw, month, days)
    cols = ["day", "actor_id", "actor_login", "repo_id", "repo_name", "type"]
    if zero_filled:
        flat = extract.with_type_markers(kept).select(*cols, "pull_request", "issue_request",
                                                      "fork_request")
    else:
        flat = kept.select(*cols, "created_at")
    files.replace_partitions(flat, f"{out}/extract", "day")
    stored = spark.read.parquet(f"{out}/extract").filter(
        F.col("day").between(F.lit(first), F.lit(last)))
    if days is not None:
        stored = stored.filter(F.col("day").isin([dt.date.fromisoformat(d) for d in days]))
    counts = rollups.base_counts(stored)
    if zero_filled:
        files.replace_partitions(counts, f"{out}/base", "day")
        counts = spark.read.parquet(f"{out}/base").filter(
            F.col("day").between(F.lit(first), F.lit(last)))
        if days is not None:
            counts = counts.filter(F.col("day").isin([dt.date.fromisoformat(d) for d in days]))
        users = rollups.user_daily_from_counts(counts)
        repos = rollups.repo_daily_from_counts(counts, ("sum_pull_request", "sum_issues",
                                                        "sum_fork"))
    else:
        files.replace_partitions(rollups.base_pivot(stored), f"{out}/base", "day")
        users = rollups.user_daily(stored, "pull_request_sum", "issues_sum")
        repos = rollups.repo_daily_from_counts(counts, ("pull_request_sum", "issues_sum",
                                                        "fork_count"))
    # Within each day file, rows are ordered by PR total, busiest first.
    pr = "sum_pull_request" if zero_filled else "pull_request_sum"
    files.replace_partitions(users, f"{out}/user_daily", "day", sort=[F.col(pr).desc()])
    files.replace_partitions(repos, f"{out}/repo_daily", "day", sort=[F.col(pr).desc()])
    gaps = month_gaps(spark, raw, month).withColumn("month", F.lit(month))
    files.replace_partitions(gaps, f"{out}/gaps", "month")


def _read(spark: SparkSession, path: str, month: str, cols: list[str]) -> DataFrame:
    first, last = month_bounds(month)
    return (spark.read.parquet(path).filter(F.col("day").between(F.lit(first), F.lit(last)))
                 .select(*cols))


def monthly_rollups(spark: SparkSession, base_dir: str, month: str = "2024-02",
                    out_dir: str | None = None) -> DataFrame:
    """The month job; returns the per-repo daily rollup read back."""
    out = out_dir or new_run_dir(spark, "monthly_rollups")
    run_monthly_rollups(spark, typed_events(spark, base_dir), out, month)
    return _read(spark, f"{out}/repo_daily", month,
                 ["day", "repo_id", "repo_name", "pull_request_sum", "issues_sum", "fork_count"])


def monthly_rollups_zero_filled(spark: SparkSession, base_dir: str, month: str = "2024-02",
                                out_dir: str | None = None) -> DataFrame:
    """The zero-filled month job; returns the per-user daily rollup read back."""
    out = out_dir or new_run_dir(spark, "monthly_rollups_zero_filled")
    run_monthly_rollups(spark, typed_events(spark, base_dir), out, month, zero_filled=True)
    return _read(spark, f"{out}/user_daily", month, [*USER_COLS, "sum_pull_request", "sum_issues"])


def restart_monthly_rollups(spark: SparkSession, base_dir: str, month: str = "2024-03",
                            out_dir: str | None = None) -> DataFrame:
    """The month job stopped after its first days, then run again for the
    whole month; returns the per-user daily rollup read back."""
    out = out_dir or new_run_dir(spark, "restart_monthly_rollups")
    raw = typed_events(spark, base_dir)
    first, last = month_bounds(month)
    half = [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days // 2)]
    run_monthly_rollups(spark, raw, out, month, days=half)
    run_monthly_rollups(spark, raw, out, month)
    return _read(spark, f"{out}/user_daily", month,
                 [*USER_COLS, "pull_request_sum", "issues_sum"])
