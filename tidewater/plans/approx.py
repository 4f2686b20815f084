"""Approximate active-user counts and heavy repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import approx, extract
from tidewater.session import new_run_dir
from tidewater.sources.tables import activity_events


def approx_active_users_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    star = extract.loadable(extract.kept_flat(activity_events(spark, base_dir)))
    return approx.approx_active_users_weekly(star)


def approx_active_users_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_active_users_monthly(extract.kept_flat(activity_events(spark, base_dir)))


def approx_heavy_repos_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    star = extract.loadable(extract.kept_flat(activity_events(spark, base_dir)))
    return approx.heavy_repos_weekly(star)


def daily_repo_sketches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Active users and repositories per day, week and month, estimated from
    sketches that are stored once a day."""
    out = out_dir or new_run_dir(spark, "daily_sketches")
    star = extract.loadable(extract.kept_flat(activity_events(spark, base_dir)))
    approx.store_daily_sketches(star, out)
    return approx.sketch_estimates(
        spark.read.schema("users binary, repos binary, day date").parquet(out))
