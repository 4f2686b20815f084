"""Access to the stored tables of one archive folder.

A folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``
(a file or a folder of part files).  Column pruning and filters reach the
Parquet scan, including nested fields such as ``actor.id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import STORED_EVENT
from tidewater.session import use_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def activity_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded archive events: id, type, actor, repo, payload, created_at, ..."""
    return read_table(spark, base_dir, "activity_events")


def typed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fields of archive events that loads use, read with a fixed schema: a
    file that lacks one of them gives nulls, and one of another type fails."""
    use_utc(spark)
    return spark.read.schema(STORED_EVENT).parquet(table_path(base_dir, "activity_events"))


def archive_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw JSON lines of further hourly files: file, line_no, line."""
    return read_table(spark, base_dir, "archive_lines")


def fetch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fetch_log")


def event_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "event_kinds")


def load_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_requests")


def actor_dim_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "actor_dim_prior")


def repo_dim_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "repo_dim_prior")


def generic_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The generic ``events`` table (event_id, ts, user_id, event_type, props)."""
    return read_table(spark, base_dir, "events")
