"""Load requests, the hourly files they need, gaps in fetching, and the
decoding of raw archive lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import archive
from tidewater.sources.tables import activity_events, archive_lines, fetch_log, load_requests


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def validate_periods(spark: SparkSession, base_dir: str,
                     today: str | dt.date = "2024-03-25") -> DataFrame:
    """Whether each requested period is well formed and a real date."""
    return archive.validate_periods(load_requests(spark, base_dir), _date(today))


def archive_manifest(spark: SparkSession, base_dir: str,
                     today: str | dt.date = "2024-03-25") -> DataFrame:
    """Hourly files needed by each valid request."""
    return archive.archive_manifest(load_requests(spark, base_dir), _date(today))


def archive_gaps(spark: SparkSession, base_dir: str, first_day: str = "2024-02-05",
                 last_day: str = "2024-03-24") -> DataFrame:
    """Hourly files of the range that were never fetched successfully."""
    expected = archive.expected_hours(spark, first_day, last_day)
    return archive.archive_gaps(expected, fetch_log(spark, base_dir))


def archive_volume_check(spark: SparkSession, base_dir: str, first_day: str = "2024-02-05",
                         last_day: str = "2024-03-24") -> DataFrame:
    """Volume of each hourly file against what its weekday and hour usually bring."""
    expected = archive.expected_hours(spark, first_day, last_day)
    return archive.volume_check(expected, activity_events(spark, base_dir))


def parse_archive_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines decoded with the fixed event schema."""
    return archive.parse_archive_lines(archive_lines(spark, base_dir))


def archive_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines that cannot be decoded."""
    return archive.quarantine(archive_lines(spark, base_dir))


def fetch_retry_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly files to fetch again: attempted, never successful."""
    return archive.fetch_retry_plan(fetch_log(spark, base_dir))
