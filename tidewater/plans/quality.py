"""Data-quality reports over the delivered archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import extract, quality
from tidewater.sources.tables import activity_events, event_kinds


def dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event id, all types."""
    return quality.dedup_events(activity_events(spark, base_dir))


def hourly_type_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events per UTC hour and type."""
    return quality.hourly_type_volume(activity_events(spark, base_dir))


def late_arrivals_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rows and largest delay per hourly file."""
    return quality.late_arrivals_by_file(activity_events(spark, base_dir))


def daily_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, repeats, nulls, bad times and late rows per archive day."""
    return quality.daily_quality_report(activity_events(spark, base_dir))


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept, loadable, set-aside and fact rows per month."""
    return quality.load_reconciliation(extract.kept_flat(activity_events(spark, base_dir)))


def unresolved_types_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event types the type dictionary does not know."""
    return quality.unresolved_types_report(activity_events(spark, base_dir),
                                           event_kinds(spark, base_dir))
