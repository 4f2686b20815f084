"""Upkeep of stored events: merging small files and replacing redelivered ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.events import file_day
from tidewater.operators import archive, extract
from tidewater.operators.redelivery import EventStore
from tidewater.session import new_run_dir
from tidewater.sources.segments import SegmentTable
from tidewater.sources.tables import archive_lines, read_table

EXTRACT = ("day date, time timestamp, created_at string, actor_id bigint, actor_login string, repo_id bigint, "
           "repo_name string, type string")


def compact_flat_extract(spark: SparkSession, base_dir: str, target_mb: int = 128,
                         out_dir: str | None = None) -> DataFrame:
    """Append each archive day's kept events to a flat extract, then merge its files.

    Returns the extract's days with their rows and data files."""
    table = SegmentTable(spark, out_dir or new_run_dir(spark, "compact_flat_extract"), EXTRACT)
    staged = f"{new_run_dir(spark, 'compact-staged')}/events"
    kept = extract.kept_flat(archive.decoded_events(archive_lines(spark, base_dir), keep=("file",)), extra=("file",))
    kept.withColumn("batch", file_day("file")).write.partitionBy("batch").parquet(staged)
    columns = [c.split()[0] for c in EXTRACT.split(", ")]
    rows = spark.read.schema(f"{EXTRACT}, batch date").parquet(staged)
    for (batch,) in sorted(rows.select("batch").distinct().collect()):
        table.append(rows.filter(F.col("batch") == batch).select(*columns))
    table.merge_files(target_mb)
    return table.files().groupBy("day").agg(F.sum("rows").alias("row_count"),
                                            F.count(F.lit(1)).alias("data_files"))


def restate_redelivered_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flat events after files that were delivered again replaced their first delivery."""
    store = EventStore(spark, out_dir or new_run_dir(spark, "restate_redelivered_files"))
    store.apply(archive_lines(spark, base_dir).withColumn("delivery", F.lit(1).cast("bigint")))
    later = read_table(spark, base_dir, "archive_redeliveries")
    for (delivery,) in sorted(later.select("delivery").distinct().collect()):
        store.apply(later.filter(F.col("delivery") == delivery))
    return store.events().select("event_id", "file", "day", "time", "type", "actor_id", "actor_login",
                                 "repo_id", "repo_name")
