"""Carrying out load requests: one extract per requested day, and how complete
each requested period is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import archive, extract
from tidewater.session import new_run_dir
from tidewater.sources import files
from tidewater.sources.tables import activity_events, fetch_log, load_requests


def extract_files(raw: DataFrame, covered: DataFrame, path: str) -> None:
    """Write the kept events of the ``covered`` files (day, path), one
    partition per archive day; a rerun replaces the days it covers.

    The list is broadcast: valid periods lie between 2010 and the current
    year, so it holds at most 8,784 files for each of those years.
    """
    kept = extract.flatten(extract.keep_activity(raw), event_id=True, extra=("archive_file",))
    wanted = F.broadcast(covered.select(F.col("day").alias("archive_day"),
                                        F.col("path").alias("archive_file")))
    files.replace_partitions(kept.join(wanted, "archive_file"), path, "archive_day")


def run_load_requests(spark: SparkSession, base_dir: str, today: str | dt.date = "2024-03-25",
                      out_dir: str | None = None) -> DataFrame:
    """Each request with its validity, the hourly files it covers, those fetched
    and the kept events they delivered.

    Only valid periods are loaded.  Days that several requests name are
    extracted once, below ``extract``; covered files that were never fetched
    are listed below ``never_fetched``.
    """
    out = out_dir or new_run_dir(spark, "run_load_requests")
    today = today if isinstance(today, dt.date) else dt.date.fromisoformat(today)
    requests = archive.validate_periods(load_requests(spark, base_dir), today)
    # Equal periods are counted once, however many requests name them.
    periods = requests.filter("is_valid").select(F.col("period").alias("request_id"), "period").distinct()
    manifest = archive.archive_manifest(periods, today).withColumnRenamed("request_id", "period")
    covered = files.materialize(manifest.select("day", "hour", "path").distinct(), f"{out}/covered")

    extract_files(activity_events(spark, base_dir), covered, f"{out}/extract")
    missing = files.materialize(archive.archive_gaps(covered, fetch_log(spark, base_dir)),
                                f"{out}/never_fetched")

    kept = (spark.read.schema("archive_file string, archive_day date").parquet(f"{out}/extract")
                 .groupBy(F.col("archive_day").alias("day")).agg(F.count(F.lit(1)).alias("kept")))
    gaps = missing.groupBy("day").agg(F.count(F.lit(1)).alias("missing"))
    days = (covered.groupBy("day").agg(F.count(F.lit(1)).alias("files"))
                   .join(gaps, "day", "left").join(kept, "day", "left").na.fill(0))
    totals = (manifest.select("period", "day").distinct().join(days, "day").groupBy("period")
                      .agg(F.sum("files").alias("expected_files"),
                           F.sum(F.col("files") - F.col("missing")).alias("fetched_files"),
                           F.sum("kept").alias("kept_events")))
    return (requests.join(totals, "period", "left")
                    .select("request_id", "is_valid", "expected_files", "fetched_files", "kept_events")
                    .na.fill(0, ["expected_files", "fetched_files", "kept_events"]))
