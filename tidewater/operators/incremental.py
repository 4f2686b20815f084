"""Upserts into day-partitioned stores, one batch of archive days at a time.

Parquet has no row-level MERGE.  Where stored rows never change (events
keyed by id) an upsert appends the unseen rows to the days they belong to.
Where they do (rollups), it reads only the partitions a batch touches,
combines them with the batch, cuts the lineage by writing the result to a
staging folder first (the partitions are about to be overwritten), and
writes them back with dynamic partition overwrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import extract
from tidewater.schemas import FORK, ISSUES, PULL_REQUEST
from tidewater.sources import files
from tidewater.sources.paths import path_exists

STORE_COLS = ["event_id", "day", "time", "type", "actor_id", "actor_login", "repo_id",
              "repo_name"]


def _stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The stored rows, or none before the first batch."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def touched_days(df: DataFrame) -> list:
    """Distinct days of a batch (a handful: the batch's days plus late ones)."""
    return [r[0] for r in df.select("day").distinct().collect() if r[0] is not None]


def merge_events_by_id(spark: SparkSession, store: str, raw_batch: DataFrame,
                       set_aside_path: str | None = None) -> None:
    """Insert each kept event id of the batch once into the partition of its
    UTC day.  Copies of an event are identical, so a stored row never
    changes: only the ids of the touched days are read (one column), and the
    batch's unseen ids are appended to those days.  Repeated and late
    deliveries land once, and merging a batch again adds nothing.  Rows with
    a null time go to ``set_aside_path``, replacing an earlier run's rows of
    the same archive files."""
    kept = extract.kept_flat(raw_batch, event_id=True, extra=("archive_file",))
    if set_aside_path:
        files.replace_partitions(kept.filter(F.col("time").isNull()), set_aside_path,
                                 "archive_file")
    rows = kept.filter(F.col("time").isNotNull()).select(*STORE_COLS).dropDuplicates(["event_id"])
    days = touched_days(rows)
    if not days:
        return
    seen = (_stored(spark, store, "event_id string, day date")
            .filter(F.col("day").isin(days)).select("event_id"))
    new = rows.join(seen, "event_id", "left_anti")
    files.append_partitioned(new, store, "day")


REPO = ("repo_id", "repo_name")
ROLLUP_COLS = ["day", "repo_id", "repo_name", "PullRequestEvent_sum", "IssuesEvent_sum",
               "ForkEvent_count"]


def update_repo_daily(spark: SparkSession, root: str, raw_batch: DataFrame,
                      batch: str | None = None, buckets: int = 1) -> None:
    """Fold a batch of archive days (or streamed files) into the daily
    per-repo rollup at ``root/rollup``.

    The batch is reduced to counts per (day, repo, user, source), where the
    source is the archive day, or ``batch`` where the caller names its batches
    (as a stream does: one hour may arrive in several of them), and stored under (day, repo bucket) partitions.  Only the
    partitions the batch touches are read: their stored counts from other
    sources are kept, those from the batch's sources are replaced (so
    reprocessing a day or a batch is harmless), and their rollup rows are
    recomputed.  Distinct forking users cannot be added up across batches;
    the per-user fork counts kept in the store make them exact.

    ``buckets`` is fixed for the life of a store.  One bucket (a partition
    per day) suits small daily volumes, where every extra folder costs more
    than it saves; at terabytes a day, a few hundred buckets keep each
    batch's reads to the repositories it touches.
    """
    kept = extract.kept_flat(raw_batch, extra=("archive_file",))
    kept = kept.withColumn("source", F.substring("archive_file", 1, 10) if batch is None
                           else F.lit(batch))
    bucket = F.pmod(F.xxhash64("repo_id", "repo_name"), F.lit(buckets)).cast("int")
    counts = (kept.withColumn("bucket", bucket)
                  .groupBy("day", "bucket", "source", "actor_id", "actor_login", *REPO)
                  .agg(F.count_if(F.col("type") == PULL_REQUEST).alias("prs"),
                       F.count_if(F.col("type") == ISSUES).alias("issues"),
                       F.count_if(F.col("type") == FORK).alias("forks")))
    counts = files.materialize(counts, f"{root}/_staging/{uuid.uuid4().hex}/batch")
    touched = counts.select("day", "bucket").distinct().collect()
    if not touched:
        return
    days = sorted({r[0] for r in touched if r[0] is not None})
    in_days = F.col("day").isin(days)
    if any(r[0] is None for r in touched):
        in_days = in_days | F.col("day").isNull()
    in_parts = in_days & F.col("bucket").isin(sorted({r[1] for r in touched}))
    stored = _stored(spark, f"{root}/counts", counts.schema).filter(in_parts)
    sources = counts.select("source").distinct()
    merged = files.materialize(
        stored.join(sources, "source", "left_anti").unionByName(counts),
        f"{root}/_staging/{uuid.uuid4().hex}/counts")
    files.replace_partitions(merged, f"{root}/counts", ["day", "bucket"])
    per_user = merged.groupBy("day", "bucket", *REPO, "actor_id", "actor_login").agg(
        F.sum("prs").alias("prs"), F.sum("issues").alias("issues"), F.sum("forks").alias("forks"))
    rollup = per_user.groupBy("day", "bucket", *REPO).agg(
        F.sum("prs").alias("PullRequestEvent_sum"),
        F.sum("issues").alias("IssuesEvent_sum"),
        F.count_if(F.col("forks") > 0).alias("ForkEvent_count"))
    files.replace_partitions(rollup, f"{root}/rollup", ["day", "bucket"])
