"""Daily extracts, staging and the document collection, written to storage
and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import extract, star
from tidewater.sources import files
from tidewater.sources.store import Warehouse
from tidewater.sources.tables import activity_events, event_kinds
from tidewater.session import new_run_dir

FLAT = ["created_at", "actor_id", "actor_login", "repo_id", "repo_name", "type"]


def export_day_extract(raw: DataFrame, day: str, path: str) -> DataFrame:
    """Write one archive day's kept events, with display login, as a single
    unpartitioned extract; fails if the extract exists.  Returns it read back."""
    day_rows = extract.keep_activity(extract.on_archive_day(raw, day))
    flat = extract.flatten(day_rows, display_login=True)
    files.write_once(flat, path)
    return raw.sparkSession.read.parquet(path)


def daily_extract(spark: SparkSession, base_dir: str, day: str = "2024-02-29",
                  out_dir: str | None = None) -> DataFrame:
    """One archive day's kept events as a Parquet extract."""
    out = out_dir or new_run_dir(spark, "daily_extract")
    return export_day_extract(activity_events(spark, base_dir), day, f"{out}/{day}")


def append_day(raw: DataFrame, day: str, path: str) -> None:
    """Append one archive day's kept events under their UTC event day."""
    rows = extract.kept_flat(extract.on_archive_day(raw, day))
    files.append_partitioned(rows.select("day", *FLAT), path, "day")


def append_day_extract(spark: SparkSession, base_dir: str, day: str = "2024-02-29",
                       runs: int = 2, out_dir: str | None = None) -> DataFrame:
    """The day-partitioned extract after appending one archive day ``runs``
    times; every run appends again."""
    path = f"{out_dir or new_run_dir(spark, 'append_day_extract')}/extract"
    raw = activity_events(spark, base_dir)
    for _ in range(runs):
        append_day(raw, day, path)
    return spark.read.parquet(path).select("day", *FLAT)


def write_marked_extract(raw: DataFrame, path: str) -> None:
    """Kept events with 1-or-null type markers, replacing the written days."""
    marked = extract.with_type_markers(extract.kept_flat(raw))
    files.replace_partitions(
        marked.select("day", "actor_id", "actor_login", "repo_id", "repo_name",
                      "pull_request", "issue_request", "fork_request"), path, "day")


def marked_extract(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The marker extract of the whole archive, read back."""
    path = f"{out_dir or new_run_dir(spark, 'marked_extract')}/marked"
    write_marked_extract(activity_events(spark, base_dir), path)
    return spark.read.parquet(path).select(
        "day", "actor_id", "actor_login", "repo_id", "repo_name",
        "pull_request", "issue_request", "fork_request")


def stage_daily_extract(spark: SparkSession, base_dir: str, day: str = "2024-03-01",
                        warehouse_dir: str | None = None) -> DataFrame:
    """Staging tables replaced with one archive day; the event staging table."""
    wh = Warehouse(spark, warehouse_dir or new_run_dir(spark, "staging"))
    raw = activity_events(spark, base_dir)
    rows = extract.flatten(extract.keep_activity(extract.on_archive_day(raw, day)))
    star.stage(wh, rows.select(*FLAT), event_kinds(spark, base_dir).select("name"))
    return wh.read("staging/events_staging").select(*FLAT)


def export_documents(raw: DataFrame, export_dir: str) -> None:
    """Each archive day's kept events as JSON-lines documents with text ids,
    one folder per archive day."""
    kept = extract.keep_activity(raw)
    flat = extract.stringify_ids(extract.flatten(kept, extra=("archive_file",)))
    out = flat.select(*FLAT, F.substring("archive_file", 1, 10).alias("archive_day"))
    out.write.mode("append").partitionBy("archive_day").json(export_dir)


def append_to_collection(spark: SparkSession, export_dir: str, collection: str,
                         batch_rows: int = 10_000) -> None:
    """Append exported documents to the collection in files of at most
    ``batch_rows`` documents; nothing is de-duplicated."""
    docs = files.read_json_documents(spark, export_dir)
    docs.write.mode("append").option("maxRecordsPerFile", batch_rows).json(collection)


def document_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The document collection after every archive day was loaded (again).

    Each load appends its own export only."""
    out = out_dir or new_run_dir(spark, "document_load")
    export = f"{out}/export/{uuid.uuid4().hex}"
    export_documents(activity_events(spark, base_dir), export)
    append_to_collection(spark, export, f"{out}/collection")
    return files.read_json_documents(spark, f"{out}/collection")
