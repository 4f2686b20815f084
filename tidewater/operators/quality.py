"""Data-quality measures of the delivered archive: repeats, nulls, bad
times, late rows and unknown event types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.events import event_time, file_day, file_hour, is_kept, month_start

# Ids are hashed to so many slots, which bounds the broadcast table of those with copies.
ID_SLOTS = 1 << 20


def dedup_events(raw: DataFrame) -> DataFrame:
    """One row per event id; rows sharing an id are copies of one event.

    Few events have copies, so ids are counted first, and only rows in the slot
    of a repeated id are shuffled.  With many more repeated ids than slots, that
    is nearly every row.
    """
    flat = raw.select("id", "type", "created_at",
                      F.col("actor.id").alias("actor_id"),
                      F.col("actor.login").alias("actor_login"),
                      F.col("repo.id").alias("repo_id"),
                      F.col("repo.name").alias("repo_name"),
                      "archive_file")
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS))
    repeated = F.broadcast(flat.groupBy("id").count().filter("count > 1")
                               .select(slot.alias("slot")).distinct())
    single = flat.join(repeated, slot == F.col("slot"), "left_anti")
    copied = flat.join(repeated, slot == F.col("slot"), "left_semi")
    return single.union(copied.dropDuplicates(["id"]))


def hourly_type_volume(raw: DataFrame) -> DataFrame:
    """Distinct event ids per UTC hour of event time and type."""
    timed = raw.select("id", "type", event_time("created_at").alias("time")) \
               .filter(F.col("time").isNotNull())
    return (timed.select(F.date_trunc("hour", "time").alias("hour_start"), "type", "id")
                 .distinct()
                 .groupBy("hour_start", "type")
                 .agg(F.count(F.lit(1)).alias("events")))


def _per_file_hour(raw: DataFrame, *keys: str) -> DataFrame:
    """Rows per archive file, hour of event time and ``keys``.

    The file hour is parsed once per aggregated row rather than per event:
    a row is late when its hour starts before the file hour, because file
    hours fall on hour boundaries."""
    timed = raw.select("archive_file", *keys,
                       F.date_trunc("hour", event_time("created_at")).alias("event_hour"))
    counted = timed.groupBy("archive_file", "event_hour", *keys).agg(
        F.count(F.lit(1)).alias("n"))
    return counted.withColumn("file_hour", file_hour("archive_file"))


def late_arrivals_by_file(raw: DataFrame) -> DataFrame:
    """Per hourly file: rows, rows older than the file hour, and the largest
    delay in whole hours between the file hour and the row's hour."""
    d = _per_file_hour(raw)
    late = F.col("event_hour") < F.col("file_hour")
    delay = ((F.unix_timestamp("file_hour") - F.unix_timestamp("event_hour")) / 3600).cast("bigint")
    return d.groupBy("archive_file").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0).cast("bigint")).alias("max_delay_hours"))


def daily_quality_report(raw: DataFrame) -> DataFrame:
    """Per UTC day of the archive files: rows, distinct ids, null actors, null
    times, missing payloads and late rows."""
    flags = raw.select(
        "archive_file", "id", "created_at",
        (F.col("actor").isNull() | F.col("actor.id").isNull()).alias("null_actor"),
        F.col("payload").isNull().alias("no_payload"))
    per_file = _per_file_hour(flags, "id", "null_actor", "no_payload")
    late = F.col("event_hour") < F.col("file_hour")
    # Copies of an event share day and id: the day-level step sees each id
    # once and needs no distinct aggregate.
    per_id = (per_file.withColumn("day", file_day("archive_file"))
                      .groupBy("day", "id").agg(
                          F.sum("n").alias("n"),
                          F.sum(F.when(F.col("null_actor"), F.col("n"))).alias("null_actor"),
                          F.sum(F.when(F.col("event_hour").isNull(), F.col("n"))).alias("null_time"),
                          F.sum(F.when(F.col("no_payload"), F.col("n"))).alias("no_payload"),
                          F.sum(F.when(late, F.col("n"))).alias("late")))
    zero = F.lit(0).cast("bigint")
    return per_id.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("id").alias("distinct_ids"),
        F.coalesce(F.sum("null_actor"), zero).cast("bigint").alias("null_actor_rows"),
        F.coalesce(F.sum("null_time"), zero).cast("bigint").alias("null_time_rows"),
        F.coalesce(F.sum("no_payload"), zero).cast("bigint").alias("no_payload_rows"),
        F.coalesce(F.sum("late"), zero).cast("bigint").alias("late_rows"))


def load_reconciliation(kept: DataFrame) -> DataFrame:
    """Per UTC month of event time: kept rows, rows a star load accepts, rows it
    sets aside, and the facts left after one-per-(user, repo, second)."""
    keys = ("actor_id", "actor_login", "repo_id", "repo_name", "time")
    loadable = F.lit(True)
    for k in keys:
        loadable = loadable & F.col(k).isNotNull()
    per_key = (kept.withColumns({"month": month_start("time"), "loadable": loadable})
                   .groupBy("month", "loadable", *keys)
                   .agg(F.count(F.lit(1)).alias("n")))
    return per_key.groupBy("month").agg(
        F.sum("n").alias("kept_rows"),
        F.coalesce(F.sum(F.when(F.col("loadable"), F.col("n"))), F.lit(0)).cast("bigint")
         .alias("loadable_rows"),
        F.coalesce(F.sum(F.when(~F.col("loadable"), F.col("n"))), F.lit(0)).cast("bigint")
         .alias("set_aside_rows"),
        F.count_if("loadable").alias("fact_rows"))


def unresolved_types_report(raw: DataFrame, kinds: DataFrame) -> DataFrame:
    """Types absent from the type dictionary, with their rows and kept rows.

    Rows are counted per type first; the join then sees one row per type.
    """
    per_type = (raw.filter(F.col("type").isNotNull())
                   .groupBy("type")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(is_kept("type", "payload.action")).alias("kept_rows")))
    names = kinds.select(F.col("name").alias("type")).filter(F.col("type").isNotNull())
    return per_type.join(names, "type", "left_anti")
