"""A flat event store in which an hourly file that is delivered again replaces itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.events import event_day, event_time, kept_condition
from tidewater.operators import archive
from tidewater.session import new_run_dir
from tidewater.sources import files
from tidewater.sources.paths import path_exists
from tidewater.sources.segments import NO_DAY, SegmentTable

STORED = ("event_id string, file string, line_no bigint, day date, time timestamp, type string, "
          "actor_id bigint, actor_login string, repo_id bigint, repo_name string")
DELIVERIES = "file string, delivery bigint"


class EventStore:
    """Kept events of the newest delivery of each file, by event day, below ``root``.

    All current lines are stored, also those that share an event id, because a later
    delivery may take one of them away.  ``events`` shows each id once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.rows = SegmentTable(spark, f"{self.root}/events", STORED)

    def _applied(self) -> DataFrame:
        path = f"{self.root}/deliveries"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], DELIVERIES)
        return self.spark.read.schema(DELIVERIES).parquet(path).groupBy("file").agg(
            F.max("delivery").alias("delivery"))

    def apply(self, lines: DataFrame) -> None:
        """Take in lines (file, delivery, line_no, line) of any deliveries, in any order.

        Of each file only the newest delivery counts, and only if it is newer than
        the stored one.  The days that lose or gain events are written anew, and
        readers see either the old or the new ones.  Undecodable lines go to the
        quarantine under their file's day.  The log of deliveries comes last, so a
        stopped run is simply repeated.
        """
        newest = lines.groupBy("file").agg(F.max("delivery").alias("delivery"))
        known = self._applied().withColumnRenamed("delivery", "known")
        newest = files.materialize(newest.join(known, "file", "left").filter("known is null or delivery > known")
                                         .select("file", "delivery"), new_run_dir(self.spark, "deliveries"))
        decoded = archive.decode_lines(lines.join(newest, ["file", "delivery"], "left_semi"))
        staged = files.materialize(
            decoded.filter(~F.col("decoded") | kept_condition("event.type", "event.payload.action"))
                   .select("decoded", "file", "line_no", F.when(~F.col("decoded"), F.col("line")).alias("line"),
                           F.col("event.id").alias("event_id"), event_time("event.created_at").alias("time"),
                           "event.type", F.col("event.actor.id").alias("actor_id"),
                           F.col("event.actor.login").alias("actor_login"), F.col("event.repo.id").alias("repo_id"),
                           F.col("event.repo.name").alias("repo_name")),
            new_run_dir(self.spark, "redelivered"))
        files.replace_partitions(staged.filter("not decoded").select("file", "line_no", "line"),
                                 f"{self.root}/quarantine", "file")
        fresh = (staged.filter("decoded and event_id is not null and time is not null")
                       .withColumn("day", event_day("time")).select(*self.rows.read().columns))
        old = self.rows.read().join(newest, "file", "left_semi")
        days = [str(r.day) if r.day else NO_DAY for r in
                old.select("day").union(fresh.select("day")).distinct().collect()]
        if days:
            kept = self.rows.read(days).join(newest, "file", "left_anti")
            self.rows.replace(days, files.by_partition(kept.unionByName(fresh), ["day"]))
        newest.write.mode("append").parquet(f"{self.root}/deliveries")

    def events(self) -> DataFrame:
        """Each current event id once: its first line by file and line number."""
        rows = self.rows.read()
        first = F.min(F.struct("file", "line_no", *[c for c in rows.columns if c not in ("file", "line_no", "event_id")]))
        return rows.groupBy("event_id").agg(first.alias("e")).select("event_id", "e.*").drop("line_no")
