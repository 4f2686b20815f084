"""Loads of archive days into the created warehouse tables, with validity dates.

The days of a load are staged once, in a folder for each day.  Every table then
takes the new days' rows in few jobs, however many days there are, with the same
outcome as one load a day: a member or fact carries the load date that brought it
first.  A day counts as loaded when the load log names it, which happens last; a
load that stopped before is repeated and replaces what it had written.

* Repositories and facts lie in partitions by load date, so a day's rows are
  written, and replaced, as a whole.
* Actors lie in buckets by member.  Only the buckets with a new account or a
  changed display name are rewritten.
* Each stored fact leaves a digest of its natural values under its event day.  New
  events are compared with the digests of the days they belong to, and stored
  facts are never joined back to their dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.events import file_day, kept_condition, row_hash
from tidewater.operators import archive, extract, warehouse
from tidewater.operators.keys import assign_keys, next_id
from tidewater.operators.skew import hot_keys, salted_join
from tidewater.schemas import OPEN_END
from tidewater.session import new_run_dir
from tidewater.sources import catalog, files
from tidewater.sources.paths import path_exists

STAGED = ("event_id", "created_at", "actor_id", "actor_login", "display_login", "repo_id", "repo_name",
          "type", "load_date")
# Folders beside the tables: digests of stored facts, lines and events that were
# put aside, and the days that are loaded.
FACT_KEYS, QUARANTINE, SET_ASIDE, LOADS = "fact_keys", "quarantine", "set_aside", "loads"


def loaded_days(spark: SparkSession, location: str) -> set[dt.date]:
    """The load dates that the log names: one small row for each day."""
    if not path_exists(spark, f"{location}/{LOADS}"):
        return set()
    log = spark.read.schema("load_date date").parquet(f"{location}/{LOADS}")
    return {r.load_date for r in log.distinct().collect()}


def stage_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw lines (load_date, file, line) as staged events, and the lines that are not
    one complete JSON object.  Lines are decoded once."""
    decoded = archive.decode_lines(lines).filter(
        ~F.col("decoded") | kept_condition("event.type", "event.payload.action"))
    flat = decoded.select(
        "decoded", "file", F.when(~F.col("decoded"), F.col("line")).alias("line"),
        F.col("event.id").alias("event_id"), "event.created_at", F.col("event.actor.id").alias("actor_id"),
        F.col("event.actor.login").alias("actor_login"),
        F.col("event.actor.display_login").alias("display_login"), F.col("event.repo.id").alias("repo_id"),
        F.col("event.repo.name").alias("repo_name"), "event.type", "load_date")
    path = f"{new_run_dir(lines.sparkSession, 'staged-days')}/events"
    files.replace_partitions(flat, path, "load_date")
    staged = lines.sparkSession.read.schema(flat.schema).parquet(path)
    return (staged.filter("decoded").select(*STAGED),
            staged.filter("not decoded").select("file", "line", "load_date"))


def stage_events(raw: DataFrame) -> DataFrame:
    """Decoded archive events as staged events; the load date is the day of their file."""
    kept = extract.kept_flat(raw, display_login=True, event_id=True, extra=("archive_file",))
    flat = kept.withColumn("load_date", file_day("archive_file")).select(*STAGED)
    path = f"{new_run_dir(raw.sparkSession, 'staged-days')}/events"
    files.replace_partitions(flat, path, "load_date")
    return raw.sparkSession.read.schema(flat.schema).parquet(path)


def load_days(spark: SparkSession, database: str, location: str, staged: DataFrame,
              type_names: DataFrame, quarantined: DataFrame | None = None) -> None:
    """Load the staged days that aren't loaded yet into the tables of ``database``.

    ``staged`` has the columns STAGED of kept events.  All of its days must come
    after the loaded ones or fill gaps that no later day depends on.  Types that
    neither the dictionary nor ``type_names`` has are added.  Events without a
    member id, a name or a readable time are set aside.
    """
    done = loaded_days(spark, location)
    days = sorted({r.load_date for df in filter(None, (staged, quarantined))
                   for r in df.select("load_date").distinct().collect()} - done - {None})
    if not days:
        return
    staged = extract.with_time(staged.filter(F.col("load_date").isin(days)))
    if quarantined is not None:
        files.replace_partitions(quarantined.filter(F.col("load_date").isin(days)),
                                 f"{location}/{QUARANTINE}", "load_date")
    files.replace_partitions(extract.set_aside(staged), f"{location}/{SET_ASIDE}", "load_date")
    types = _load_types(spark, database, staged, type_names, days[0])
    repos = _load_repos(spark, database, staged, done)
    actors = _load_actors(spark, database, staged)
    _load_facts(spark, database, location, staged, days, actors, repos, types)
    spark.createDataFrame([(day,) for day in days], "load_date date").coalesce(1).write.mode("append").parquet(
        f"{location}/{LOADS}")


def _dated(rows: DataFrame, start: Column) -> DataFrame:
    return rows.withColumns({"dwh_start": start, "dwh_end": F.lit(OPEN_END).cast("date")})


def _load_types(spark: SparkSession, database: str, staged: DataFrame, names: DataFrame,
                first: dt.date) -> DataFrame:
    """Add unseen event types: a handful, each with the first day that has it."""
    table = f"{database}.events_dict"
    given = names.select(F.col(names.columns[0]).alias("event"), F.lit(first).alias("day"))
    seen = given.unionByName(staged.select(F.col("type").alias("event"), F.col("load_date").alias("day")))
    new = seen.filter("event is not null").groupBy("event").agg(F.min("day").alias("day")).join(
        spark.table(table), "event", "left_anti")
    keyed = assign_keys(new, ["event"], next_id(spark.table(table)), buckets=1)
    catalog.insert_rows(spark, database, "events_dict", _dated(keyed, F.col("day")))
    return spark.table(table)


def _load_repos(spark: SparkSession, database: str, staged: DataFrame, done: set[dt.date]) -> DataFrame:
    """Add unseen repositories under the first load date that has them."""
    table = f"{database}.repos"
    stored = spark.table(table).filter(F.col("dwh_start").isNull() | F.col("dwh_start").isin(list(done)))
    member = list(warehouse.REPO_MEMBER)
    new = (staged.dropna(subset=member).groupBy(*member).agg(F.min("load_date").alias("day"))
                 .join(stored, member, "left_anti"))
    keyed = assign_keys(new, member, next_id(stored), ordered=False)
    catalog.replace_partitions(spark, database, "repos", _dated(keyed, F.col("day")))
    return spark.table(table)


def changed_members(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Actor members without an open version, or with another display name than theirs."""
    member = list(warehouse.ACTOR_MEMBER)
    opens = (stored.filter(F.col("dwh_end") == F.lit(OPEN_END).cast("date")).groupBy(*member)
                   .agg(F.max(F.struct("dwh_start", "id", "display_login")).alias("open")))
    values = warehouse.batch_display_values(staged).join(opens, member, "left")
    return values.filter(F.col("open").isNull() | ~F.col("value").eqNullSafe(F.col("open.display_login"))) \
                 .select(*member).distinct()


def _load_actors(spark: SparkSession, database: str, staged: DataFrame) -> DataFrame:
    """Bring the actor versions up to date, rewriting the buckets of changed members."""
    table, member = f"{database}.actors", list(warehouse.ACTOR_MEMBER)
    stored = spark.table(table)
    changed = files.materialize(changed_members(stored, staged), new_run_dir(spark, "changed-actors"))
    bucket = catalog.actor_bucket(spark, database)
    buckets = [r[0] for r in changed.select(bucket).distinct().collect()]
    if buckets:
        held = stored.filter(F.col("bucket").isin(buckets)).drop("bucket")
        following = warehouse.apply_versions(held, staged.join(changed, member, "left_semi"),
                                             first_id=next_id(stored))
        # Written before its own source is replaced, and only after the rules hold.
        following = files.materialize(following, new_run_dir(spark, "next-actors"))
        broken = {k: v for r in warehouse.actor_version_violations(following).collect()
                  for k, v in r.asDict().items() if v}
        if broken:
            raise ValueError(f"actor versions break rules: {broken}")
        catalog.replace_partitions(spark, database, "actors", following.withColumn("bucket", bucket))
    return spark.table(table)


def _load_facts(spark: SparkSession, database: str, location: str, staged: DataFrame, days: list[dt.date],
                actors: DataFrame, repos: DataFrame, types: DataFrame) -> None:
    """Add one fact for each user, repository and second that has none yet."""
    path = f"{location}/{FACT_KEYS}"
    facts = (warehouse.dedup_candidates(extract.loadable(staged), batch_col="load_date")
             .withColumn("digest", F.unhex(row_hash(*warehouse.FACT_NATURAL)))
             .withColumn("day", F.to_date("time")))
    if path_exists(spark, path):
        # Only the event days that the load touches are read, and not what a
        # stopped run of the same load left.
        touched = [r.day for r in facts.select("day").distinct().collect()]
        known = (spark.read.schema("digest binary, day date, load_date date").parquet(path)
                      .filter(F.col("day").isin(touched) & ~F.col("load_date").isin(days)))
        facts = facts.join(known.select("digest"), "digest", "left_anti")
    facts = files.materialize(facts, new_run_dir(spark, "new-facts"))
    keyed = warehouse.resolve_versioned_actor_keys(facts, actors.drop("bucket"), as_of="load_date")
    member = list(warehouse.REPO_MEMBER)
    keyed = (salted_join(keyed, repos.select(F.col("id").alias("repo_key"), *member), member, "inner",
                         hot=hot_keys(facts, member))
             .join(F.broadcast(types.select(F.col("id").alias("event_type_key"), F.col("event").alias("type"))),
                   "type"))
    before = spark.table(f"{database}.fact_events").filter(~F.col("dwh_start").isin(days))
    keyed = assign_keys(keyed, [], next_id(before), ordered=False)
    catalog.replace_partitions(spark, database, "fact_events", _dated(keyed, F.col("load_date")))
    files.replace_partitions(facts.select("digest", "day", "load_date"), path, ["day", "load_date"])


def dated_star(spark: SparkSession, database: str) -> DataFrame:
    """Facts with their members' natural values, event type, load date and the first
    load date of their repository."""
    fact, repos = spark.table(f"{database}.fact_events"), spark.table(f"{database}.repos")
    star = warehouse.star_join(fact, spark.table(f"{database}.actors"), repos,
                               spark.table(f"{database}.events_dict"), keep=("dwh_start",),
                               repo_columns={"dwh_start": "repo_since"})
    return star.withColumnRenamed("dwh_start", "loaded_on")
