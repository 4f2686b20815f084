"""Batch loads of an insert-only star schema, through staging tables or from streams.

A batch is the kept events of one or more archive days, with ``load_date``
set to the UTC day of each row's archive file.  Loading several days in one
batch gives the same tables as loading them one by one in day order; only
the values of newly assigned surrogate ids may differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.events import file_day
from tidewater.operators import extract, warehouse
from tidewater.operators.keys import assign_keys, next_id
from tidewater.operators.skew import hot_keys, salted_join
from tidewater.sources import files
from tidewater.sources.paths import remove_own_folder
from tidewater.sources.store import Warehouse

ACTORS = T.StructType([T.StructField("id", T.LongType()), T.StructField("actor_id", T.LongType()),
                       T.StructField("actor_login", T.StringType())])
REPOS = T.StructType([T.StructField("id", T.LongType()), T.StructField("repo_id", T.LongType()),
                      T.StructField("repo_name", T.StringType())])
EVENTS_DICT = T.StructType([T.StructField("id", T.LongType()), T.StructField("event", T.StringType())])
FACTS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("actor_key", T.LongType()),
    T.StructField("repo_key", T.LongType()), T.StructField("event_type_key", T.LongType()),
    T.StructField("time", T.TimestampType()), T.StructField("day", T.DateType())])

STAGING = ("events_staging", "actors_staging", "repos_staging", "events_dict_staging")


def batch_events(raw: DataFrame) -> DataFrame:
    """Kept events of a raw batch, flattened, with time, day and load_date."""
    flat = extract.kept_flat(raw, display_login=True, event_id=True, extra=("archive_file",))
    return flat.withColumn("load_date", file_day("archive_file"))


def _append_facts(wh: Warehouse, facts: DataFrame, dates: DataFrame) -> None:
    """Append ``facts`` with ids that follow the last one given.

    The load log holds that last id.  It is recorded before the facts are
    written, so a load that stops in between wastes ids but repeats none.
    """
    last = wh.current_version("fact_events") or 0
    keyed = assign_keys(facts.withColumn("day", F.to_date("time")), [], last + 1, ordered=False)
    wh.record("fact_events", next_id(keyed, first=last + 1) - 1, dates)
    files.append_partitioned(keyed.select(*FACTS.fieldNames()), wh.path("fact_events"), "day")


def _insert_new(wh: Warehouse, table: str, current: DataFrame, candidates: DataFrame,
                keys: tuple[str, ...]) -> DataFrame:
    new = warehouse.new_members(candidates, current, keys)
    keyed = assign_keys(new, list(keys), next_id(current), ordered=False).select(*current.columns)
    wh.append(table, keyed)
    return wh.read(table)


def create_star(wh: Warehouse, actors: DataFrame | None = None,
                repos: DataFrame | None = None) -> None:
    """Create empty tables (or seed them with stored dimension rows)."""
    spark = wh.spark
    if not wh.exists("actors"):
        seed = actors if actors is not None else spark.createDataFrame([], ACTORS)
        wh.replace("actors", seed.select(*ACTORS.fieldNames()))
    if not wh.exists("repos"):
        seed = repos if repos is not None else spark.createDataFrame([], REPOS)
        wh.replace("repos", seed.select(*REPOS.fieldNames()))
    wh.create("events_dict", EVENTS_DICT)
    if not wh.exists("fact_events"):
        spark.createDataFrame([], FACTS).write.partitionBy("day").parquet(wh.path("fact_events"))


def stage(wh: Warehouse, events: DataFrame, type_names: DataFrame) -> None:
    """Replace the staging tables with one batch: the flat events, each load date in
    a folder of its own, and their distinct actors, repos and type names."""
    days = ["load_date"] if "load_date" in events.columns else []
    files.by_partition(events, days).write.mode("overwrite").partitionBy(*days).parquet(
        wh.path("staging/events_staging"))
    staged = wh.read("staging/events_staging")
    wh.replace("staging/actors_staging", staged.select("actor_id", "actor_login").distinct())
    wh.replace("staging/repos_staging", staged.select("repo_id", "repo_name").distinct())
    wh.replace("staging/events_dict_staging",
               type_names.select(F.col(type_names.columns[0]).alias("event")).distinct())


def stage_from_files(wh: Warehouse, table: str, path: str, fmt: str, schema: str,
                     header: bool = False) -> DataFrame:
    """Replace staging table ``table`` with files at ``path`` (``csv`` or
    ``parquet``, read with ``schema``); returns the staged rows."""
    reader = wh.spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", header)
    wh.replace(f"staging/{table}", reader.load(path))
    return wh.read(f"staging/{table}")


def load_staged_batch(wh: Warehouse, raw: DataFrame, type_names: DataFrame,
                      on_unresolved: str = "error") -> None:
    """Insert-only load of one batch through staging tables.

    Unseen actors, repos and type names are inserted first; then every
    loadable kept row is appended as a fact with its surrogate keys (repeats
    included).  Rows missing a key or the time go to ``set_aside``.  A type
    that the dictionary does not know fails the load, or keeps a null key
    with ``on_unresolved="keep"``.
    """
    events = batch_events(raw)
    names = type_names.select(F.col(type_names.columns[0]).alias("event")).unionByName(
        events.select(F.col("type").alias("event")))
    stage(wh, events.select("created_at", "actor_id", "actor_login", "repo_id", "repo_name",
                            "type", "time", "day", "load_date"), names)
    staged = wh.read("staging/events_staging")
    types = _insert_new(wh, "events_dict", wh.read("events_dict"),
                        wh.read("staging/events_dict_staging"), ("event",))
    actors = _insert_new(wh, "actors", wh.read("actors"), wh.read("staging/actors_staging"),
                         warehouse.ACTOR_MEMBER)
    repos = _insert_new(wh, "repos", wh.read("repos"), wh.read("staging/repos_staging"),
                        warehouse.REPO_MEMBER)
    wh.append("set_aside", extract.set_aside(staged))
    keyed = warehouse.resolve_keys(extract.loadable(staged), actors, repos, types)
    if on_unresolved == "error" and not keyed.filter(F.col("event_type_key").isNull()).isEmpty():
        raise ValueError("event types missing from the dictionary")
    _append_facts(wh, keyed, staged.select("load_date").distinct())
    for table in STAGING:
        remove_own_folder(wh.spark, wh.path(f"staging/{table}"))


def staged_star(wh: Warehouse) -> DataFrame:
    """Facts joined back to their members and type names."""
    return warehouse.star_join(wh.read("fact_events", FACTS), wh.read("actors"), wh.read("repos"),
                               wh.read("events_dict"))


def materialize_batch(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Write a batch's kept, flattened events once to the staging area and
    read them back, so the later steps scan a compact extract instead of
    decoding the raw events again."""
    wh.replace("staging/batch", batch_events(raw))
    return wh.read("staging/batch")


def _set_aside(wh: Warehouse, events: DataFrame, key: str) -> None:
    """Store the batch's rows that lack a key or the time under ``key``
    partitions, replacing what an earlier run of the same batch stored."""
    rows = extract.set_aside(events).drop("display_login")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(key).parquet(wh.path("set_aside")))


def load_unique_facts_batch(wh: Warehouse, raw: DataFrame, type_names: DataFrame,
                            batch_id: int | None = None) -> None:
    """Insert-only load that stores each (user, repo, second) fact once.

    Unseen actors, repos and types go in first; then one candidate per
    natural key is appended unless that key is stored already.  Loading the
    same rows again, or rows of a replayed or late file, adds nothing.
    """
    events = materialize_batch(wh, raw)
    names = type_names.select(F.col(type_names.columns[0]).alias("event")).unionByName(
        events.select(F.col("type").alias("event")))
    types = _insert_new(wh, "events_dict", wh.read("events_dict"), names, ("event",))
    actors = _insert_new(wh, "actors", wh.read("actors"), events, warehouse.ACTOR_MEMBER)
    repos = _insert_new(wh, "repos", wh.read("repos"), events, warehouse.REPO_MEMBER)
    if batch_id is None:
        _set_aside(wh, events, "load_date")
    else:
        _set_aside(wh, events.withColumn("batch_id", F.lit(batch_id)), "batch_id")
    candidates = warehouse.dedup_candidates(extract.loadable(events))
    days = [r[0] for r in candidates.select(F.to_date("time")).distinct().collect()]
    if not days:
        return
    a = actors.select(F.col("id").alias("actor_key"), *warehouse.ACTOR_MEMBER)
    r = repos.select(F.col("id").alias("repo_key"), *warehouse.REPO_MEMBER)
    t = types.select(F.col("id").alias("event_type_key"), F.col("event").alias("type"))
    actor, repo = list(warehouse.ACTOR_MEMBER), list(warehouse.REPO_MEMBER)
    keyed = (salted_join(salted_join(candidates, a, actor, "inner", hot=hot_keys(events, actor)),
                         r, repo, "inner", hot=hot_keys(events, repo))
             .join(F.broadcast(t), "type", "left"))
    stored = (wh.read("fact_events", FACTS).filter(F.col("day").isin(days))
                .select("actor_key", "repo_key", "time"))
    unseen = keyed.join(stored, ["actor_key", "repo_key", "time"], "left_anti")
    _append_facts(wh, unseen, events.select("load_date").distinct())
    remove_own_folder(wh.spark, wh.path("staging/batch"))
