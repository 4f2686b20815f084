"""Star-schema loads, actor history, and incremental day-by-day stores,
each run into a fresh folder below the shared checkpoint folder and read
back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import dated, incremental, star, warehouse
from tidewater.plans.catalog import create_warehouse
from tidewater.sources.store import Warehouse
from tidewater.sources.tables import (
    activity_events, actor_dim_prior, event_kinds, repo_dim_prior,
)
from tidewater.session import new_run_dir

STAR_COLS = ["time", "actor_id", "actor_login", "repo_id", "repo_name", "event"]


def archive_day_batches(raw: DataFrame, days_per_batch: int) -> list[DataFrame]:
    """Consecutive archive days cut into batches, in day order.  Only the
    list of day names (a few per month) comes to the driver."""
    names = sorted(r[0] for r in raw.select(F.substring("archive_file", 1, 10).alias("d"))
                   .distinct().collect() if r[0])
    groups = [names[i:i + days_per_batch] for i in range(0, len(names), days_per_batch)]
    return [raw.filter(_any_prefix(g)) for g in groups]


def _any_prefix(days: list[str]):
    """archive_file under any of the day folders; prefix tests reach the scan."""
    cond = F.lit(False)
    for d in days:
        cond = cond | F.col("archive_file").startswith(f"{d}/")
    return cond


def staged_star_load(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None,
                     days_per_batch: int | None = None) -> DataFrame:
    """Insert-only star loaded through staging tables; the facts joined back to their
    members.  One scan deals the archive days into staging folders of their own,
    and all of them are loaded from there together, or ``days_per_batch`` at a time."""
    wh = Warehouse(spark, warehouse_dir or new_run_dir(spark, "staged_star"))
    members = warehouse.actor_members(actor_dim_prior(spark, base_dir))
    star.create_star(wh, actors=members, repos=repo_dim_prior(spark, base_dir))
    events, names = activity_events(spark, base_dir), event_kinds(spark, base_dir).select("name")
    for batch in archive_day_batches(events, days_per_batch) if days_per_batch else [events]:
        star.load_staged_batch(wh, batch, names, on_unresolved="keep")
    return star.staged_star(wh).select(*STAR_COLS)


def versioned_star_load(spark: SparkSession, base_dir: str, database: str | None = None,
                        location: str | None = None) -> DataFrame:
    """Star with display-login history and de-duplicated facts, loaded into the
    warehouse tables over the stored dimension rows; the facts joined back to
    natural values.  Days that are loaded already are left alone."""
    database = database or f"star_{uuid.uuid4().hex[:8]}"
    location = location or new_run_dir(spark, "versioned_star")
    create_warehouse(spark, base_dir, database=database, location=location)
    dated.load_days(spark, database, location, dated.stage_events(activity_events(spark, base_dir)),
                    event_kinds(spark, base_dir).select("name"))
    return dated.dated_star(spark, database).select(*STAR_COLS)


def load_actor_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored actor dimension after loading every archive day in order,
    each with its own day as load date."""
    events = star.batch_events(activity_events(spark, base_dir))
    return warehouse.apply_versions(actor_dim_prior(spark, base_dir), events).select(
        "id", "actor_id", "actor_login", "display_login", "dwh_start", "dwh_end")


def merge_late_events(spark: SparkSession, base_dir: str, days_per_batch: int = 25,
                      out_dir: str | None = None) -> DataFrame:
    """Kept events upserted by id into their true UTC day, batch by batch."""
    out = out_dir or new_run_dir(spark, "merge_late_events")
    for batch in archive_day_batches(activity_events(spark, base_dir), days_per_batch):
        incremental.merge_events_by_id(spark, f"{out}/store", batch, f"{out}/set_aside")
    return spark.read.parquet(f"{out}/store").select(*incremental.STORE_COLS)


def incremental_repo_daily(spark: SparkSession, base_dir: str, days_per_batch: int = 25,
                           out_dir: str | None = None, buckets: int = 1) -> DataFrame:
    """The daily per-repo rollup kept current batch by batch."""
    out = out_dir or new_run_dir(spark, "incremental_repo_daily")
    for batch in archive_day_batches(activity_events(spark, base_dir), days_per_batch):
        incremental.update_repo_daily(spark, out, batch, buckets=buckets)
    return spark.read.parquet(f"{out}/rollup").select(*incremental.ROLLUP_COLS)


