"""Creating the warehouse in the catalog over stored dimension rows, and loading it
from hourly files."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.events import archive_path, file_day
from tidewater.operators import dated
from tidewater.session import new_run_dir, use_utc
from tidewater.sources import catalog, files
from tidewater.sources.paths import list_names
from tidewater.sources.tables import actor_dim_prior, repo_dim_prior


def create_warehouse(spark: SparkSession, base_dir: str, reset: bool = False,
                     database: str | None = None, location: str | None = None) -> DataFrame:
    """Create the warehouse, or with ``reset`` drop and recreate it.

    New actors and repos tables start with the folder's stored dimension rows, and
    tables that already exist keep what they hold; after a reset all are empty.
    Returns the catalog's column listing."""
    db = database or f"warehouse_{uuid.uuid4().hex[:8]}"
    loc = location or new_run_dir(spark, "warehouse")
    seeds = {"actors": actor_dim_prior(spark, base_dir), "repos": repo_dim_prior(spark, base_dir)}
    new = [t for t in seeds if not reset and not spark.catalog.tableExists(f"{db}.{t}")]
    catalog.create_warehouse(spark, db, loc, reset=reset)
    for table in new:
        catalog.insert_rows(spark, db, table, seeds[table])
    return catalog.describe_warehouse(spark, db)


def load_hourly_files(spark: SparkSession, archive_root: str, dictionary_path: str, header: bool,
                      database: str, location: str) -> DataFrame:
    """Load the archive days below ``archive_root`` that the warehouse doesn't have yet.

    The root has one folder of gzip files for each day.  The warehouse is created
    where it is missing.  Returns all facts with their natural values, load date
    (``loaded_on``) and their repository's first load date (``repo_since``)."""
    use_utc(spark)
    catalog.create_warehouse(spark, database, location)
    done = {str(day) for day in dated.loaded_days(spark, location)}
    days = [name for name in list_names(spark, archive_root)
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}", name) and name not in done]
    if days:
        lines = (spark.read.text([f"{archive_root}/{day}/*.gz" for day in days])
                      .select(archive_path(F.col("_metadata.file_path")).alias("file"),
                              F.col("value").alias("line"))
                      .withColumn("load_date", file_day("file")))
        staged, quarantined = dated.stage_lines(lines)
        dated.load_days(spark, database, location, staged,
                        files.read_dictionary(spark, dictionary_path, header), quarantined)
    return dated.dated_star(spark, database)
