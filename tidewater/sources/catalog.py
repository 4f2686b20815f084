"""The warehouse as catalog tables: a database with the main star tables and
the staging tables, created (or dropped and recreated) with SQL DDL.

File-source tables accept but do not keep ``NOT NULL``, so each table also
records its not-null columns in the table property ``not_null``; loads check
those rules before writing, and the column listing reports them.

Repositories and facts are partitioned by load date, actors by a bucket number
made from their member, so that a load replaces only the parts it changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import files

VERSIONING = [("dwh_start", "DATE", True), ("dwh_end", "DATE", True)]

# Main tables: (column, type, nullable).  Ids, keys, natural ids, names,
# the type name and the fact time may not be null.
MAIN_TABLES = {
    "actors": [("id", "BIGINT", False), ("actor_id", "BIGINT", False),
               ("actor_login", "STRING", False), ("display_login", "STRING", True), *VERSIONING],
    "repos": [("id", "BIGINT", False), ("repo_id", "BIGINT", False),
              ("repo_name", "STRING", False), *VERSIONING],
    "events_dict": [("id", "BIGINT", False), ("event", "STRING", False), *VERSIONING],
    "fact_events": [("id", "BIGINT", False), ("actor_key", "BIGINT", False),
                    ("repo_key", "BIGINT", False), ("event_type_key", "BIGINT", False),
                    ("time", "TIMESTAMP", False), *VERSIONING],
}

STAGING_TABLES = {
    "events_staging": [("created_at", "STRING", True), ("actor_id", "BIGINT", True),
                       ("actor_login", "STRING", True), ("repo_id", "BIGINT", True),
                       ("repo_name", "STRING", True), ("type", "STRING", True)],
    "events_dict_staging": [("event", "STRING", True)],
    "actors_staging": [("actor_id", "BIGINT", True), ("actor_login", "STRING", True)],
    "repos_staging": [("repo_id", "BIGINT", True), ("repo_name", "STRING", True)],
}


# How the main tables are stored.  The bucket is no column of the warehouse and isn't listed.
PARTITIONS = {"actors": "bucket", "repos": "dwh_start", "fact_events": "dwh_start"}
BUCKET = ("bucket", "INT", True)


def _ddl(database: str, table: str, columns, location: str, actor_buckets: int) -> str:
    stored = [*columns, BUCKET] if table == "actors" else columns
    cols = ", ".join(f"{name} {dtype}" for name, dtype, _ in stored)
    not_null = ",".join(name for name, _, nullable in columns if not nullable)
    parts = f"PARTITIONED BY ({PARTITIONS[table]}) " if table in PARTITIONS else ""
    return (f"CREATE TABLE IF NOT EXISTS {database}.{table} ({cols}) USING parquet {parts}"
            f"LOCATION '{location}' TBLPROPERTIES ('not_null' = '{not_null}', 'buckets' = '{actor_buckets}')")


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def actor_bucket(spark: SparkSession, database: str) -> Column:
    """The bucket of an actor member in the stored table."""
    buckets = int(_properties(spark, f"{database}.actors")["buckets"])
    return F.pmod(F.xxhash64("actor_id", "actor_login"), F.lit(buckets)).cast("int").alias("bucket")


def create_warehouse(spark: SparkSession, database: str, location: str,
                     reset: bool = False, actor_buckets: int = 16) -> None:
    """Create the database and its tables if missing.  With ``reset`` every
    table is dropped first and recreated empty in a new folder; the old files
    are left where they are.  ``actor_buckets`` is fixed for the life of the
    actors table: a load rewrites whole buckets, so a large table takes thousands."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    run = uuid.uuid4().hex[:12]
    for table, columns in {**MAIN_TABLES, **STAGING_TABLES}.items():
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        spark.sql(_ddl(database, table, columns, f"{location}/{table}/{run}", actor_buckets))


def describe_warehouse(spark: SparkSession, database: str) -> DataFrame:
    """One row per table and column: name, SQL type and whether nulls are
    allowed, from the catalog and the tables' ``not_null`` property."""
    rows = []
    for table in (*MAIN_TABLES, *STAGING_TABLES):
        name = f"{database}.{table}"
        not_null = set(filter(None, _properties(spark, name).get("not_null", "").split(",")))
        for field in spark.table(name).schema.fields:
            if field.name == BUCKET[0]:
                continue
            rows.append((table, field.name, field.dataType.simpleString().upper(),
                         field.name not in not_null))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, nullable boolean")


def _for_table(spark: SparkSession, database: str, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the table's columns in its order; those they lack are null."""
    if table == "actors" and BUCKET[0] not in rows.columns:
        rows = rows.withColumn(BUCKET[0], actor_bucket(spark, database))
    return rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns
                         else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in spark.table(f"{database}.{table}").schema.fields])


def insert_rows(spark: SparkSession, database: str, table: str, rows: DataFrame) -> None:
    """Append ``rows`` to a catalog table; columns it lacks are null."""
    _for_table(spark, database, table, rows).write.insertInto(f"{database}.{table}")


def replace_partitions(spark: SparkSession, database: str, table: str, rows: DataFrame) -> None:
    """Replace the partitions of a catalog table that ``rows`` has rows for."""
    name = f"{database}.{table}"
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    path = detail.filter("col_name = 'Location'").first().data_type
    files.replace_partitions(_for_table(spark, database, table, rows), path, PARTITIONS[table])
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
