"""Reading corpus tables and cutting lineage with written tables."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_run_dir
from tidewater.sources.paths import remove_own_folder


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor never repeats the work before this point.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_stored(df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` wrote in this run and no later step reads."""
    for file in df.inputFiles()[:1]:
        remove_own_folder(df.sparkSession, file.rpartition("/")[0])


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of steps that are over.

    Spark removes them when the driver collects its garbage, which may be long
    after.  Asked for between large steps, disks hold those of one step at a time.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
