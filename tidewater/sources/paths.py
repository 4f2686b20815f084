"""Folders: whether they exist, and removal of those a job made in the same run."""

from __future__ import annotations

from pyspark.sql import SparkSession


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively through the Hadoop file system.

    Only for folders the calling job created earlier in the same run, such
    as staging tables; never for a path that came from a caller or setting.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists.  A store that can't be reached raises an error,
    so it is never mistaken for an empty one."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``, sorted."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return sorted(status.getPath().getName() for status in found)
