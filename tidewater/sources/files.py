"""Writers and readers for Parquet and JSON-lines outputs, and the scan of
hourly archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.events import archive_path
from tidewater.schemas import DOCUMENT, RAW_EVENT
from tidewater.session import use_utc


def write_once(df: DataFrame, path: str) -> None:
    """One unpartitioned Parquet extract; fails if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)


def by_partition(df: DataFrame, cols: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The rebalance hint lets adaptive execution cut each partition's rows into
    tasks of the advisory size: a small day becomes one file, a large day
    several, and no day ends up in one oversized task."""
    return df.hint("rebalance", *cols) if cols else df


def append_partitioned(df: DataFrame, path: str, by: str = "day") -> None:
    """Append under ``by=`` folders; running twice stores the rows twice."""
    by_partition(df, [by]).write.mode("append").partitionBy(by).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: str | list[str] = "day",
                       sort: list | None = None) -> None:
    """Replace only the ``by=`` partitions present in ``df``; others stay.
    ``sort`` orders the rows within each written file."""
    cols = [by] if isinstance(by, str) else list(by)
    out = by_partition(df, cols)
    if sort:
        out = out.sortWithinPartitions(*cols, *sort)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols).parquet(path))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a cut in the lineage, so
    the result no longer depends on files that are about to be replaced.
    Computes ``df`` once (a reliable checkpoint would compute it twice)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Flat documents stored as JSON lines (fields read as text)."""
    return spark.read.schema(DOCUMENT).json(path)


def scan_hourly_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Hourly gzip JSON-lines archive files read with the fixed event schema;
    no inference pass, and days without ``payload`` still resolve.  The
    source file is kept as ``archive_file``, by day folder and name."""
    use_utc(spark)
    df = spark.read.schema(RAW_EVENT).json(paths)
    return df.withColumn("archive_file", archive_path(df["_metadata.file_path"]))


def day_folder(root: str, day: str) -> str:
    """Folder of one archive day: ``<root>/YYYY-MM-DD``."""
    return f"{root.rstrip('/')}/{day}"


def scan_raw_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """One archive day's hourly files (``.json.gz`` or bare ``.gz``)."""
    return scan_hourly_files(spark, f"{day_folder(root, day)}/*.gz")


def scan_raw_month(spark: SparkSession, root: str, month: str) -> DataFrame:
    """Every day folder of a month ('YYYY-MM') in one read; days that are
    missing are simply absent (see ``operators.archive.archive_gaps``)."""
    return scan_hourly_files(spark, f"{root.rstrip('/')}/{month}-*/*.gz")


def read_dictionary(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """The event-type list: one CSV column, with or without a ``name`` header."""
    return spark.read.schema("name string").option("header", header).csv(path)
