"""A warehouse folder: one Parquet table per subfolder.

Its tables grow by appends.  A load log records the days of each load and the
last fact id it gave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import use_utc
from tidewater.sources.paths import path_exists

LOG = "_loads"
LOG_SCHEMA = T.StructType([
    T.StructField("load_seq", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
])


class Warehouse:
    """Tables of one star schema stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_rows: list | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Read ``table``; with ``schema`` an empty or partitioned table with
        no files yet reads as empty instead of failing."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    def create(self, table: str, schema: T.StructType) -> None:
        """An empty table with ``schema``, unless the table already exists."""
        if not self.exists(table):
            self.spark.createDataFrame([], schema).write.parquet(self.path(table))

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))

    def replace(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    # ---------------------------------------------------------------- log

    def _log(self) -> DataFrame:
        if not self.exists(LOG):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.read(LOG, LOG_SCHEMA)

    def _versions(self) -> list:
        """(table, load_seq, load_date) rows of the log: a few per load, kept
        in memory until the log changes."""
        if self._log_rows is None:
            self._log_rows = [tuple(r) for r in self._log().select("table_name", "load_seq",
                                                                   "load_date").collect()]
        return self._log_rows

    def current_version(self, table: str) -> int | None:
        seqs = [seq for name, seq, _ in self._versions() if name == table]
        return max(seqs) if seqs else None

    def record(self, table: str, seq: int, dates: DataFrame) -> None:
        rows = dates.select(F.lit(seq).cast("bigint").alias("load_seq"),
                            F.lit(table).alias("table_name"),
                            F.col("load_date").cast("date").alias("load_date"))
        rows = rows.unionByName(self.spark.createDataFrame([(seq, table, None)], LOG_SCHEMA))
        self.append(LOG, rows)
        self._log_rows = None
