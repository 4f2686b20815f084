"""Surrogate keys for dimension members and facts.

``assign_keys`` numbers rows consecutively without a global single-partition
window.  Rows are written once with their partition and their place in it; a
row's id then follows from the row counts of the partitions before its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import new_run_dir

# monotonically_increasing_id() holds the partition above this many bits.
PLACE_BITS = 33


def next_id(dim: DataFrame, id_col: str = "id", first: int = 1) -> int:
    """The id after the largest stored id (``first`` for an empty table)."""
    top = dim.agg(F.max(id_col)).first()[0]
    return first if top is None else int(top) + 1


def assign_keys(new: DataFrame, order: list[str], start: int, id_col: str = "id",
                buckets: int | None = None, ordered: bool = True) -> DataFrame:
    """Give each row of ``new`` an id start, start+1, ...

    The ids follow ``order``, nulls first, which must identify rows uniquely:
    rows are cut into ``buckets`` ranges (the shuffle partition count by
    default), each sorted by one task.  With ``ordered=False`` the ids are
    still dense and unique but follow no order, which saves that shuffle.
    """
    spark = new.sparkSession
    if ordered:
        ranges = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        by = [F.col(c).asc_nulls_first() for c in order]
        new = new.repartitionByRange(ranges, *by).sortWithinPartitions(*by)
    path = new_run_dir(spark, "keys")
    new.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = (spark.read.parquet(path)
                   .withColumn("_part", F.shiftright("_place", PLACE_BITS)))
    # One row per partition: a cumulative sum over them is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
                     .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    row = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (placed.join(F.broadcast(offsets), "_part")
                  .withColumn(id_col, (F.lit(start) + F.col("_offset") + row).cast("bigint"))
                  .drop("_part", "_place", "_offset"))
