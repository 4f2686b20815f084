"""Joins that stay balanced when one key holds a large share of the rows.

A single account or repository can hold a third of all events.  A plain
shuffle join sends all of its rows to one task.  ``salted_join`` first finds
the hot keys of the large side with a partial aggregation (keys holding at
least ``share`` of the rows; there are at most ``1 / share`` of them, so the
list is small and broadcast), then spreads each hot key's rows over
``salts`` tasks and copies only the hot keys' rows of the small side to
every salt.  Other keys join as usual.  Adaptive execution's skew handling
remains on as a second line of defence.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, keys: list[str], share: float = 0.01) -> DataFrame:
    """Key values holding at least ``share`` of the rows (at most 1/share)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.filter(F.col("_n") >= F.lit(max(1, math.ceil(total * share)))).select(*keys)


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "left",
                salts: int = 64, share: float = 0.01, hot: DataFrame | None = None) -> DataFrame:
    """``big.join(small, keys, how)`` with hot keys of ``big`` spread over
    ``salts`` tasks.  ``small`` should hold at most one row per key value
    (a lookup), ``how`` is 'inner' or 'left'.  ``hot`` takes the result of
    ``hot_keys`` on stored rows that ``big`` derives from, so that finding
    the keys doesn't run ``big`` itself."""
    hot = hot_keys(big, keys, share) if hot is None else hot
    hot = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    # The salt is a hash of the row's own values, so a recomputed partition
    # gets the same salts.
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    b = (big.join(hot, keys, "left")
            .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts)))
                                  .otherwise(F.lit(0)))
            .drop("_hot"))
    s = (small.join(hot, keys, "left")
              .withColumn("_salt", F.explode(
                  F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                   .otherwise(F.array(F.lit(0)))))
              .drop("_hot"))
    return b.join(s, [*keys, "_salt"], how).drop("_salt")
