"""Stable assignment of documents to shards with jump consistent hashing.

The document id and the shard count alone decide a document's shard.  When a
shard is appended, a document either stays or moves into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table, text_or_empty

SHARDS = 40
ROWS_PER_SLICE = 100_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to shards - 1) of each 64-bit key, after Lamping and Veach.

    Each key draws the shard counts at which it would move; the last one not
    above ``shards`` is its place.
    """
    state = keys.astype(np.uint64)
    place = np.full(len(state), -1, dtype=np.int64)
    ahead = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        place[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[moving] = ((place[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return place


def shard_of(key: Column, shards: int) -> Column:
    """Column form of ``jump_hash``; a null key counts as 0."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(dtype=np.int64), shards).astype(np.int32))

    return shard(F.coalesce(key.cast("bigint"), F.lit(0)))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every document in a shard and number the rows of each shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    ('key'), shard, slot (0, 1, ... within the shard) and grown_shard (the
    shard with one more shard).  A null text has no bytes.  Repeated ids share
    a shard and get slots of their own.  Other columns are ignored.  Shards
    are numbered in slices, so no task holds a whole shard.
    """
    slices = max(8, docs.count() // (shards * ROWS_PER_SLICE) + 1)
    text = text_or_empty()
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", text), F.lit(slices)).alias("slice"))
    # At most shards x slices rows: one for each slice.
    counts = placed.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = (Window.partitionBy("shard").orderBy("slice")
                    .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("shard", "slice",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("at", F.row_number().over(order) - 1)
                  .join(F.broadcast(offsets), ["shard", "slice"])
                  .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                          (F.col("offset") + F.col("at")).cast("bigint").alias("slot"),
                          "grown_shard"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard, slot and next shard of every document, for forty shards."""
    return assign_shards(corpus_table(spark, base_dir, "documents"))
