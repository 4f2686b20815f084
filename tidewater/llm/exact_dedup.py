"""Exact duplicates through an extendible-hash index kept on shared files.

Two texts are equal when they are identical after lower-casing A-Z.  The
index maps the 64-bit hash of a text to its chain: the distinct texts with
that hash, told apart by their bytes.  A directory sends the leading bits of
the hash to buckets; where a bucket would hold more than ``capacity`` hashes
the directory doubles, which splits that bucket and leaves the others alone.
Each bucket is a key range owned by one task.

Only built-in column functions are used.  Copies are combined before the
shuffle, so a text that makes up a third of the corpus reaches its owner as
one row per input task.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table, stored, text_or_empty

BUCKET_CAPACITY = 100_000
MAX_DEPTH = 20


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` does that by itself when no other cased letter can occur: the
    pattern admits ASCII, the Latin-1 signs and small letters, and general
    punctuation.
    """
    plain = ~text.rlike("[^\\x00-\\u00BF\\u00DF-\\u00FF\\u2000-\\u206F]")
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """The directory over distinct 64-bit ``key`` values: slot -> bucket.

    ``slot`` is the leading ``depth`` bits of a key, ``bucket`` names the
    prefix that owns it as ``<local depth>:<prefix>``.  A bucket's local depth
    is the first at which its prefix holds at most ``capacity`` keys.  There
    are at most 2**MAX_DEPTH slots; past that depth full buckets stay as they
    are.
    """
    depth = min(MAX_DEPTH, 2 + max(0, math.ceil(math.log2(max(1, keys.count()) / capacity))))
    slots = (keys.groupBy(_slot(F.col("key"), depth).alias("slot"))
                 .agg(F.count(F.lit(1)).alias("n")))
    prefixes = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("d"))
    prefixes = prefixes.withColumn("prefix", F.expr(f"shiftright(slot, {depth} - d)"))
    fits = (prefixes.groupBy("d", "prefix").agg(F.sum("n").alias("held"))
                    .filter((F.col("held") <= capacity) | (F.col("d") == depth)))
    return (prefixes.join(fits, ["d", "prefix"])
                    .groupBy("slot").agg(F.min(F.struct("d", "prefix")).alias("b"))
                    .select("slot", F.lit(depth).alias("depth"),
                            F.concat_ws(":", "b.d", "b.prefix").alias("bucket")))


def _slot(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth)


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): which equal text stays.

    Returns doc_id, keep_id (largest doc_id among equal texts), group_size,
    kept and text_sha256 (of the folded text).  A null text counts as empty,
    and all empty texts are equal.  A null doc_id never wins over another; a
    group with null ids only keeps them all.  Rows that repeat both doc_id
    and text share one verdict.  Other columns are ignored.  An empty table
    gives an empty result.
    """
    folded = docs.select("doc_id", fold_ascii(text_or_empty()).alias("folded"))
    entries = stored(folded.select("doc_id", F.xxhash64("folded").alias("key"),
                                   F.sha2("folded", 256).alias("text_sha256")), "exact-entries")
    directory = stored(bucket_directory(entries.select("key").distinct(), capacity),
                       "exact-directory")
    first = directory.select("depth").first()
    depth = first[0] if first else 2

    # Grouping by the text itself compares bytes, so texts whose hashes
    # collide stay apart as links of one chain.
    chains = (folded.groupBy(F.xxhash64("folded").alias("key"), "folded")
                    .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                    .select("key", F.sha2("folded", 256).alias("text_sha256"),
                            "keep_id", "group_size", _slot(F.col("key"), depth).alias("slot")))
    index = stored(chains.join(F.broadcast(directory.drop("depth")), "slot")
                         .repartition("bucket").sortWithinPartitions("bucket", "key")
                         .select("bucket", "key", "text_sha256", "keep_id", "group_size"),
                   "exact-index")
    return (entries.join(index, ["key", "text_sha256"])
                   .select("doc_id", "keep_id", "group_size",
                           F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                           "text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    verdicts = stored(exact_duplicates(docs), "exact-verdicts")
    dropped = verdicts.filter(~F.col("kept")).select("doc_id", "text_sha256")
    kept = _minus(docs, dropped)
    # Rows that repeat id and text can't be told apart by the verdicts.
    repeated = (verdicts.filter("kept").groupBy("doc_id", "text_sha256")
                        .agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    if repeated.isEmpty():
        return kept
    # The whole row in one column, so that its names can't clash with ours.
    rows = docs.select(F.struct("*").alias("row"), "doc_id",
                       F.sha2(fold_ascii(text_or_empty()), 256).alias("text_sha256"))
    again = (rows.join(repeated, rows["doc_id"].eqNullSafe(repeated["doc_id"])
                       & (rows["text_sha256"] == repeated["text_sha256"]), "left_semi")
                 .dropDuplicates(["doc_id", "text_sha256"]).select("row.*"))
    return _minus(kept, repeated).unionByName(again)


def _minus(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id and text are not in ``gone``."""
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"])
                     & (F.sha2(fold_ascii(F.coalesce(docs["text"], F.lit(""))), 256)
                        == gone["_digest"]), "left_anti")


def exact_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_duplicates(corpus_table(spark, base_dir, "documents"))
