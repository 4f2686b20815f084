"""Token totals that follow changes of the corpus without recounting it.

The store remembers the group and token count of every document.  A new version of
the corpus is compared with it: an added document counts with sign 1, one that is gone
with sign -1, and a revised one is its old text taken away and its new one added.  Only
new texts are tokenised.  The signed counts are reduced to sums by source, language and
tokenizer version and committed under the version's name; totals are the sum over all
commits.  Sending a committed version again changes nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table, stored, text_or_empty
from tidewater.llm.tokens import VOCABULARY, token_ids, vocabulary_folder
from tidewater.session import new_run_dir
from tidewater.sources.paths import path_exists

KEYS = ["source", "lang", "tokenizer"]
# What tells documents apart between versions; digest is that of the text.
IDENTITY = ["doc_id", *KEYS, "digest"]
SUMS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def token_count(text: Column, vocabulary: str = VOCABULARY,
                tokenizer_dir: str | None = None) -> Column:
    """Number of tokens of a text; null counts as empty."""
    folder = vocabulary_folder(tokenizer_dir)

    @F.pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([len(token_ids(folder, text, vocabulary)) for text in texts], dtype="int64")

    return counted(F.coalesce(text, F.lit("")))


def commit_batch(changes: DataFrame, store: str, batch: str) -> None:
    """Commit one batch of counted changes: source, lang, tokenizer, sign, tokens.

    Sums are combined before the shuffle, so a source with a third of the
    corpus is one row from each task.  Null sources and languages are groups
    of their own, and a null sign or count adds nothing.  A batch that is
    already committed is left as it is.
    """
    if path_exists(changes.sparkSession, f"{store}/batch={batch}/_SUCCESS"):
        return
    (changes.groupBy(*KEYS)
            .agg(F.coalesce(F.sum("sign"), F.lit(0)).cast("bigint").alias("documents"),
                 F.coalesce(F.sum(F.col("sign") * F.col("tokens")), F.lit(0)).cast("bigint")
                  .alias("tokens"))
            .write.mode("overwrite").parquet(f"{store}/batch={batch}"))


def commit_version(docs: DataFrame, store: str, version: str, earlier: str | None = None,
                   tokenizer_dir: str | None = None) -> None:
    """Bring the totals from the version ``earlier`` of the corpus (None: empty) to ``docs``.

    ``docs`` has doc_id, source, lang and text; other columns are ignored.  Null values
    are values of their own, a null text counts as empty, and repeated rows count one by one.
    """
    spark = docs.sparkSession
    state = f"{store}/documents"
    if path_exists(spark, f"{store}/batch={version}/_SUCCESS"):
        return
    rows = docs.select("doc_id", "source", "lang", F.lit(VOCABULARY).alias("tokenizer"),
                       F.sha2(text_or_empty(), 256).alias("digest"), text_or_empty().alias("text"))
    known = None if earlier is None else spark.read.parquet(f"{state}/{earlier}")
    added = rows if known is None else rows.join(known, _same(rows, known), "left_anti")
    added = stored(added.select(*IDENTITY, token_count(F.col("text"), tokenizer_dir=tokenizer_dir).alias("tokens")),
                   "token-added")
    changes = added.withColumn("sign", F.lit(1).cast("bigint"))
    now = added.groupBy(*IDENTITY, "tokens").agg(F.count(F.lit(1)).alias("copies"))
    if known is not None:
        left = rows.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("left"))
        followed = stored(known.join(left, _same(known, left), "left")
                               .select(*[known[c] for c in known.columns], F.coalesce("left", F.lit(0)).alias("left")),
                          "token-followed")
        changes = changes.unionByName(followed.filter("left <> copies").select(
            *IDENTITY, "tokens", (F.col("left") - F.col("copies")).alias("sign")))
        now = now.unionByName(followed.filter("left > 0").select(*IDENTITY, "tokens", F.col("left").alias("copies")))
    now.write.mode("overwrite").parquet(f"{state}/{version}")
    commit_batch(changes, store, version)


def _same(a: DataFrame, b: DataFrame) -> Column:
    """Rows of one document with one text, null values included."""
    return reduce(and_, [a[c].eqNullSafe(b[c]) for c in IDENTITY])


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all batches.

    Groups whose documents have all been taken away are left out.
    """
    return (spark.read.schema(SUMS).option("basePath", store).parquet(f"{store}/batch=*")
                 .groupBy(*KEYS).agg(F.sum("documents").alias("documents"),
                                     F.sum("tokens").alias("tokens"))
                 .filter((F.col("documents") != 0) | (F.col("tokens") != 0)))


def corpus_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token totals of all documents, committed as the first version in a new store."""
    store = new_run_dir(spark, "token-counts")
    commit_version(corpus_table(spark, base_dir, "documents"), store, "first")
    return totals(spark, store)
