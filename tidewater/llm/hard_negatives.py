"""Hard negatives for contrastive training, from exact inner products.

Every anchor is scored against all other vectors.  Components are whole
numbers, and their products must be exact, but only float32 products are fast.
So both sides are reduced modulo several small primes: each residue product is
small enough to be exact in float32, and the remainders together determine the
signed score (Chinese remainder theorem).  As many primes are used as the
longest vectors need.

Anchors and candidates meet in blocks of bounded size.  A first pass over the
blocks finds each anchor's positives, its best matches of the same label.
Their scores set the windows in which a second pass looks for the best matches
of other labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.llm.vector_search import usable, whole_numbers

POSITIVES, NEGATIVES = 5, 3
# A negative scores between these percentages of the positive's score.
LEAST, MOST = 50, 95
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
# Products of so many residues of up to 510 stay below 2^24, where float32 is exact.
EXACT = 64
# Rows of a candidate and of an anchor block, and anchors scored at once.
CANDIDATE_BLOCK, ANCHOR_BLOCK, AT_ONCE = 8_192, 2_048, 128
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2."""
    return (values + prime // 2) % prime - prime // 2


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two whole-number matrices, as int64.

    They are exact as long as they are below 2^62.
    """
    longest = [float(np.sqrt((x ** 2).sum(axis=1).max(initial=0))) for x in (left, right)]
    result, modulus = np.zeros((len(left), len(right)), dtype=np.int64), 1
    for prime in PRIMES:
        if modulus > 2.001 * longest[0] * longest[1] + 1:
            break
        a, b = (balanced(x, prime).astype(np.float32) for x in (left, right))
        rest = sum(balanced((a[:, i:i + EXACT] @ b[:, i:i + EXACT].T).astype(np.int64), prime)
                   for i in range(0, left.shape[1], EXACT))
        # The next digit of the score in the number system of the primes so far.
        digit = balanced((rest - result % prime) * pow(modulus, -1, prime), prime)
        result, modulus = result + digit * modulus, modulus * prime
    return result


def best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > top:
        at = np.flatnonzero(scores >= np.partition(scores, -top)[-top])
    return at[np.lexsort((ids[at], -scores[at]))][:top]


def _search(pairs: DataFrame, choose) -> DataFrame:
    """Score each pair of blocks; ``choose`` picks rows for each anchor of it."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples(index=False):
                anchors, held = p.asked.reshape(-1, p.size), p.held.reshape(-1, p.size)
                found = []
                for start in range(0, len(anchors), AT_ONCE):
                    for i, scores in enumerate(exact_products(anchors[start:start + AT_ONCE], held), start):
                        found += choose(p, i, scores)
                yield pd.DataFrame(found, columns=[c.split()[0] for c in FOUND.split(", ")])
    return pairs.mapInPandas(search, FOUND)


def _positives(p, i: int, scores: np.ndarray) -> list[tuple]:
    same = np.flatnonzero((p.held_labels == p.asked_labels[i]) & (p.held_ids != p.asked_ids[i]))
    return [(p.asked_ids[i], None, None, p.held_ids[j], scores[j])
            for j in same[best(scores[same], p.held_ids[same], POSITIVES)]]


def _negatives(p, i: int, scores: np.ndarray) -> list[tuple]:
    other, found = np.flatnonzero(p.held_labels != p.asked_labels[i]), []
    ids, scores = p.held_ids[other], scores[other]
    for n in range(i * POSITIVES, i * POSITIVES + p.asked_positives[i]):
        score = int(p.positive_scores[n])
        near = np.flatnonzero((scores >= -(-LEAST * score // 100)) & (scores <= MOST * score // 100))
        found += [(p.asked_ids[i], p.positive_ids[n], score, ids[j], scores[j])
                  for j in near[best(scores[near], ids[near], NEGATIVES)]]
    return found


def _blocks(rows: DataFrame, parts: int, name: str, **columns: str) -> DataFrame:
    """One row for each block of ``rows``: its vectors end to end, and lists of other columns."""
    lists = [F.collect_list(column).alias(alias) for alias, column in columns.items()]
    return (rows.withColumn(f"{name}_part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .groupBy("size", f"{name}_part")
                .agg(F.flatten(F.collect_list("v")).alias(name), *lists))


def _padded(values: Column) -> Column:
    return F.slice(F.concat(values, F.array_repeat(F.lit(0).cast("bigint"), POSITIVES)), 1, POSITIVES)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The hardest wrong matches of each anchor that are still clearly wrong.

    ``vectors`` has vec_id, embedding and label; components become
    floor(256 x).  An anchor's positives are its 5 best other rows of the same
    label, by inner product and then smaller vec_id.  For each of them, the 3
    best rows of other labels are returned that score between 50 and 95 percent
    of the positive: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  There are fewer where fewer exist, and
    none for a positive score below 0.

    Rows with a null id, label, vector or component take no part, nor do those
    with non-finite components or components too large for a 64-bit score.
    Vectors meet others of their length only.  Rows that repeat an id count
    once, with the largest vector.  Other columns are ignored.
    """
    spread = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows = stored(vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                                 & usable(F.col("embedding")))
                         .select("vec_id", whole_numbers(F.col("embedding")).alias("v"),
                                 F.size("embedding").alias("size"), F.col("label").cast("bigint").alias("label"),
                                 is_anchor.alias("asks"))
                         .groupBy("vec_id").agg(F.max(F.struct("v", "size", "label", "asks")).alias("r"))
                         .select("vec_id", "r.*").filter(spread < float(1 << 62)), "negatives-vectors")
    anchors = rows.filter("asks")
    held_parts, asked_parts = (df.count() // size + 1 for df, size in
                               ((rows, CANDIDATE_BLOCK), (anchors, ANCHOR_BLOCK)))
    held = stored(_blocks(rows, held_parts, "held", held_ids="vec_id", held_labels="label"),
                  "negatives-blocks")

    def pairs(asked: DataFrame) -> DataFrame:
        # Each pair of blocks has a key of its own, so no task gets more than its share.
        every = lambda parts: F.explode(F.expr(f"sequence(0L, {parts - 1}L)"))
        return (held.withColumn("asked_part", every(asked_parts))
                    .join(asked.withColumn("held_part", every(held_parts)).hint("merge"),
                          ["size", "held_part", "asked_part"]))

    asked = {"asked_ids": "vec_id", "asked_labels": "label"}
    order = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "vec_id")
    positives = (_search(pairs(_blocks(anchors, asked_parts, "asked", **asked)), _positives)
                 .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= POSITIVES)
                 .groupBy(F.col("anchor_id").alias("vec_id"))
                 .agg(F.collect_list("vec_id").alias("ids"), F.collect_list("score").alias("scores")))
    known = stored(anchors.join(positives, "vec_id")
                          .select("*", F.size("ids").cast("bigint").alias("found")), "negatives-anchors")
    blocks = (_blocks(known.withColumns({"ids": _padded(F.col("ids")), "scores": _padded(F.col("scores"))}),
                      asked_parts, "asked", **asked, asked_positives="found", positive_ids="ids",
                      positive_scores="scores")
              .withColumns({c: F.flatten(c) for c in ("positive_ids", "positive_scores")}))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id")
    return (_search(pairs(blocks), _negatives)
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= NEGATIVES)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
