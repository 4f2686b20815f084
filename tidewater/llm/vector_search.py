"""Exact top-k search by inner product with a pivot table.

Vectors are whole numbers.  For vectors q and c with distance d::

    q . c = (|q|^2 + |c|^2 - d^2) / 2

so a lower bound on the distance is an upper bound on the score.  The pivot
table holds every candidate's distance to ``PIVOTS`` fixed vectors; by the
triangle inequality, the largest difference between the query's and the
candidate's distances to one pivot bounds their own distance from below.
Candidates near the same pivot form groups, and a group's ranges in the table
bound the scores of all its members.  Groups are scored as a whole, those of
high bounds first.  A query skips the groups whose bounds are below its k-th
best score, which makes the result exact.

Queries and candidates meet in blocks of bounded size, so a task holds one
block of each, however large the table is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table, stored

TOP = 5
QUERY_STRIDE = 50
PIVOTS = 16
# Rows of a candidate and of a query block.
CANDIDATE_BLOCK = 8_192
QUERY_BLOCK = 512
# Candidates that share a bound and are scored in one matrix product.
GROUP = 128
MATCH = "query_id bigint, vec_id bigint, score bigint"


def usable(vector: Column) -> Column:
    """Vectors that are not null or empty and hold finite components only."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                                           & (F.abs(x) != float("inf")))


def whole_numbers(vector: Column) -> Column:
    """floor(256 x) of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double"))


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """One row for each block of about ``rows`` vectors of one length."""
    parts = max(1, vectors.count() // rows + 1)
    return (vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                   .groupBy("size", "part").agg(F.collect_list("vec_id").alias(f"{name}_ids"),
                                                F.flatten(F.collect_list("v")).alias(name)))


def pivot_vectors(size: int, count: int = PIVOTS) -> np.ndarray:
    """Fixed pivots far outside the data in random directions."""
    pivots = np.random.default_rng(size).normal(size=(count, size))
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True) * 512


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def score_bounds(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each query a score that none of ``vectors`` exceeds.

    ``own`` and ``table`` are the pivot distances of queries and vectors.
    """
    apart = np.maximum(table.min(axis=0) - own, own - table.max(axis=0)).max(axis=1).clip(0)
    squares = (queries ** 2).sum(1) + (vectors ** 2).sum(1).max()
    # A little slack covers rounding in the square roots.
    return (squares - apart ** 2) / 2 + 1e-3 * (1 + squares)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, top: int) -> list[tuple[int, int, int]]:
    """The ``top`` best candidates of one block for each query."""
    pivots = pivot_vectors(vectors.shape[1])
    table, own = distances(vectors, pivots), distances(queries, pivots)
    near = np.lexsort((table.min(axis=1), table.argmin(axis=1)))
    groups = np.split(near, range(GROUP, len(near), GROUP))
    bounds = np.array([score_bounds(queries, own, vectors[g], table[g]) for g in groups])
    least = np.full(len(queries), -np.inf)
    asked, found, scores = np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0)
    for n in np.argsort(-bounds.max(axis=1)):
        still, group = np.flatnonzero(bounds[n] >= least), groups[n]
        scored = queries[still] @ vectors[group].T
        row, column = np.nonzero((scored >= least[still, None]) & (query_ids[still, None] != ids[group]))
        asked = np.concatenate([asked, still[row]])
        found = np.concatenate([found, ids[group[column]]])
        scores = np.concatenate([scores, scored[row, column]])
        order = np.lexsort((found, -scores, asked))
        place = np.arange(len(order)) - np.searchsorted(asked[order], asked[order])
        order, place = order[place < top], place[place < top]
        asked, found, scores = asked[order], found[order], scores[order]
        least[asked[place == top - 1]] = scores[place == top - 1]
    return [(query_ids[q], i, int(score)) for q, i, score in zip(asked, found, scores)]


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and embedding; components become floor(256 x).
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and rows beyond the candidates' number are missing.  Null or empty
    vectors, and those with null or non-finite components, take no part, nor
    do null ids.  Vectors meet others of their length only.  Rows that repeat
    an id count once, with the largest vector.
    """
    whole = stored(vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                          .select("vec_id", whole_numbers(F.col("embedding")).alias("v"),
                                  F.size("embedding").alias("size"), is_query.alias("asks"))
                          .groupBy("vec_id").agg(F.max(F.struct("v", "size", "asks")).alias("r"))
                          .select("vec_id", "r.*"), "search-vectors")
    candidates = _blocks(whole, CANDIDATE_BLOCK, "held")
    queries = _blocks(whole.filter("asks"), QUERY_BLOCK, "asked")
    pairs = (candidates.withColumnRenamed("part", "held_part")
                       .join(queries.withColumnRenamed("part", "asked_part"), "size")
                       .repartition(F.col("size"), F.col("held_part"), F.col("asked_part")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                found = search_block(pair.asked_ids, pair.asked.reshape(-1, pair.size),
                                     pair.held_ids, pair.held.reshape(-1, pair.size), top)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (pairs.select("size", "asked_ids", "asked", "held_ids", "held")
                 .mapInPandas(search, MATCH)
                 .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
                 .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best matches for every fiftieth embedding among all embeddings."""
    return nearest_vectors(corpus_table(spark, base_dir, "embeddings"),
                           F.col("vec_id") % QUERY_STRIDE == 0)
