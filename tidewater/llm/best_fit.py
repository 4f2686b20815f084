"""Best-fit packing of documents into as few training sequences as possible.

Every document becomes token ids and a closing separator; only those longer
than a sequence are cut.  The pieces are sorted by length over the whole table
and numbered in that order.  Pieces of one length are interchangeable, and so
are sequences with the same room left, so both are kept as runs: a length with
its number of pieces, a gap with its sequences.

Each round takes the longest pieces left and sweeps to the successor of their
length among the gaps, the smallest one that holds them.  Where several pieces
want the same gap, their rank in the sorted order decides which sequence each
one gets; what is left of the gaps is sorted in again.  New sequences open only
when no gap is large enough.  The rounds see at most one run per length,
however many documents there are; every document then finds its own sequence
from its rank, in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table, stored, text_or_empty
from tidewater.llm.tokens import vocabulary_folder, word_encoder
from tidewater.operators.keys import assign_keys

WINDOW = 4_096
SEPARATOR = 1
PIECES = "array<struct<length:int,ids_crc32:bigint>>"


def best_fit(counts: dict[int, int], window: int = WINDOW) -> np.ndarray:
    """Where the pieces go: rows (rank, length, together, sequence, offset).

    ``counts`` has the number of pieces of each length; their ranks follow the
    length, from 0.  Pieces from ``rank`` on, up to the next row's, go
    ``together`` at a time into ``sequence`` and the ones after it, starting at
    ``offset``.  Rows are sorted by rank.
    """
    runs: dict[int, list[tuple[int, int]]] = {}
    gaps: list[int] = []
    found, opened, above = [], 0, sum(counts.values())

    def put(gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if gap not in runs:
                runs[gap] = []
                insort(gaps, gap)
            runs[gap].append((sequence, many))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        above -= left
        rank = above
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                sequence, many = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[at]
            else:
                gap, sequence, many = window, opened, -(-left // (window // length))
                opened += many
            together = gap // length
            placed = min(left, many * together)
            filled, rest = divmod(placed, together)
            found.append((rank, length, together, sequence, window - gap))
            rank, left = rank + placed, left - placed
            put(gap - together * length, sequence, filled)
            if rest:
                put(gap - rest * length, sequence + filled, 1)
                filled += 1
            put(gap, sequence + filled, many - filled)
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 5)


def pack_best_fit(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents (doc_id, text) in sequences of up to 4,096 tokens.

    Returns per piece doc_id, piece (from 0), start (tokens of the document
    before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    sequence_id and offset in the sequence.  An empty or null text is its
    separator alone.  Repeated rows are packed one by one, null ids too.  Other
    columns are ignored.
    """
    folder = vocabulary_folder(tokenizer_dir)
    end = np.array([SEPARATOR], dtype="<u4").tobytes()

    @F.pandas_udf(PIECES)
    def cut(texts: pd.Series) -> pd.Series:
        encode, found = word_encoder(folder), []
        for text in texts:
            ids = encode(text) + end
            found.append([{"length": len(part) // 4, "ids_crc32": crc32(part)} for part in
                          (ids[i:i + 4 * WINDOW] for i in range(0, len(ids), 4 * WINDOW))])
        return pd.Series(found)

    pieces = stored(docs.select("doc_id", F.posexplode(cut(text_or_empty())).alias("piece", "p"))
                        .select("doc_id", "piece", "p.*"), "best-fit-pieces")
    # The hash lets the sort split a length that very many pieces have.
    ranked = assign_keys(pieces.withColumn("tie", F.xxhash64("doc_id", "piece")),
                         ["length", "tie", "doc_id", "piece"], 0, id_col="rank")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed = best_fit(counts)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(ranks: pd.Series) -> pd.DataFrame:
        ranks = ranks.to_numpy()
        rank, length, together, sequence, offset = placed[
            np.searchsorted(placed[:, 0], ranks, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (ranks - rank) // together,
                             "offset": offset + (ranks - rank) % together * length})

    return (ranked.withColumn("at", place("rank"))
                  .select("doc_id", "piece", (F.col("piece") * F.lit(WINDOW).cast("bigint")).alias("start"),
                          F.col("length").cast("bigint").alias("length"), "ids_crc32", "at.*"))


def tightly_packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into as few sequences as best fit finds."""
    return pack_best_fit(corpus_table(spark, base_dir, "documents"))
