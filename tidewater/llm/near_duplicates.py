"""Near-duplicate texts: a Jaccard join on runs of five words.

Texts are compared as sets of five-word runs.  Texts with equal sets are
copies and take part once.  MinHash signatures are cut into bands; texts that
agree in a band are candidates, and each band's texts are tied to the smallest
id among them instead of to each other.  Connected candidates are then
verified on their full sets.  Large groups are verified in pairs of blocks, in
separate tasks that return counts and a spanning forest, never pairs.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.tables import corpus_table, stored, text_or_empty

RUN = 5
SIMILARITY = 0.8
RECALL = 0.995
HASHES = 128
BLOCK = 512
CACHED_WORDS = 500_000
WORD = re.compile(r"\w+")
# Characters that end a word, for texts in ASCII.
SPACES = {code: " " for code in range(128) if not WORD.match(chr(code))}


def band_shape(similarity: float = SIMILARITY, recall: float = RECALL,
               hashes: int = HASHES) -> tuple[int, int]:
    """Bands and rows a band: the longest bands that still find pairs at
    ``similarity`` with a chance of ``recall``."""
    shapes = [(hashes // rows, rows) for rows in range(1, hashes + 1)]
    return max((s for s in shapes if 1 - (1 - similarity ** s[1]) ** s[0] >= recall),
               key=lambda s: s[1], default=(hashes, 1))


class WordHashes(dict[str, int]):
    """The hash of each word, computed when it is first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = xxhash.xxh64_intdigest(word)
        return self[word]


def words_of(text: str) -> list[str]:
    """The words of a text in lower case; splitting is cheaper than matching."""
    text = text.lower()
    return text.translate(SPACES).split() if text.isascii() else WORD.findall(text)


def run_hashes(text: str, cache: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word runs of a text.

    Case and punctuation don't count.  A text of fewer words is one run.
    """
    words = words_of(text)
    if not words:
        return np.zeros(0, dtype=np.uint64)
    row = np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))
    runs = np.zeros(max(1, len(row) - RUN + 1), dtype=np.uint64)
    for i in range(min(RUN, len(row))):
        runs = (runs ^ row[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


@functools.cache
def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and summands of ``count`` fixed hash functions."""
    draw = np.random.default_rng(7).integers(1, 1 << 63, size=(2, count), dtype=np.uint64)
    return draw[0] | np.uint64(1), draw[1]


def band_hashes(runs: np.ndarray, bands: int, rows: int) -> list[int]:
    """One hash for each band of the set's MinHash signature."""
    factors, summands = hash_functions(bands * rows)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
    # Few runs at a time, so that their hashes stay in the processor's cache.
    for at in range(0, len(runs), 512):
        mixed = runs[at:at + 512, None] * factors
        mixed += summands
        least = np.minimum(least, mixed.min(axis=0))
    return [xxhash.xxh64_intdigest(band.tobytes()) - (1 << 63) for band in least.reshape(bands, rows)]


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, copy_key and band hashes of every row.

    The key is equal for equal sets, and without words for equal texts.
    """
    bands, rows = band_shape()

    @F.pandas_udf("copy_key binary, bands array<bigint>")
    def signed(texts: pd.Series) -> pd.DataFrame:
        cache, found = WordHashes(), []
        for text in texts:
            if len(cache) > CACHED_WORDS:
                cache.clear()
            runs = run_hashes(text, cache)
            found.append((xxhash.xxh3_128_digest(runs.tobytes() if len(runs) else text),
                          band_hashes(runs, bands, rows) if len(runs) else []))
        return pd.DataFrame(found, columns=["copy_key", "bands"])

    return docs.select("doc_id", signed(text_or_empty()).alias("s")).select("doc_id", "s.*")


def similar_rows(sets: list[np.ndarray], left: int, same: bool) -> np.ndarray:
    """Which of the first ``left`` sets reach SIMILARITY with which of the others.

    With ``same``, all sets are compared with each other.
    """
    sizes = np.array([len(s) for s in sets])
    values, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # A run that only one text has is shared by no pair.
    shared = held[column] > 1
    place = np.cumsum(held > 1) - 1
    owner, column = owner[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    a, b = (slice(None), slice(None)) if same else (slice(0, left), slice(left, None))
    common = np.zeros((len(sizes[a]), len(sizes[b])), dtype=np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4_096):
        first, last = np.searchsorted(column, [at, at + 4_096])
        table = np.zeros((len(sets), 4_096), dtype=np.float32)
        table[owner[first:last], column[first:last] - at] = 1
        common += table[a] @ table[b].T
    union = sizes[a][:, None] + sizes[b] - common
    return common >= SIMILARITY * union - 1e-4


def _verify(rows: pa.Table) -> pa.Table:
    """Links of each text in a pair of blocks, and a smaller linked text."""
    ids, blocks = rows["doc_id"].to_numpy(), rows["block"].to_numpy()
    order = np.lexsort((ids, blocks))
    ids = ids[order]
    first, last = rows["low"][0].as_py(), rows["high"][0].as_py()
    left = int((blocks == first).sum())
    sets = [np.frombuffer(rows["runs"][n].as_buffer(), dtype="<u8") for n in order.tolist()]
    if first == last:
        linked = similar_rows(sets, left, True)
        np.fill_diagonal(linked, False)
    elif 0 < left < len(rows):
        linked = np.zeros((len(rows), len(rows)), dtype=bool)
        linked[:left, left:] = similar_rows(sets, left, False)
        linked |= linked.T
    else:
        return pa.table({"doc_id": ids[:0], "links": ids[:0], "root": ids[:0]})
    root = np.full(len(ids), -1)
    for start in np.argsort(ids, kind="stable"):
        if root[start] < 0:
            root[start], edge = start, np.array([start])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & (root < 0))
                root[edge] = start
    return pa.table({"doc_id": ids, "links": linked.sum(axis=1), "root": ids[root]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of every row of ``docs`` (doc_id, text).

    Returns doc_id, class_id (smallest doc_id of the class), links (how many
    different texts have at least 0.8 of their runs in common with this one)
    and copies (rows with the same runs, itself included).  Texts without
    words are copies only where they are equal; null counts as empty.  Rows
    with a null doc_id are left out, and rows that repeat id and text get equal results.
    Other columns are ignored.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    signed = stored(_signatures(docs), "near-signatures")
    texts = stored(signed.groupBy("copy_key").agg(F.min("doc_id").alias("text_id"),
                                                  F.count(F.lit(1)).alias("copies")), "near-texts")
    bands = (signed.join(texts.select(F.col("copy_key").alias("key"), "text_id"),
                         (F.col("copy_key") == F.col("key")) & (F.col("doc_id") == F.col("text_id")))
                   .select("doc_id", F.posexplode("bands").alias("band", "hash")))
    leaders = (bands.groupBy("band", "hash")
                    .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
                    .filter("leader < last").drop("last"))
    candidates = stored(components(bands.join(leaders, ["band", "hash"])
                                   .select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))),
                        "near-candidates")

    blocks = candidates.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = (candidates.join(blocks, "root")
                         .select(F.col("node").alias("id"), "root", "blocks",
                                 F.pmod(F.xxhash64("node"), "blocks").alias("block")))

    @F.pandas_udf("binary")
    def runs(texts_: pd.Series) -> pd.Series:
        cache = WordHashes()
        return pd.Series([run_hashes(t, cache).tobytes() for t in texts_])

    # A text meets each block once: in its own block's turn or the other's.
    paired = (docs.join(members.hint("merge"), F.col("doc_id") == F.col("id"))
                  .dropDuplicates(["doc_id"])
                  .select("doc_id", "root", "blocks", "block", runs(text_or_empty()).alias("runs"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                            F.col("blocks") - 1)))
                  .select("doc_id", F.col("root").alias("candidates"), "block", "runs",
                          F.least("block", "other").alias("low"),
                          F.greatest("block", "other").alias("high")))
    verified = stored(paired.groupBy("candidates", "low", "high")
                            .applyInArrow(_verify, "doc_id bigint, links bigint, root bigint"),
                      "near-links")
    classes = components(verified.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = (texts.join(links, F.col("text_id") == F.col("doc_id"), "left")
                  .join(classes, F.col("text_id") == F.col("node"), "left")
                  .select("copy_key", F.coalesce("root", "text_id").alias("class_id"),
                          F.coalesce("links", F.lit(0)).alias("links"), "copies"))
    return (signed.select("doc_id", "copy_key").join(found, "copy_key")
                  .select("doc_id", "class_id", "links", "copies"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, all columns kept.

    The one with the smallest doc_id stays; rows with a null id all stay.
    """
    dropped = near_duplicates(docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"))
