"""Packing documents into training sequences with related neighbours.

Every document becomes token ids and a closing separator.  Whole windows are
cut from long documents at once; what remains of each is packed.  The whole
corpus is searched for the documents that share each one's rarest word, and
those are packed together.  What room they leave is filled from their shard:
groups lie in the order of the rarest terms that many documents share, and a
shard is a stretch of that order which separates no document from its nearest.
Each shard gets an inverted index scored by BM25.  A seed's rarest tokens are
looked up there, and its best unused neighbours fill the seed's window, each
with its own group; copies of a document stay in different windows.
The last neighbour is cut where the window is full; its rest becomes the next
seed.  The few tokens left at the end of a shard form sequences whose lengths
are powers of two, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.rare_words import rare_word_groups
from tidewater.llm.tables import corpus_table, release_shuffles, stored, text_or_empty
from tidewater.llm.tokens import ids_of_texts, vocabulary_folder

WINDOW = 1_024
SEPARATOR = 0
SHARD_ROWS = 1_500
# Documents that must share a term before shards are formed around it.
SHARED_BY = SHARD_ROWS // 4
KEY_TERMS, NO_TERM = 3, 0xFFFF
QUERY_TERMS = 12
# BM25's saturation of repeated terms and its correction for length.
K1, B = 1.2, 0.75
TOKENIZED = "doc_tokens bigint, whole array<bigint>, rest binary, terms binary"
PIECE = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
         "sequence_id bigint, offset bigint")


def distinct(tokens: np.ndarray) -> np.ndarray:
    """Ascending; for short lists much faster than hashing them."""
    tokens = np.sort(tokens)
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = tokens[1:] != tokens[:-1]
    return tokens[new]


class NeighbourIndex:
    """An inverted index over token lists; hands out each list until removed.

    ``documents`` has the number of each list's document.  A term counts once
    for a document, however many copies of it there are.
    """

    def __init__(self, lists: list[np.ndarray], documents: np.ndarray):
        sizes = np.array([len(x) for x in lists])
        owner = np.repeat(np.arange(len(lists)), sizes)
        terms = np.concatenate(lists).astype(np.int64)
        pairs, counts = np.unique(terms * len(lists) + owner, return_counts=True)
        self.owners = pairs % len(lists)
        terms, self.starts, listed = np.unique(pairs // len(lists), return_index=True,
                                               return_counts=True)
        self.ends = self.starts + listed
        at = np.repeat(np.arange(len(terms)), listed)
        different = np.unique(at * len(lists) + documents[self.owners])
        held = np.bincount(different // len(lists), minlength=len(terms))
        self.rarity = np.log1p((len(np.unique(documents)) - held + 0.5) / (held + 0.5))
        norm = K1 * (1 - B + B * sizes / max(1.0, sizes.mean()))
        self.weights = (self.rarity[at] * counts * (K1 + 1)
                        / (counts + norm[self.owners]))
        self.terms, self.held, self.unused = terms, held, np.ones(len(lists), dtype=bool)

    def neighbours(self, tokens: np.ndarray) -> np.ndarray:
        """Unused lists that share one of the rarest of ``tokens``, best first."""
        at = np.searchsorted(self.terms, distinct(tokens))
        at = at[self.held[at] > 1]
        at = at[np.argsort(-self.rarity[at], kind="stable")[:QUERY_TERMS]]
        if not len(at):
            return at
        score = np.bincount(np.concatenate([self.owners[self.starts[i]:self.ends[i]] for i in at]),
                            np.concatenate([self.weights[self.starts[i]:self.ends[i]] for i in at]),
                            len(self.unused)) * self.unused
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def fill_windows(lists: list[np.ndarray], documents: np.ndarray, homes: np.ndarray,
                 window: int = WINDOW) -> Iterator[list[tuple]]:
    """Sequences of (list number, start, end) pieces, each exactly full.

    ``documents`` has the number of each list's document, ``homes`` that of its
    group; lists of a group follow each other.  A list's group comes before the
    other neighbours.  Copies of one
    document never share a window, so one is short where only copies of its
    own documents are left.
    """
    index, following = NeighbourIndex(lists, documents), 0
    seed, start = None, 0

    def group(member: int) -> range:
        return range(np.searchsorted(homes, homes[member]), np.searchsorted(homes, homes[member], side="right"))

    while True:
        while following < len(lists) and not index.unused[following]:
            following += 1
        if seed is None:
            if following == len(lists):
                return
            seed, start = following, 0
            index.unused[seed] = False
        pieces, room = [(seed, start, len(lists[seed]))], window - len(lists[seed]) + start
        held = {documents[seed]}
        waiting = chain(group(seed), index.neighbours(lists[seed][start:]), range(following, len(lists)))
        home, seed = homes[seed], None
        while room:
            nearest = next((int(i) for i in waiting
                            if index.unused[i] and documents[i] not in held), None)
            if nearest is None:
                break
            index.unused[nearest] = False
            held.add(documents[nearest])
            taken = min(room, len(lists[nearest]))
            pieces.append((nearest, 0, taken))
            room -= taken
            if taken < len(lists[nearest]):
                seed, start = nearest, taken
            elif homes[nearest] != home:
                home, waiting = homes[nearest], chain(group(nearest), waiting)
        yield pieces


def split_last(pieces: list[tuple], window: int = WINDOW) -> Iterator[list[tuple]]:
    """A sequence as it is when full, else as sequences of power-of-two lengths."""
    left = sum(end - start for _, start, end in pieces)
    pieces = pieces[::-1]
    while left:
        room = window if left == window else 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            number, start, end = pieces.pop()
            cut = min(end, start + room)
            part.append((number, start, cut))
            room -= cut - start
            if cut < end:
                pieces.append((number, cut, end))
        yield part


def _pack_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place").reset_index(drop=True)
    lists = [np.frombuffer(x, dtype="<u4") for x in rows["rest"]]
    ids = [None if pd.isna(x) else int(x) for x in rows["doc_id"]]
    sizes = rows["doc_tokens"].tolist()
    found, sequence = [], int(key[0]) << 32
    for doc_id, total, whole in zip(ids, sizes, rows["whole"]):
        for n, check in enumerate(whole):
            found.append((doc_id, n * WINDOW, WINDOW, int(check), total, sequence, 0))
            sequence += 1
    filled = [i for i, x in enumerate(lists) if len(x)]
    if filled:
        # Rows without an id are documents of their own.
        numbers = {}
        documents = np.array([numbers.setdefault((ids[i], i if ids[i] is None else 0), len(numbers))
                              for i in filled])
        homes = rows["home"].to_numpy()[filled]
        homes = np.cumsum(np.append(0, homes[1:] != homes[:-1]))
        for pieces in fill_windows([lists[i] for i in filled], documents, homes):
            for part in split_last(pieces):
                offset = 0
                for number, start, end in part:
                    i = filled[number]
                    found.append((ids[i], sizes[i] - len(lists[i]) + start, end - start,
                                  crc32(lists[i][start:end].tobytes()), sizes[i], sequence, offset))
                    offset += end - start
                sequence += 1
    return pd.DataFrame(found, columns=[c.split()[0] for c in PIECE.split(", ")]).astype(
        {"doc_id": "Int64"})


def document_ids(folder: str, texts: pd.Series) -> Iterator[np.ndarray]:
    for ids in ids_of_texts(folder, texts):
        yield np.append(ids, SEPARATOR).astype("<u4")


def likeness(terms: np.ndarray, places: np.ndarray, tie: int) -> int:
    """A number that is close for sets of terms with the same rarest ones.

    ``places`` has each term's place by rarity.  ``tie`` (16 bits) spreads
    documents that agree in all terms of the key.
    """
    rarest = np.sort(places[terms])[:KEY_TERMS].tolist()
    key = 0
    for place in rarest + [NO_TERM] * (KEY_TERMS - len(rarest)):
        key = key << 16 | place
    return (key << 16 | int(tie)) >> 1


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        held += np.bincount(np.frombuffer(b"".join(batch["terms"]), dtype="<u2"), minlength=1 << 16)
    found = np.flatnonzero(held)
    yield pd.DataFrame({"term": found, "held": held[found]})


def places_by_rarity(tokens: DataFrame) -> np.ndarray:
    """Each term's place among those that enough documents share, the rarest first."""
    held = (tokens.select("terms").mapInPandas(_count_terms, "term int, held bigint")
                  .groupBy("term").agg(F.sum("held").alias("held")).filter(F.col("held") >= SHARED_BY)
                  .toPandas().sort_values(["held", "term"]))
    places = np.full(1 << 16, NO_TERM)
    places[held["term"].to_numpy(dtype=np.int64)] = np.arange(len(held))
    return places


def deal_groups(keys: DataFrame, rows: int) -> DataFrame:
    """The shard of each row, with its home and its place in the order of all rows.

    ``keys`` has row, document, likeness, home and anchor.  Shards are of one
    size, but for the few rows by which a limit moves so that every document
    keeps another one of its group, and all that share its anchor.
    """
    size = max(1, -(-rows // (rows // SHARD_ROWS + 1)))
    together = keys.withColumn("likeness", F.min("likeness").over(Window.partitionBy("home")))
    ranges = stored(together.repartitionByRange("likeness", "home")
                            .withColumn("range", F.spark_partition_id()), "pack-ranks")
    sizes = ranges.groupBy("range").count()
    before = sizes.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    order = ["likeness", "home", "anchor", "document", "row"]
    group = Window.partitionBy("range", "likeness", "home")
    earlier = F.lag("anchor").over(group.orderBy(*order[2:]))
    first, last = F.min("anchor").over(group), F.max("anchor").over(group)
    # A limit may lie before a group, or between anchors with two of them on either side.  Rows
    # that repeat one document may also be divided, where they would overfill a shard.
    repeated = F.row_number().over(Window.partitionBy("range", "likeness", "home", "document").orderBy("row")) > size
    limit = (earlier.isNull() | repeated
             | ((earlier != first) & (earlier != F.col("anchor")) & (F.col("anchor") != last)))
    placed = stored(ranges.withColumn("limit", limit)
                          .withColumn("place", F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1)
                          .join(F.broadcast(before), "range")
                          .select("row", "home", "limit", (F.col("before") + F.col("place")).alias("place")),
                    "pack-places")
    limits = np.sort(placed.filter("limit").groupBy(F.floor(F.col("place") / size)).agg(F.min("place").alias("place"))
                           .toPandas()["place"].to_numpy(dtype=np.int64))[1:]

    @F.pandas_udf("bigint")
    def shard(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, places, side="right"))

    return placed.select("row", "home", "place", shard("place").alias("shard"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents (doc_id, text) in sequences of up to 1,024 tokens.

    Returns per piece doc_id, start (tokens of the document before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens
    (with the separator), sequence_id and offset in the sequence.  An empty or
    null text is its separator alone.  Repeated rows are packed one by one.
    Other columns are ignored.
    """
    folder = vocabulary_folder(tokenizer_dir)

    @F.pandas_udf(TOKENIZED)
    def tokenized(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for ids in document_ids(folder, texts):
            cut = len(ids) // WINDOW * WINDOW
            rows.append((len(ids), [crc32(ids[i:i + WINDOW].tobytes()) for i in range(0, cut, WINDOW)],
                         ids[cut:].tobytes(), distinct(ids[cut:].astype("<u2")).tobytes()))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in TOKENIZED.split(", ")])

    tokens = stored(docs.select("doc_id", tokenized(text_or_empty()).alias("t"))
                        .select("doc_id", F.monotonically_increasing_id().alias("row"), "t.*"), "pack-tokens")
    tokens = tokens.withColumn("document", F.coalesce("doc_id", F.xxhash64("row")))
    rows = tokens.count()
    places = places_by_rarity(tokens)

    @F.pandas_udf("bigint")
    def keys(terms: pd.Series, ties: pd.Series) -> pd.Series:
        return pd.Series([likeness(np.frombuffer(x, dtype="<u2"), places, tie)
                          for x, tie in zip(terms, ties)], dtype="int64")

    tie = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 16))
    groups = rare_word_groups(tokens, rows, folder)
    shards = deal_groups(tokens.select("row", "document", keys("terms", tie).alias("likeness"))
                               .join(groups, "document", "left")
                               .withColumns({c: F.coalesce(c, "document") for c in ("home", "anchor")}), rows)
    release_shuffles(docs.sparkSession)
    return (tokens.select("row", "doc_id", "doc_tokens", "whole", "rest").join(shards, "row").drop("row")
                  .groupBy("shard").applyInPandas(_pack_shard, PIECE))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into training sequences."""
    return pack_documents(corpus_table(spark, base_dir, "documents"))
