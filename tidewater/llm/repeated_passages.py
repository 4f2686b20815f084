"""Removal of passages that repeat anywhere in a corpus, keeping the first.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one.

One suffix array over the corpus would need all text in one place, so the
suffixes are dealt out first.  Every window of ``LENGTH`` bytes is keyed by the
smallest hash among its runs of ``RUN`` bytes; equal windows have equal keys,
and neighbouring windows mostly share theirs, so each key stands for a stretch
of text.  Stretches whose key occurs once can't repeat.  The others meet by
key.  There a suffix array gives each window its longest previous factor: the
nearest earlier positions on both sides in suffix order hold the longest match
that starts earlier.  A window that matches in full goes.

A key that very many different stretches share is too much for one task.  Its
stretches are cut into sections of a few windows, keyed by the bytes that all
windows of a section have in common, and if need be into single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table, drop_stored, release_shuffles, stored, text_or_empty

LENGTH = 100
RUN = 20
# Stretches resolved by one task, and parts a stretch is cut into where a key has more.
PER_TASK = 4_000
SECTIONS = 9
# Bytes of a text searched at once, and rows passed on together.
SLICE, ROWS = 1 << 18, 50_000
# A stretch is stored as one number: where it starts, and its length in the lower bits.
LENGTH_BITS = 9
# The least numbers of two to eight bytes.
BYTE_STEPS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)
# The short key tells texts apart that share an id, the long one any two texts.
IDS = "doc_id bigint, text_key int"
KEYED = f"{IDS}, text_hash bigint, key bigint, place bigint, again boolean"
PIECES = f"{IDS}, key bigint, start bigint, stop bigint, piece binary"
RESULT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def window_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The run of smallest hash in every window of ``LENGTH`` bytes: the hash
    and where the run starts, the first one where several tie."""
    runs, width, factor = np.frombuffer(text, dtype=np.uint8).astype(np.uint64), 1, 0x100000001B3
    powers = {1: runs}
    while 2 * width <= RUN:
        runs = runs[:-width] * np.uint64(pow(factor, width, 1 << 64)) + runs[width:]
        width *= 2
        powers[width] = runs
    rest = powers[RUN - width]
    runs = runs[:len(rest) - width] * np.uint64(pow(factor, RUN - width, 1 << 64)) + rest[width:]
    runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    runs ^= runs >> np.uint64(29)
    # The position in the lower bits lets a minimum find both.
    low = np.uint64((1 << 24) - 1)
    at = np.arange(len(runs), dtype=np.uint64)
    least, width, windows = (runs & ~low) | (at & low), 1, LENGTH - RUN + 1
    while 2 * width <= windows:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(runs) - windows + 1], least[windows - width:])
    at = at[:len(least)]
    at = (at + (((least & low) - at) & low)).astype(np.int64)
    return runs[at].astype(np.int64), at


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key, place and number of occurrences in the text of each shared anchor.

    Long texts are searched in slices; a stretch that two slices share is two.
    """
    keys, starts, ends = [], [], []
    for at in range(0, max(len(text) - LENGTH + 1, 0), SLICE):
        own, anchors = window_anchors(text[at:at + SLICE + LENGTH - 1])
        cuts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        keys.append(own[cuts])
        starts.append(cuts + at)
        ends.append(np.r_[cuts[1:], len(own)] + at + LENGTH - 1)
    if not keys:
        return (np.zeros(0, dtype=np.int64),) * 3
    key, start, end = map(np.concatenate, (keys, starts, ends))
    _, which, counts = np.unique(key, return_inverse=True, return_counts=True)
    return key, start << LENGTH_BITS | end - start, counts[which]


def nearest_earlier(order: np.ndarray) -> np.ndarray:
    """For each place in ``order``, the nearest place before it with a smaller number, or -1."""
    near, numbers = np.arange(-1, len(order) - 1), np.r_[order, -1]
    left = np.flatnonzero(numbers[near] > order)
    while len(left):
        # All that lies between a place and its candidate is larger than both.
        near[left] = near[near[left]]
        left = left[numbers[near[left]] > order[left]]
    return near


def previous_factors(texts: list[bytes]) -> list[np.ndarray]:
    """For each window of each text, the longest match that starts earlier.

    The texts come in corpus order.  Suffixes are cut at ``LENGTH`` bytes, and so
    are the matches; equal ones are sorted in text order.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    windows = sizes - LENGTH + 1
    starts = np.arange(windows.sum()) + np.repeat(np.cumsum(sizes - windows) - sizes + windows, windows)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts]
    order = np.argsort(suffixes.view(f"S{LENGTH}").ravel(), kind="stable")
    # The number that each eight bytes make, the first byte highest, finds where matches end.
    numbers = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(">u8").ravel().astype(np.uint64)
    steps = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    factors = np.zeros(len(order), dtype=np.int64)
    for way in (order, order[::-1]):
        near = nearest_earlier(way)
        own, earlier = way[near >= 0], way[near[near >= 0]]
        for step in steps:
            apart = numbers[starts[own] + step] ^ numbers[starts[earlier] + step]
            ends = apart > 0
            match = step + 7 - np.searchsorted(BYTE_STEPS, apart[ends], side="right")
            factors[own[ends]] = np.maximum(factors[own[ends]], match)
            own, earlier = own[~ends], earlier[~ends]
        factors[own] = LENGTH
    return np.split(factors, np.cumsum(windows)[:-1])


def _resolve(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans to remove from the first occurrences of stretches.

    Equal windows have equal keys, so a stretch alone with its key has none.
    """
    rows = rows[rows["key"].duplicated(keep=False)].sort_values(["doc_id", "text_key", "start"])
    found = []
    if len(rows):
        for row, factors in zip(rows.itertuples(index=False), previous_factors(rows["piece"].tolist())):
            again = factors >= LENGTH
            if again.any():
                edges = np.flatnonzero(np.diff(np.r_[False, again, False].astype(np.int8)))
                found += [(row.doc_id, row.text_key, row.start + a, row.start + b + LENGTH - 1)
                          for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
    return pd.DataFrame(found, columns=["doc_id", "text_key", "start", "stop"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows KEYED of each text; a few texts are held at a time."""
    names, found, rows = [c.split()[0] for c in KEYED.split(", ")], [], 0

    def joined() -> pa.RecordBatch:
        *ids, key, place, times = zip(*found)
        ids = [np.repeat(np.array(x, dtype=kind), list(map(len, key)))
               for x, kind in zip(ids, (np.int64, np.int32, np.int64))]
        key, place, times = map(np.concatenate, (key, place, times))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (*ids, key, place, times > 1)], names)

    for batch in batches:
        for *ids, text in zip(*(batch[c] for c in ("doc_id", "text_key", "text_hash", "text"))):
            own = stretches(text.as_py().encode())
            found.append((*(x.as_py() for x in ids), *own))
            rows += len(own[0])
            if rows >= ROWS:
                yield joined()
                found, rows = [], 0
    if found:
        yield joined()


def _piece_rows(found: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int32()), ("key", pa.int64()),
                        ("start", pa.int64()), ("stop", pa.int64()), ("piece", pa.binary())])
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*found), schema)], schema=schema)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows PIECES: the bytes of each text's stretches."""
    found = []
    for batch in batches:
        for doc_id, text_key, packed, places in zip(*(batch[c] for c in ("doc_id", "text_key", "packed", "places"))):
            data, ids = unpacked(packed.as_py()), (doc_id.as_py(), text_key.as_py())
            for p in places.as_py():
                start = p["place"] >> LENGTH_BITS
                stop = start + (p["place"] & (1 << LENGTH_BITS) - 1)
                found.append((*ids, p["key"], start, stop, data[start:stop]))
            if len(found) >= ROWS:
                yield _piece_rows(found)
                found = []
    if found:
        yield _piece_rows(found)


def sections(piece: bytes, width: int) -> Iterator[tuple[int, int, int]]:
    """Key, start and stop of the sections of a stretch, each of up to ``width`` windows.

    Windows are told apart by where their anchor lies in them, so equal ones fall
    in sections with the same bytes in common, which make the key.
    """
    anchor, last = int(window_anchors(piece[:LENGTH])[1][0]), len(piece) - LENGTH
    for number in range(anchor // width, -1 - (last - anchor) // width - 1, -1):
        # The windows that start from ``low`` to ``high`` have their anchor equally far in.
        high = anchor - number * width
        low = high - width + 1
        if high >= 0 and low <= last:
            common = number.to_bytes(1, "big", signed=True) + piece[high:low + LENGTH]
            key = int.from_bytes(hashlib.blake2b(common, digest_size=8).digest(), "big", signed=True)
            yield key, max(low, 0), min(high, last) + LENGTH


def _sections(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc_id, text_key, key, at + start, at + stop, piece[start:stop])
                     for doc_id, text_key, at, piece in zip(
                         *(batch[c].to_pylist() for c in ("doc_id", "text_key", "start", "piece")))
                     for key, start, stop in sections(piece, width)]
            if found:
                yield _piece_rows(found)
    return cut


def _packed(texts: pa.Array) -> pa.Array:
    """Compressed texts: they are shuffled twice."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array((pack(text.as_py().encode()) for text in texts), pa.binary())


def unpacked(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    found = []
    for text, own in zip(texts, spans):
        data, kept, removed, count, at = unpacked(text), hashlib.sha256(), 0, 0, -1
        for start, stop in sorted((s["start"], s["stop"]) for s in (own if own is not None else [])):
            if start > at:
                kept.update(data[max(at, 0):start])
                count, removed, at = count + 1, removed + stop - start, stop
            elif stop > at:
                removed, at = removed + stop - at, stop
        kept.update(data[max(at, 0):])
        found.append((len(data), removed, count, kept.hexdigest()))
    return pd.DataFrame(found, columns=[c.split()[0] for c in RESULT.split(", ")])


def _repeated_spans(pieces: DataFrame) -> DataFrame:
    """Spans whose windows all start earlier too, among stored rows PIECES, which are deleted."""
    spark, ids, found, width = pieces.sparkSession, ["doc_id", "text_key"], [], LENGTH - RUN + 1
    while pieces:
        # Copies of a whole stretch are combined before the shuffle.
        origins = stored(pieces.groupBy("key", "piece_key", "piece")
                               .agg(F.min(F.struct("doc_id", "text_key", "start")).alias("o"))
                               .select("key", "piece_key", "piece", "o.*"), "passage-origins", "zstd")
        release_shuffles(spark)
        origin = origins.select("key", "piece_key", F.struct(*ids, "start").alias("origin"))
        wholly = (pieces.select(*ids, "key", "start", "stop", "piece_key")
                        .join(origin, ["key", "piece_key"])
                        .filter(F.struct(*ids, "start") != F.col("origin")).select(*ids, "start", "stop"))
        found.append(stored(wholly, "passage-copies", "zstd"))
        drop_stored(pieces)
        release_shuffles(spark)
        crowded = stored(origins.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
                                .filter(F.col("n") > PER_TASK).select("key"), "passage-crowded")
        split = not crowded.isEmpty()
        apart = origins.join(crowded, "key", "left_anti") if split else origins
        tasks = origins.count() // PER_TASK + 1
        found.append(stored(apart.select(*ids, "key", "start", "piece")
                                 .withColumn("task", F.pmod(F.xxhash64("key"), F.lit(tasks)))
                                 .groupBy("task").applyInPandas(_resolve, f"{IDS}, start bigint, stop bigint"),
                            "passage-spans", "zstd"))
        width = -(-width // SECTIONS)
        pieces = stored(origins.join(crowded, "key").mapInArrow(_sections(width), PIECES)
                               .withColumn("piece_key", F.xxhash64("piece")),
                        "passage-sections", "zstd") if split else None
        drop_stored(origins)
        release_shuffles(spark)
    return reduce(DataFrame.union, found)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document (doc_id, text) without repeated passages.

    Returns doc_id, n_bytes (UTF-8), n_removed, n_spans (maximal removed runs)
    and kept_sha256 (of the remaining bytes).  A null text is empty; texts
    under ``LENGTH`` bytes stay whole.  Rows that repeat id and text are one
    document and get equal results.  A null id comes before all others.  Other
    columns are ignored.
    """
    pack, measure = F.arrow_udf(_packed, "binary"), F.pandas_udf(_without, RESULT)
    ids = ["doc_id", "text_key"]
    first = F.lit(-(1 << 63)).cast("bigint")
    texts = (docs.select(F.coalesce("doc_id", first).alias("doc_id"), text_or_empty().alias("text"))
                 .withColumn("text_key", F.hash("text")))
    packed = texts.select(*ids, pack("text").alias("packed"))
    keyed = stored(texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_keyed, KEYED),
                   "passage-keys", "zstd")
    # Copies of a whole text go as a whole; only their first one is searched.
    digests = stored(texts.select(*ids, F.octet_length("text").alias("size"),
                                  F.sha2("text", 256).alias("digest")).distinct(), "passage-texts")
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = (digests.join(first_ids, "digest").filter("doc_id > first_id")
                     .select(*ids, "size"))
    again = stored(keyed.groupBy("key").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"),
                                            F.max("again").alias("again"))
                        .filter("low < high or again").select("key"), "passage-repeated", "zstd")
    release_shuffles(docs.sparkSession)
    places = stored(keyed.select(*ids, "key", "place").join(again, "key").groupBy(*ids)
                         .agg(F.collect_set(F.struct("place", "key")).alias("places"))
                         .join(copies.select(*ids, F.lit(True).alias("copied")), ids, "left")
                         .filter("copied is null").drop("copied"), "passage-places", "zstd")
    drop_stored(keyed)
    release_shuffles(docs.sparkSession)
    pieces = stored(packed.join(places.hint("merge"), ids).dropDuplicates(ids)
                          .mapInArrow(_pieces, PIECES).withColumn("piece_key", F.xxhash64("piece")),
                    "passage-pieces", "zstd")
    drop_stored(places)
    release_shuffles(docs.sparkSession)
    whole_texts = (copies.filter(F.col("size") >= LENGTH)
                         .select(*ids, F.lit(0).cast("bigint"), F.col("size").cast("bigint")))
    spans = stored(_repeated_spans(pieces).union(whole_texts).groupBy(*ids)
                   .agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "passage-removed", "zstd")
    release_shuffles(docs.sparkSession)
    return (packed.join(spans.hint("merge"), ids, "left")
                  .select(F.nullif("doc_id", first).alias("doc_id"),
                          measure("packed", "spans").alias("r")).select("doc_id", "r.*"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document measured without passages that an earlier one has."""
    return remove_repeats(corpus_table(spark, base_dir, "documents"))
