"""Groups of documents that share rare words, found in a whole corpus.

A document's nearest ones are those that share its rarest shared word.  Every
document is grouped with at least one of them, however large the corpus is,
and no pairs are formed: the work grows with the number of words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import drop_stored, release_shuffles, stored
from tidewater.llm.tokens import NARROW_SPLIT, encoder

# Documents for each part of the word index, and those whose words are hashed at once.
PART_ROWS = 8_000
HASHED_ROWS = 500
# Sorting takes many times the room of a part's words, so they are sorted in so many slices.
SLICES = 4


@functools.cache
def letter_tokens(folder: str) -> tuple[np.ndarray, np.ndarray]:
    """For each token id whether it starts, and whether it ends, with a letter."""
    found = encoder(folder, split=NARROW_SPLIT)
    pieces = [found.decode_single_token_bytes(i) for i in range(found.n_vocab)]
    return (np.array([x[:1].isalpha() or x[0] > 127 for x in pieces]),
            np.array([x[-1:].isalpha() or x[-1] > 127 for x in pieces]))


@functools.cache
def _factors() -> tuple[np.ndarray, np.ndarray]:
    numbers = np.random.default_rng(7).integers(0, 2**63, (2, 1 << 16), dtype=np.uint64)
    return numbers[0], numbers[1] | np.uint64(1)


def word_hashes(folder: str, tokens: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (word hash, owner) pairs, sorted by hash.

    A word is a longest run of tokens that letters join; ``owners`` has the
    ascending number of each token's document.
    """
    starts_so, ends_so = letter_tokens(folder)
    inside = starts_so[tokens[1:]] & ends_so[tokens[:-1]] & (owners[1:] == owners[:-1])
    starts = np.flatnonzero(np.append(True, ~inside))
    places = np.arange(len(tokens)) - np.repeat(starts, np.diff(np.append(starts, len(tokens))))
    values, weights = _factors()
    words, owners = np.add.reduceat(values[tokens] * weights[places], starts).view(np.int64), owners[starts]
    order = np.argsort(words, kind="stable")
    words, owners = words[order], owners[order]
    new = np.append(True, (words[1:] != words[:-1]) | (owners[1:] != owners[:-1]))
    return words[new], owners[new]


def words_by_part(folder: str, batch: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Each part's word hashes, and the documents that have them, as arrays in bytes.

    Hashing takes many times the room of the ids, so it goes through ``batch``
    (document, rest) a few rows at a time.
    """
    bounds = np.array([(n << 64) // parts - (1 << 63) for n in range(1, parts)], dtype=np.int64)
    words, documents = [[] for _ in range(parts)], [[] for _ in range(parts)]
    for at in range(0, len(batch), HASHED_ROWS):
        rows = batch[at:at + HASHED_ROWS]
        ids = np.frombuffer(b"".join(rows["rest"]), dtype="<u4")
        if not len(ids):
            continue
        sizes = rows["rest"].str.len().to_numpy() // 4
        found, owners = word_hashes(folder, ids, np.repeat(np.arange(len(rows)), sizes))
        holders = rows["document"].to_numpy()[owners]
        for part, (start, end) in enumerate(pairwise([0, *np.searchsorted(found, bounds), len(found)])):
            words[part].append(found[start:end].tobytes())
            documents[part].append(holders[start:end].tobytes())
    return pd.DataFrame([(part, b"".join(words[part]), b"".join(documents[part]))
                         for part in range(parts) if any(words[part])], columns=["part", "words", "documents"])


def least_held(documents: np.ndarray, held: np.ndarray, words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """One column (document, held, word, other) for each document, that of its rarest word."""
    order = np.lexsort((words, held, documents))
    found = np.stack([documents, held, words, others])[:, order]
    return found[:, np.diff(found[0], prepend=found[0, :1] - 1) != 0]


def rarest_shared(words: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Each document's rarest word that another one has, with the first other one."""
    order = np.lexsort((documents, words))
    words, documents = words[order], documents[order]
    new = np.append(True, (words[1:] != words[:-1]) | (documents[1:] != documents[:-1]))
    words, documents = words[new], documents[new]
    starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    held = np.diff(np.append(starts, len(words)))
    first, held = np.repeat(starts, held), np.repeat(held, held)
    shared = np.flatnonzero(held > 1)
    other = first[shared] + (first[shared] == shared)
    return least_held(documents[shared], held[shared], words[shared], documents[other])


def rarest_shared_in_slices(words: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """What ``rarest_shared`` finds, in less memory: all that have a word are in its slice."""
    found = np.empty((4, 0), dtype=np.int64)
    for n in range(SLICES):
        own = words % SLICES == n
        if own.any():
            found = least_held(*np.hstack([found, rarest_shared(words[own], documents[own])]))
    return found


def rare_word_groups(tokens: DataFrame, rows: int, folder: str) -> DataFrame:
    """Groups of the documents in ``tokens`` (document, rest: ids as bytes).

    Returns document, home (its group) and anchor.  Documents with the same
    rarest shared word form a group.  One that is alone with its word joins
    the group of another that has the word, and has the same anchor.
    Documents that share no word are left out.
    """
    parts = rows // PART_ROWS + 1

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield words_by_part(folder, batch, parts)

    # A part's findings stay arrays, dealt by document, as there is one for most of a document's words.
    def rarest(part: pd.DataFrame) -> pd.DataFrame:
        words, documents = (np.frombuffer(b"".join(part[c]), dtype="<i8") for c in ("words", "documents"))
        found = rarest_shared_in_slices(words, documents)
        section = (found[0].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(section, kind="stable")
        cuts = np.searchsorted(section[order], np.arange(1, parts, dtype=np.uint64))
        return pd.DataFrame({"section": range(parts),
                             "found": [x.tobytes() for x in np.split(found[:, order], cuts, axis=1)]})

    def rarest_of_all(section: pd.DataFrame) -> pd.DataFrame:
        found = np.concatenate([np.frombuffer(x, dtype="<i8").reshape(4, -1) for x in section["found"]], axis=1)
        return pd.DataFrame(least_held(*found)[[0, 2, 3]].T, columns=["document", "word", "other"])

    found = (tokens.select("document", "rest").mapInPandas(index, "part int, words binary, documents binary")
                   .groupBy("part").applyInPandas(rarest, "section int, found binary")
                   .groupBy("section").applyInPandas(rarest_of_all, "document bigint, word bigint, other bigint"))
    found = stored(found, "rare-words")
    release_shuffles(tokens.sparkSession)
    alone = (found.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.min("document").alias("document"))
                  .filter("n = 1").select("document", F.lit(True).alias("alone")))
    # Another holder of a word that is nobody else's rarest has a rarer one, so this ends.
    homes = stored(found.join(alone, "document", "left")
                        .select("document", F.col("word").alias("home"),
                                F.when(F.col("alone"), F.col("other")).otherwise(F.col("document")).alias("anchor")),
                   "rare-word-homes")
    drop_stored(found)
    while True:
        nearer = homes.select(F.col("document").alias("anchor"), "home", F.col("anchor").alias("next"))
        following = stored(homes.drop("home").join(nearer, "anchor")
                                .select("document", "home", F.col("next").alias("anchor"),
                                        (F.col("next") != F.col("anchor")).alias("moved")), "rare-word-homes")
        drop_stored(homes)
        homes = following.drop("moved")
        if following.filter("moved").isEmpty():
            return homes
