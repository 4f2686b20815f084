"""Grouping of spelling variants: words that differ by one letter.

A misspelling usually lies one edit from a word that is much more frequent.
Comparing every word with every other would grow with the square of the
vocabulary, so words are blocked first: by length, together with the next
longer words, and by a half that both must share, because one edit leaves
either the first or the last half of a word alone.

Within a block, the product of the matrix of letter counts with itself gives
the squared distance of every two words.  One inserted or deleted letter makes
it 1, a replaced one 2; only pairs at most two apart have their letters
compared.  Blocks with very many words are cut into a grid of smaller ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST, LEAST_SEEN = 7, 2
# How many times as frequent a word must be to count as the right form.
RATIO = 10
# Words of one block that are compared in one task, and letters in one task.
MOST_TOGETHER, TASK_LETTERS = 8_192, 1_000_000
ROWS = 256
# Distinct words counted before they are passed on.
COUNTED = 100_000
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def count_words(docs: DataFrame) -> DataFrame:
    """How often (n) each word of at least 7 letters occurs in all texts, where it
    occurs at least twice.

    A word is a maximal run of letters from A to Z and from U+00C0 to U+00FF; only
    A to Z are lower-cased.  Each task sums its counts before the shuffle.
    """
    runs = re.compile(f"[{LETTERS}]{{{SHORTEST},}}")

    def lowered(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.translate(LOWER) for w in seen], pa.string()),
                                           pa.array(seen.values(), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(runs.findall(text.as_py() or ""))
                if len(seen) >= COUNTED:
                    yield lowered(seen)
                    seen.clear()
        yield lowered(seen)

    return (docs.select("text").mapInArrow(counted, "word string, n bigint")
                .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_SEEN))


def near_pairs(words: list[str], keys: np.ndarray, cells: np.ndarray, length: int,
               last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words with equal keys that are one edit apart.

    ``words`` are sorted by key and have ``length`` letters or one more.  They
    share their first ``length // 2`` letters or, with ``last``, the rest;
    pairs that share both are left to the first.  Pairs of two longer words
    belong to another block.  ``cells`` is 0, or tells the two sides of a grid
    cell apart, where only words of different sides are paired.
    """
    letters = (np.array([w.encode("latin-1") for w in words], dtype=f"S{length + 1}")
               .view(np.uint8).reshape(len(words), length + 1))
    longer = letters[:, length] > 0
    ends = np.searchsorted(keys, keys, side="right")
    half, found = length // 2, []
    for start in range(0, len(words), ROWS):
        stop = min(start + ROWS, len(words))
        one = letter_counts(letters[start:stop])
        for other in range(start, ends[stop - 1], ROWS):
            until = min(other + ROWS, ends[stop - 1])
            two = letter_counts(letters[other:until])
            apart = (one ** 2).sum(1)[:, None] + (two ** 2).sum(1) - 2 * one @ two.T
            a, b = np.nonzero(apart <= 2)
            a, b = a + start, b + other
            held = ((a < b) & (keys[a] == keys[b]) & ~(longer[a] & longer[b])
                    & ((cells[a] == 0) | (cells[a] != cells[b])))
            found.append((a[held], b[held]))
    a, b = (np.concatenate(x) for x in zip(*found))
    swap = longer[a]
    short, long = letters[np.where(swap, b, a), :length], letters[np.where(swap, a, b)]
    same = short == long[:, :length]
    replaced = ~(longer[a] | longer[b]) & (same.sum(1) == length - 1)
    before = np.cumprod(same, axis=1).sum(1)
    after = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    near = replaced | ((longer[a] | longer[b]) & (before + after >= length))
    if last:
        near &= before < half
    return a[near], b[near]


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word, with letters merged into 32 columns.

    Merging can only bring words closer, so no near pair is lost.
    """
    rows = np.repeat(np.arange(len(letters)), letters.shape[1])
    return np.bincount(rows * 32 + (letters & 31).ravel(), (letters > 0).ravel(),
                       len(letters) * 32).reshape(-1, 32).astype(np.float32)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    found = []
    for (length, last), own in rows.groupby(["length", "last"]):
        own = own.sort_values("key")
        a, b = near_pairs(own["word"].tolist(), own["key"].to_numpy(), own["side"].to_numpy(),
                          int(length), bool(last))
        words, counts = own["word"].to_numpy(), own["n"].to_numpy()
        found += [pd.DataFrame({"word": words[x], "near": words[y], "near_n": counts[y]})
                  for x, y in ((a, b), (b, a))]
    return pd.concat(found)


def near_words(counts: DataFrame) -> DataFrame:
    """Both directions of every pair of ``counts`` (word, n) that is one edit apart:
    word, near and near_n."""
    size = F.length("word")
    blocks = F.explode(F.array(*[F.struct((size - shorter).alias("length"), F.lit(last).alias("last"))
                                 for shorter in (0, 1) for last in (False, True)]))
    half = F.floor(F.col("length") / 2).cast("int")
    shared = F.when(F.col("last"), F.expr("right(word, length - length div 2)")).otherwise(
        F.substring("word", F.lit(1), half))
    keyed = (counts.select("word", "n", blocks.alias("b")).select("word", "n", "b.*")
                   .withColumn("key", F.xxhash64("length", "last", shared)))
    # A block beyond the limit becomes a grid: its words are dealt into parts, and
    # every two parts meet in a cell of their own.
    large = (keyed.groupBy("key").count().filter(F.col("count") > MOST_TOGETHER)
                  .select("key", F.ceil(F.col("count") / MOST_TOGETHER).alias("parts")))
    own, other = F.pmod(F.xxhash64("word"), F.col("parts")), F.col("other")
    dealt = (keyed.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
                  .withColumn("own", own)
                  .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
                  .withColumn("key", F.when(F.col("parts") == 1, F.col("key")).otherwise(
                      F.xxhash64("key", F.least("own", other), F.greatest("own", other))))
                  .withColumn("side", F.when(F.col("own") == other, 0).otherwise(F.col("own") + 1)))
    letters = counts.agg(F.sum(size)).first()[0] or 0
    tasks = math.ceil(4 * letters / TASK_LETTERS) + 1
    return (dealt.select("word", "n", "length", "last", "key", "side",
                         F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task"))
                 .groupBy("task").applyInPandas(_compare, "word string, near string, near_n bigint"))


def group_variants(docs: DataFrame) -> DataFrame:
    """Every word of the texts (doc_id, text) with the form it is a variant of.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other.  A word's ``form`` is its most frequent near word, the
    first in code-point order where several tie, if that one is at least 10
    times as frequent; else null.  Following forms to the last gives the
    ``root``; a word without a form is its own.  Also returned: n, n_near (near
    words) and form_n.  Null and empty texts have no words.  Repeated rows
    count again.  Other columns are ignored.
    """
    counts = stored(count_words(docs), "spelling-words")
    nearest = (near_words(counts).groupBy("word")
               .agg(F.count(F.lit(1)).alias("n_near"),
                    F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    taken = -F.col("best.n") >= RATIO * F.col("n")
    words = stored(counts.join(nearest, "word", "left")
                         .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(taken, F.col("best.near")).alias("form"),
                                 F.when(taken, -F.col("best.n")).alias("form_n")), "spelling-forms")
    # Each form is 10 times as frequent as the word before it, which bounds the steps.
    most = words.agg(F.max("n")).first()[0] or 1
    forms = words.filter("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = words.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(int(math.log(most / LEAST_SEEN + 1, RATIO))):
        roots = (roots.join(forms, "root", "left")
                      .select("word", F.coalesce("next", "root").alias("root")))
    return words.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
