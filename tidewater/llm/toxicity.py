"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents carry labels, so training words are labelled by what sets toxic
documents apart: a word counts as toxic when it stands in a toxic document and
it, or one of its beginnings, is many times as frequent in toxic documents as
in clean ones.  The field then learns weights for words and their beginnings,
which also cover unseen endings, and how toxic words follow each other.

Forward and backward messages give each word's probability of being toxic.
A message loses its influence within a few words, so they are computed in a
window around every word that could matter: those that may reach
``LEAST_MARGINAL``, and the most suspicious word of each document.  The
document's score is its highest word probability; words above one half are
the offending spans.

The model is fitted on the Spark driver on at most ``MAX_LABELLED`` labelled
documents of each class, chosen by a hash of their id.  Everything else covers
all documents and whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table

MAX_LABELLED = 2_000
THRESHOLD = 0.7
WORD = re.compile(r"\w+")
BEGINNINGS = (3, 4, 5, 6)
# A feature marks toxic words from this ratio of its shares in toxic and clean documents.
MARKER_RATIO = 20
WINDOW = 8
LEAST_MARGINAL = 0.01
STEPS = 60
# Besides windows with toxic or similar words, every so manieth window is learned from.
CLEAN_STRIDE = 24
# Emission of the positions before and after a text, which count as clean words.
EDGE = -20.0
CACHED_WORDS = 500_000
VERDICT = "score double, spans array<struct<start:int,end:int>>"


@dataclass
class Field:
    """Feature weights, their constant and transition weights [from, to]."""

    weights: dict[str, float]
    constant: float
    moves: np.ndarray

    def emission(self, word: str) -> float:
        return self.constant + sum(self.weights.get(f, 0.0) for f in word_features(word))


def word_features(word: str) -> list[str]:
    word = word.lower()
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def forward_backward(emissions: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of the toxic state from the left (with the word itself) and
    from the right, for rows of equally long word sequences."""
    left, right = np.empty_like(emissions), np.zeros_like(emissions)
    left[:, 0] = emissions[:, 0]
    for t in range(1, emissions.shape[1]):
        before = left[:, t - 1]
        left[:, t] = (emissions[:, t] + np.logaddexp(before + moves[1, 1], moves[0, 1])
                      - np.logaddexp(before + moves[1, 0], moves[0, 0]))
    for t in range(emissions.shape[1] - 2, -1, -1):
        after = emissions[:, t + 1] + right[:, t + 1]
        right[:, t] = (np.logaddexp(after + moves[1, 1], moves[1, 0])
                       - np.logaddexp(after + moves[0, 1], moves[0, 0]))
    return left, right


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def without_near_copies(texts: list[list[str]]) -> list[int]:
    """Positions of the texts to learn from: one of each group of near copies.

    Words that only near copies share would otherwise look like markers.  Near
    copies have most runs of five words in common, so also some of the eight
    with the smallest hashes.
    """
    seen: set[int] = set()
    kept = []
    for i, words in enumerate(texts):
        runs = {crc32(" ".join(words[n:n + 5]).encode()) for n in range(max(1, len(words) - 4))}
        least = sorted(runs)[:8]
        if seen.isdisjoint(least):
            kept.append(i)
        seen.update(least)
    return kept


def label_words(texts: list[list[str]], toxic: np.ndarray) -> dict[str, bool]:
    """Which words of toxic documents count as toxic.

    Candidates are taken by the number of toxic documents that hold them.  A
    harmless word may happen to stand beside toxic ones only, so a candidate
    must either be overwhelmingly frequent in toxic documents, or tell apart
    those that no marker before it explains.
    """
    features = {w: word_features(w) for words in texts for w in words}
    held = {True: Counter(), False: Counter()}
    documents: dict[str, list[int]] = {}
    for i, words in enumerate(texts):
        own = {f for w in set(words) for f in features[w]}
        held[bool(toxic[i])].update(own)
        if toxic[i]:
            for f in own:
                documents.setdefault(f, []).append(i)
    clean_docs, toxic_docs = max(1, (~toxic).sum()), max(1, toxic.sum())

    def ratio(toxic_held: int, f: str) -> float:
        return toxic_held / toxic_docs * clean_docs / (held[False][f] + 0.5)

    telling = [f for f, n in held[True].items() if n >= 3 and ratio(n, f) >= MARKER_RATIO]
    markers, explained = set(), set()
    # Of equally frequent features the most specific comes first.
    for f in sorted(telling, key=lambda f: (held[False][f] - held[True][f], -len(f), f)):
        unexplained = len(set(documents[f]) - explained)
        if ratio(unexplained, f) >= MARKER_RATIO or ratio(held[True][f], f) >= 10 * MARKER_RATIO:
            markers.add(f)
            explained.update(documents[f])
    return {w: any(f in markers for f in own) for w, own in features.items()}


def fit_field(texts: list[str], toxic: np.ndarray, steps: int = STEPS) -> Field:
    """Fit the field on labelled documents by gradient ascent (Adam)."""
    toxic = np.asarray(toxic, dtype=bool)
    words = [WORD.findall(t) for t in texts]
    single = without_near_copies(words)
    words, toxic = [words[i] for i in single], toxic[single]
    is_marker = label_words(words, toxic)
    ids = {w: i + 1 for i, w in enumerate(is_marker)}
    if not ids:
        return Field({}, -5.0, np.zeros((2, 2)))
    # One long row of words with edges (0) between documents.
    row = np.concatenate([np.r_[np.zeros(WINDOW, int), [ids[w] for w in own]].astype(int)
                          for own in words] + [np.zeros(WINDOW, int)])
    labels = np.concatenate([np.r_[np.zeros(WINDOW, bool), [is_marker[w] and t for w in own]]
                             for own, t in zip(words, toxic)] + [np.zeros(WINDOW, bool)]).astype(bool)
    size = 2 * WINDOW + 1
    # Words that begin like toxic ones teach the field what not to flag.
    likeness = {f for w, marked in is_marker.items() if marked for f in word_features(w)}
    alike = np.array([False] + [not likeness.isdisjoint(word_features(w)) for w in ids])
    starts = np.unique(np.r_[np.flatnonzero(labels | alike[row]) // size, np.arange(0, len(row) // size, CLEAN_STRIDE)])
    at = starts[starts < len(row) // size][:, None] * size + np.arange(size)
    row, labels = row[at], labels[at].astype(float)

    counts = Counter(f for w in ids for f in word_features(w))
    kept = {f: i for i, f in enumerate(f for f, n in counts.items() if n > 1 or f in ids)}
    pairs = np.array([(i, kept[f]) for w, i in ids.items() for f in word_features(w) if f in kept])
    if not len(pairs):
        pairs = np.zeros((0, 2), dtype=int)
    flat = np.zeros(len(kept) + 5)
    flat[-5] = -3.0
    mean, spread = np.zeros_like(flat), np.zeros_like(flat)
    for step in range(1, steps + 1):
        moves = flat[-4:].reshape(2, 2)
        of_word = flat[-5] + np.bincount(pairs[:, 0], flat[pairs[:, 1]], len(ids) + 1)
        of_word[0] = EDGE
        emissions = of_word[row]
        left, right = forward_backward(emissions, moves)
        error = labels - _sigmoid(left + right)
        error[row == 0] = 0
        by_word = np.bincount(row.ravel(), error.ravel(), len(ids) + 1)
        slope = np.r_[np.bincount(pairs[:, 1], by_word[pairs[:, 0]], len(kept)), error.sum(),
                      _move_errors(left, right, emissions, labels, moves)]
        slope = slope - 0.05 * flat * np.r_[np.ones(len(kept)), 0, np.ones(4)]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        flat += 0.15 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
    weights = {f: float(flat[i]) for f, i in kept.items() if abs(flat[i]) > 0.5}
    return Field(weights, float(flat[-5]), flat[-4:].reshape(2, 2).copy())


def _move_errors(left: np.ndarray, right: np.ndarray, emissions: np.ndarray,
                 labels: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Seen minus expected counts of the four transitions."""
    after = (emissions + right)[:, 1:]
    scores = np.stack([moves[i, j] + i * left[:, :-1] + j * after for i in (0, 1) for j in (0, 1)])
    expected = np.exp(scores - np.logaddexp.reduce(scores, axis=0)).sum(axis=(1, 2))
    seen = np.bincount((2 * labels[:, :-1] + labels[:, 1:]).astype(int).ravel(), minlength=4)
    return seen - expected


def score_texts(field: Field, texts: list[str], cache: dict[str, float]) -> list[tuple]:
    """Score and offending spans of each text."""
    words = [WORD.findall(t) for t in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    if len(cache) > CACHED_WORDS:
        cache.clear()
    for word in {w for own in words for w in own}.difference(cache):
        cache[word] = field.emission(word)
    starts = np.cumsum(np.r_[WINDOW, sizes + WINDOW])
    row = np.full(starts[-1], EDGE)
    score, toxic = np.zeros(len(texts)), {}
    # No neighbours can lift a word by more than the two widest moves.
    lift = max(0.0, field.moves[1, 1] - field.moves[1, 0]) + max(
        0.0, field.moves[1, 1] - field.moves[0, 1]) + max(0.0, field.moves[0, 1] - field.moves[0, 0])
    least = np.log(LEAST_MARGINAL) - lift
    centres, owners = [], []
    for i, own in enumerate(words):
        if own:
            part = row[starts[i]:starts[i] + sizes[i]]
            part[:] = np.fromiter(map(cache.__getitem__, own), np.float64, len(own))
            at = np.union1d(np.flatnonzero(part > least), part.argmax())
            centres.append(starts[i] + at)
            owners.append(np.full(len(at), i))
    if centres:
        centres, owners = np.concatenate(centres), np.concatenate(owners)
        for cut in range(0, len(centres), 50_000):
            centre, owner = centres[cut:cut + 50_000], owners[cut:cut + 50_000]
            left, right = forward_backward(row[centre[:, None] + np.arange(-WINDOW, WINDOW + 1)],
                                           field.moves)
            chance = _sigmoid(left[:, WINDOW] + right[:, WINDOW])
            np.maximum.at(score, owner, chance)
            for i, position in zip(owner[chance > 0.5], centre[chance > 0.5]):
                toxic.setdefault(i, set()).add(position - starts[i])
    return [(float(score[i]), [(m.start(), m.end()) for n, m in enumerate(WORD.finditer(text))
                               if n in toxic[i]] if i in toxic else [])
            for i, text in enumerate(texts)]


def held_out(doc_id: Column) -> Column:
    """The third of all ids whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_on_labels(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Field:
    """Fit on up to ``most`` toxic and ``most`` clean documents that are not held out."""
    usable = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [usable.filter(F.col("toxic") == c).select("doc_id", "toxic").orderBy(*order).limit(most)
              for c in (0, 1)]
    sample = (docs.filter("text is not null").select("doc_id", "text")
                  .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
                  .orderBy(*order).limit(2 * most).select("text", "toxic").collect())
    return fit_field([r["text"] for r in sample], np.array([r["toxic"] for r in sample], dtype=bool))


def toxicity(field: Field, text: Column) -> Column:
    """Struct column with the score and spans (character offsets) of a text."""

    @F.pandas_udf(VERDICT)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cache: dict[str, float] = {}
        for batch in batches:
            texts = batch.tolist()
            # Some hundred texts at a time, so that long ones don't pile up.
            rows = [r for i in range(0, len(texts), 500)
                    for r in score_texts(field, texts[i:i + 500], cache)]
            yield pd.DataFrame({"score": [r[0] for r in rows],
                                "spans": [[{"start": a, "end": b} for a, b in r[1]] for r in rows]})

    return scored(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, field: Field, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score, predicted and spans of every document.

    A text without words, empty or null, scores 0.  Repeated rows are scored
    alike.  Columns other than doc_id and text are ignored.
    """
    return (docs.select("doc_id", toxicity(field, F.col("text")).alias("v"))
                .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        "v.score", (F.col("v.score") >= threshold).cast("int").alias("predicted"),
                        "v.spans"))


def without_toxic(docs: DataFrame, field: Field, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, all columns kept."""
    return docs.filter(toxicity(field, F.col("text"))["score"] < threshold)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = corpus_table(spark, base_dir, "documents")
    field = train_on_labels(docs, corpus_table(spark, base_dir, "labels"))
    return score_documents(docs, field)
