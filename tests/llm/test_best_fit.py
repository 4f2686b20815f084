"""Best-fit packing against the tokenizer itself and a plain best fit."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.test_corpus import ROWS, SCHEMA
from tidewater.llm.best_fit import best_fit, pack_best_fit
from tidewater.llm.tokens import word_encoder


def plain_best_fit(lengths, window):
    """Number of sequences when each length, longest first, takes the smallest gap."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting) if fitting else window
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def test_runs_pack_like_single_documents():
    rng = np.random.default_rng(1)
    for high in (9, 40, 100):
        lengths = np.minimum(rng.integers(1, high + 1, 400), 100)
        values, counts = np.unique(lengths, return_counts=True)
        placed = best_fit(dict(zip(values.tolist(), counts.tolist())), 100)
        ends = np.r_[placed[1:, 0], len(lengths)]
        used = {}
        for (rank, length, together, sequence, offset), end in zip(placed.tolist(), ends.tolist()):
            for n in range(end - rank):
                used.setdefault(sequence + n // together, []).append((offset + n % together * length, length))
        for pieces in used.values():
            pieces.sort()
            assert [a for a, _ in pieces] == [0, *np.cumsum([b for _, b in pieces])[:-1]]
            assert sum(b for _, b in pieces) <= 100
        assert sum(map(len, used.values())) == 400
        assert len(used) == plain_best_fit(lengths.tolist(), 100)


def test_word_ids_equal_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    texts = ["", " ", "It's A  TEST, isn't_it? x1y22 'S don't--stop", "ÄRGER straße ΣΑΣ é ﬁ", "a\tb c\x1cd\r\ne",
             "<|endoftext|> x<|startoftext|>y <|z", "日本語 テキスト 🙂🙂 ½", "x" * 50_000, " " * 2_000_000, "ab " * 9]
    for text in texts:
        assert np.frombuffer(word_encoder(folder)(text), "<u4").tolist() == \
            tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_is_packed_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    rows = [*ROWS, (20, "a b c d " * 3_000, "en", "a", 1, 0, 0), (None, "no id", "en", "a", 1, 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4") for r in rows}
    pieces = pack_best_fit(docs).collect()
    assert sum(p.length for p in pieces) == sum(len(ids[r[0]]) for r in rows)
    sequences = {}
    for p in pieces:
        assert crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()) == p.ids_crc32
        assert p.start == 4_096 * p.piece
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == [0, *np.cumsum([b for _, b in own])[:-1]] and sum(own[-1]) <= 4_096
    assert len(sequences) == plain_best_fit([p.length for p in pieces], 4_096)
    assert pack_best_fit(docs.filter(F.lit(False))).count() == 0
