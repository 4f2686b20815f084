"""Repeated passages: factor lengths and crowded keys against brute force."""

from __future__ import annotations

import hashlib

import numpy as np

from tidewater.llm import repeated_passages
from tidewater.llm.repeated_passages import LENGTH


def letters(rng, size, kinds=26):
    return bytes(rng.integers(97, 97 + kinds, size, dtype=np.uint8))


def test_previous_factors_equal_brute_force():
    rng = np.random.default_rng(1)
    texts = [letters(rng, 150, 2) for _ in range(5)]
    texts += [texts[1][20:] + b"zz", b"a" * 130]
    windows = [t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1)]
    want = [max([0] + [next((k for k in range(LENGTH) if a[k] != b[k]), LENGTH) for b in windows[:i]])
            for i, a in enumerate(windows)]
    assert np.concatenate(repeated_passages.previous_factors(texts)).tolist() == want


def test_crowded_keys_are_split(spark, monkeypatch):
    # Made-up texts: one passage between ever new words, at times a whole copy or a longer match.
    monkeypatch.setattr(repeated_passages, "PER_TASK", 10)
    rng = np.random.default_rng(2)
    passage = letters(rng, 130)
    texts = [letters(rng, 120) + passage + letters(rng, 120) for _ in range(60)]
    texts += [texts[3], texts[5][40:300], passage[:-LENGTH // 4], b"b" * 300]
    rows = [(i, t.decode()) for i, t in enumerate(texts)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    seen, want = set(), {}
    for doc_id, data in enumerate(texts):
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - LENGTH + 1):
            if data[at:at + LENGTH] in seen:
                gone[at:at + LENGTH] = True
            seen.add(data[at:at + LENGTH])
        want[doc_id] = (int(gone.sum()), hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest())
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in got.collect()} == want
