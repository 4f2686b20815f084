"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import spelling

SCHEMA = "doc_id bigint, text string, word string, n int"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts):
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    low = lambda r: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r)
    counts = {w: n for w, n in Counter(map(low, runs)).items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    forms = {w: f for w, f in forms.items() if counts[f] >= 10 * counts[w]}
    def root(w):
        return root(forms[w]) if w in forms else w
    return sorted((w, forms.get(w) or "", root(w), n, len(near[w]), counts.get(forms.get(w)) or 0)
                  for w, n in counts.items())


@pytest.mark.parametrize("together", [8_192, 3])
def test_variants_equal_brute_force(spark, monkeypatch, together):
    # Made-up words from few letters, so that many are near each other, and misspelled ones.
    monkeypatch.setattr(spelling, "MOST_TOGETHER", together)
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abÄé"), rng.integers(6, 11))) for _ in range(150)]
    texts = [" ".join(rng.choice(words, 40)) for _ in range(20)]
    texts += ["Language " * 300, "langauge lnguage lnguage languagee languagee lnguagee " * 2, "lnguge lnguge " * 2,
              "xx" + "y" * 30_000 + " " + "y" * 30_001 + "x", "x" + "y" * 30_001 + " " + "y" * 30_001 + "x", None, "", "a1b"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts * 2)], SCHEMA)
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0)
                 for r in spelling.group_variants(docs).collect())
    assert got == brute_force(texts * 2)
    assert spelling.group_variants(docs.limit(0)).count() == 0
