"""Byte-pair ids against the tokenizer that the vocabulary was written for."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tidewater.llm.tokens import ids_of_texts, token_ids


@pytest.mark.parametrize("text", [
    " " * 2_000_000, "a" * 2_000_000, "x" + " " * 2_000_000 + "word", "x" + "\n" * 1_500_000 + "word \t 1",
    " \n" * 1_000_000 + "<|endoftext|> " + "\u3000" * 1_200_000 + "!", "", "It's  fine\n\n ok\x1c\x1c "],
    ids=["spaces", "letters", "before a word", "lines", "mixed", "empty", "short"])
def test_ids_equal_the_tokenizer(text):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert token_ids(folder, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_of_many_texts_equal_the_tokenizer():
    # Made-up texts with gaps of all kinds.
    folder, rng = os.environ["TOKENIZER_DIR"], np.random.default_rng(3)
    parts = [*"ab1'!<. \n\t\x0b\r\x1c\x85\xa0\u2003\u3000\u200b\u00e9", " ", " ", "<|endoftext|>", "'ll", " the"]
    texts = ["", *("".join(rng.choice(parts, rng.integers(1, 9))) for _ in range(5_000))]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = [found.ids for found in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in ids_of_texts(folder, pd.Series(texts))] == want
