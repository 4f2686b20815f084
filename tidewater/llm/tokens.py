"""Token ids from public vocabulary files."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k"
END_OF_TEXT = "<|endoftext|>"
# How a text is split before pairs are merged.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts without wide gaps.  It never looks ahead, which halves the time for a text.
NARROW_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
# Three white-space characters in a row, or two at an end: that of the text or, maybe, one before a marker.
WIDE_GAP = r"[\pZ\x09-\x0D\x{85}]{2}(?:[\pZ\x09-\x0D\x{85}<]|\z)"


def vocabulary_folder(folder: str | None) -> str:
    """``folder``, or the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


# Runs of white space that the split above may find too long to search.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")


@functools.cache
def encoder(folder: str, vocabulary: str = VOCABULARY, split: str = SPLIT) -> tiktoken.Encoding:
    """The encoder of a ``<vocabulary>.tiktoken`` file, loaded once a process."""
    lines = Path(folder, f"{vocabulary}.tiktoken").read_bytes().splitlines()
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(vocabulary, pat_str=split, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(folder: str, text: str, vocabulary: str = VOCABULARY) -> np.ndarray:
    """The ids of a text of any length.

    The encoder refuses texts with about a million white-space characters in a
    row.  Such runs are then encoded by themselves, all but their last
    character, which belongs to what follows.
    """
    encode = functools.partial(encoder(folder, vocabulary).encode_to_numpy, allowed_special="all")
    try:
        return encode(text)
    except ValueError:
        spaces, found, at = encoder(folder, vocabulary, r"\s+"), [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            found += [encode(text[at:run.start()]), spaces.encode_to_numpy(text[run.start():end])]
            at = end
        return np.concatenate([*found, encode(text[at:])])


def ids_of_texts(folder: str, texts: pd.Series) -> Iterator[np.ndarray]:
    """The ids of each text, as ``token_ids`` gives them."""
    wide = pc.match_substring_regex(pa.array(texts, pa.large_string()), WIDE_GAP).to_numpy(zero_copy_only=False)
    encode = encoder(folder, split=NARROW_SPLIT).encode_to_numpy
    for text, slow in zip(texts, wide):
        yield token_ids(folder, text) if slow else encode(text, allowed_special="all")


# Vocabulary of lower-case words; white space only separates them.
WORD_VOCABULARY = "word_bpe_49k"
# How it splits lower-case text of these letters before pairs are merged.
WORD_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]*")
# Vocabulary files write a byte as the character of the same number where that is
# printable; the others are numbered from 256.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
# Strings between spaces whose ids are remembered, and the longest of them.
REMEMBERED, LONGEST_REMEMBERED = 800_000, 40


@functools.cache
def word_encoder(folder: str, vocabulary: str = WORD_VOCABULARY) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian 32-bit numbers.

    No token of this vocabulary spans a space, so texts are cut at spaces and
    the ids of each part are remembered; most parts occur again and again.
    """
    tokenizer = Tokenizer.from_file(str(Path(folder, f"{vocabulary}.json")))
    merge, known = tokenizer.model.tokenize, {}

    def part_ids(part: str) -> bytes:
        if PLAIN.fullmatch(part) and "<|" not in part:
            ids = [token.id for piece in WORD_SPLIT.findall(part.lower())
                   for token in merge(piece if piece.isascii() else
                                      piece.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
        else:
            ids = tokenizer.encode(part, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def text_ids(text: str) -> bytes:
        parts = text.replace("\n", " ").split(" ")
        found = list(map(known.get, parts))
        if None in found:
            if len(known) >= REMEMBERED:
                known.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    part = parts[i]
                    found[i] = known.get(part) or part_ids(part)
                    if len(part) <= LONGEST_REMEMBERED:
                        known[part] = found[i]
        return b"".join(found)

    return text_ids
