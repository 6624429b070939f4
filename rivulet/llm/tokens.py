"""Token ids of whole texts by a byte-level BPE vocabulary.

Merging is done from the vocabulary's ranks, which gives the same ids several times faster than the tokenizer's own
library. That library encodes the few texts that the fast form gives up on, such as a million blanks in a row.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 2


def vocabulary_text(path: str | None = None) -> str:
    """The tokenizer file's text; by default the byte-level vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts with the vocabulary of a tokenizer's JSON text; special tokens in a text are known, none are added."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        # Bytes that print stand for themselves; the others are shifted past 255, in order.
        printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
        octets = {chr(b): b for b in printing} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printing))}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(octets[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.vocabulary = vocabulary

    def document(self, text: str | None) -> np.ndarray:
        """The text's ids and the end mark, as little-endian 32-bit integers."""
        try:
            ids = self.fast.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:  # the pattern's search has a limit
            ids = Tokenizer.from_str(self.vocabulary).encode(text, add_special_tokens=False).ids
        return np.append(ids, END).astype("<u4")


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder, made once for all tasks of a Python worker."""
    return Encoder(vocabulary)
