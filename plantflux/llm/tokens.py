"""Byte-level BPE token ids from a tokenizer file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern of byte-level BPE vocabularies in this file format.
PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def default_file() -> str:
    """The tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for: printable ones stand for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a tokenizer file whose ids follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = _byte_of()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    made = [ranks[bytes(byte_of[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))]
            for m in spec["model"]["merges"]]
    if made != sorted(made):
        raise ValueError(f"{path}: ids do not follow the order of merges")
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text; special tokens spelt out in it count as such."""
    return encoding.encode_to_numpy(text, allowed_special="all")
