"""The byte-level BPE vocabulary that counts and packs tokens."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How this vocabulary splits a text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings that are a single token.
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def encoding(tokenizer_dir: str) -> tiktoken.Encoding:
    """The encoding of the rank file in ``tokenizer_dir``, loaded once per process.

    With ``encode(text, allowed_special="all")`` it gives the ids of ``byte_bpe_50k.json`` beside
    it, several times faster; with ``encode_ordinary``, special tokens are ordinary text.
    """
    with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
