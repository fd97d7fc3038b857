"""Byte-pair vocabularies read once on the driver and shipped with the tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's own tokenizer cuts text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str | None = None) -> bytes:
    """Contents of a rank file (under 1 MB); by default the one in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).read_bytes()


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, built once in each Python process."""
    merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
