"""Token IDs of texts from a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import os

import tiktoken

# How the vocabulary's texts are cut into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(maxsize=2)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank a line.

    Strings of special tokens in a text are ordinary text.
    """
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
