"""Token ids of whole texts by a byte-level BPE vocabulary, as little-endian bytes.

The vocabulary is a public rank file (``base64(token) rank`` per line).
"""

from __future__ import annotations

import base64
import os
import re
import struct
import sys

import tiktoken
from pyspark.sql import SparkSession

from reelstats.llm.common import Shared
from reelstats.session import ship_by_value

ship_by_value(sys.modules[__name__])

RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's split pattern, as published with it.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

# The pattern's search gives up on white space of about a million characters.
LONG_SPACE = 100_000
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACES = re.compile(rf"(?<!{_SPACE}){_SPACE}{{{LONG_SPACE},}}")


def default_rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


class Encoder:
    """Texts to bytes of unsigned ids, ``width`` (2 or 4) bytes each."""

    def __init__(self, rank_file: str, width: int = 4):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank)
                     for token, rank in map(bytes.split, lines)}
        if width == 2 and max(ranks.values()) >= 1 << 16:
            raise ValueError("this vocabulary needs 4 bytes for an id")
        self.width = width
        self._code = "H" if width == 2 else "I"
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={})

    def encode(self, text: str) -> bytes:
        ids, at = [], 0
        for run in LONG_SPACES.finditer(text) if len(text) >= LONG_SPACE else ():
            # All of a run is one piece, but for the last character before a word.
            end = run.end() - (run.end() < len(text))
            ids += self._bpe.encode_ordinary(text[at:run.start()])
            ids += self._bpe._encode_single_piece(text[run.start():end])
            at = end
        ids += self._bpe.encode_ordinary(text[at:])
        return struct.pack(f"<{len(ids)}{self._code}", *ids)


def shared_encoder(spark: SparkSession, rank_file: str, width: int = 4) -> Shared:
    """An encoder sent to every executor once; only Spark's driver reads the rank file."""
    return Shared(spark, Encoder(rank_file, width))
