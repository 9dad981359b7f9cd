"""Exact token counts of whole texts under a byte-level BPE tokenizer file.

Counting needs no token ids, so the tokenizer library isn't called for each text. Texts are
split into pre-tokens, and the distinct ones are merged together as one ragged numpy array. In
each round every pre-token has its lowest-rank pair merged, with all other pairs that no merge
of the round could come before. What is left of a pre-token when no pair has a rank is its
number of tokens.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterable, Iterator
from unicodedata import category

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from reelstats.llm.common import chunks, table
from reelstats.session import ship_by_value

ship_by_value(sys.modules[__name__])

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# The split pattern of byte-level BPE, as published with the vocabulary.
WORDS = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
         r"""|\s+(?!\S)|\s+""")
# No pre-token holds a character followed by white space, unless it is white space itself.
CUT = r"(?<=\S)(?=\s)"
NO_RANK = np.iinfo(np.int32).max
WINDOW_CHARS = 1_000_000
KEPT_WORDS = 300_000
KEPT_LENGTH = 64


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


def unassigned_points() -> np.ndarray:
    """For each code point, whether Python's Unicode tables have no character there.

    Libraries with newer tables may disagree on whether one of them is a letter.
    """
    return np.array([category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)])


def read_merges(path: str) -> dict:
    """What counting needs from a tokenizer file, as plain arrays and texts.

    Raises ValueError for files that normalise texts, split them in another way or have added
    tokens with special rules.
    """
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    model, split, added = saved["model"], saved["pre_tokenizer"], saved["added_tokens"]
    plain = (model["type"] == "BPE" and not model.get("dropout") and not model.get("ignore_merges")
             and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
             and split and split["type"] == "ByteLevel" and not split["add_prefix_space"]
             and split.get("use_regex", True) and not saved["normalizer"]
             and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added))
    if not plain:
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    ids = model["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, made = (np.array([ids[t] for t in side], np.int64) for side in (
        [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
    # The first merge that uses each token, and so the first that each merge can bring about.
    first_use = np.full(max(ids.values()) + 1, NO_RANK, np.int64)
    ranks = np.arange(len(pairs))
    np.minimum.at(first_use, left, ranks)
    np.minimum.at(first_use, right, ranks)
    keys = left << 32 | right
    order = np.argsort(keys)
    return {"bytes": np.array([ids[c] for c in byte_letters()], np.int64),
            "keys": keys[order], "ranks": order.astype(np.int32), "made": made,
            "brings": np.append(first_use[made], NO_RANK).astype(np.int32),
            "added": sorted((t["content"] for t in added), key=len, reverse=True),
            "doubtful": unassigned_points()}


def count_symbols(words: list[bytes], merges: dict) -> np.ndarray:
    """The number of tokens of each word (no word may be empty)."""
    counts = np.array([len(w) for w in words], np.int64)
    ids = merges["bytes"][np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words), dtype=np.int32), counts)
    keys, last = merges["keys"], len(merges["keys"]) - 1
    while len(ids):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        pair = ids[:-1] << 32 | ids[1:]
        at = np.minimum(np.searchsorted(keys, pair), last)
        rank = np.append(np.where((keys[at] == pair) & (owner[:-1] == owner[1:]),
                                  merges["ranks"][at], NO_RANK), NO_RANK).astype(np.int32)
        lowest = np.minimum.reduceat(rank, first)
        sizes = np.diff(first, append=len(ids))
        counts[owner[first]] = sizes
        # Merges below this rank can't depend on a token that this round makes.
        soon = np.minimum.reduceat(merges["brings"][np.minimum(rank, last + 1)], first)
        ready = rank < np.repeat(np.maximum(soon, np.minimum(lowest, NO_RANK - 1) + 1), sizes)
        # Of pairs that share a token the lower rank goes first, then the one to the left.
        before, after = np.append(NO_RANK, rank[:-1]), np.append(rank[1:], NO_RANK)
        run = np.maximum.accumulate(np.where(rank != before, np.arange(len(rank)), 0))
        take = (ready & (rank < NO_RANK) & (after >= rank) & (before[run] > rank)
                & ((np.arange(len(rank)) - run) % 2 == 0))
        ids[take] = merges["made"][rank[take]]
        keep = np.repeat(lowest < NO_RANK, sizes)
        keep[1:] &= ~take[:-1]
        ids, owner = ids[keep], owner[keep]
    return counts


class Counter:
    """Counts the tokens of texts, remembering those of words seen before."""

    def __init__(self, merges: dict):
        self.merges = merges
        self.known: dict[str, int] = {}
        self.words, self.cut = regex.compile(WORDS), regex.compile(CUT)
        self.added = regex.compile("|".join(map(regex.escape, merges["added"])) or r"(?!)")
        self.library = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

    def split(self, text: str) -> list[str]:
        if text.isascii() or not self.merges["doubtful"][
                np.frombuffer(text.encode("utf-32-le"), np.uint32)].any():
            return self.words.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]

    def windows(self, text: str) -> Iterator[str]:
        at = 0
        while len(text) - at > WINDOW_CHARS:
            cut = self.cut.search(text, at + WINDOW_CHARS)
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end
        yield text[at:]

    def count(self, texts: Iterable[str]) -> list[int]:
        """Token counts of texts that together are not much longer than a window."""
        found = [self.split(text) for text in texts]
        new = list(set().union(*found) - self.known.keys())
        if new:
            sizes = count_symbols([w.encode("utf-8") for w in new], self.merges)
            self.known.update(zip(new, sizes.tolist()))
        out = [sum(map(self.known.__getitem__, words)) for words in found]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        for word in new:
            if len(word) > KEPT_LENGTH:
                self.known.pop(word, None)
        return out

    def count_whole(self, text: str) -> int:
        """The token count of one text of any length, read window by window."""
        parts = self.added.split(text)
        return len(parts) - 1 + sum(self.count([w])[0] for p in parts for w in self.windows(p))


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of a text column; zero for null and empty texts.

    Texts that spell out an added token, such as an end marker, have it counted as one token, as
    the tokenizer library does by default.
    """
    spark = SparkSession.getActiveSession()
    merges = spark.sparkContext.broadcast(read_merges(path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(merges.value)
        for texts in batches:
            out: list[int] = []
            for few in chunks(texts, WINDOW_CHARS):
                if len(few) == 1 or any(counter.added.search(text) for text in few):
                    out += [counter.count_whole(text) for text in few]
                else:
                    out += counter.count(few)
            yield pd.Series(out, dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: its id, UTF-8 bytes and tokens, and whether it exceeds ``limit``.

    Null texts count as empty, repeated rows each have a row, and an empty table gives none.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, by the tokenizer in the folder TOKENIZER_DIR."""
    return count_tokens(table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
