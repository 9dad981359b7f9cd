"""Token counts against the tokenizer library."""

from __future__ import annotations

import os
import random
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelstats.llm import token_counts
from reelstats.llm.token_counts import Counter, count_tokens, read_merges

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
LIBRARY = Tokenizer.from_file(PATH)
MERGES = read_merges(PATH)


def expected(text: str) -> int:
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text("aehnst' \n\t."), st.text("ab"), st.text(" \n 'sx")))
def test_counts_equal_the_library(text):
    assert Counter(MERGES).count_whole(text) == expected(text)


def test_every_character_is_split_as_the_library_does():
    points = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    counter = Counter(MERGES)
    for i in range(0, len(points), 5000):
        text = "".join(f"a{c}1{c}.{c} {c}" for c in points[i:i + 5000])
        spans = [len(w) for w in counter.split(text)]
        assert spans == [b - a for _, (a, b) in counter.library.pre_tokenize_str(text)]


def test_long_words_and_windows(monkeypatch):
    letters = random.Random(1)
    texts = ["".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)), "a" * 30_001,
             " " * 5_000 + "x", "".join(letters.choices("的一是不了人我在有他", k=5_000)),
             " ".join("".join(letters.choices("etaoin \n'", k=9)) for _ in range(2_000))]
    assert [Counter(MERGES).count_whole(t) for t in texts] == [expected(t) for t in texts]
    monkeypatch.setattr(token_counts, "WINDOW_CHARS", 50)
    monkeypatch.setattr(token_counts, "KEPT_WORDS", 20)
    assert [Counter(MERGES).count_whole(t) for t in texts] == [expected(t) for t in texts]


def test_table_with_odd_rows(spark):
    texts = [None, "", "one two", "one two", "x<|endoftext|>y<|endoftext|>", " word" * 1025, "é\0"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "null id", 7)],
                                 "doc_id long, text string, n_tokens int")
    rows = {r["doc_id"]: r for r in count_tokens(docs, PATH).collect()}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        assert rows[i]["n_tokens"] == expected(text or "")
        assert rows[i]["n_bytes"] == len((text or "").encode())
        assert rows[i]["over_limit"] == (expected(text or "") > 1024)
    assert count_tokens(docs.where("false"), PATH).collect() == []


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        read_merges(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
