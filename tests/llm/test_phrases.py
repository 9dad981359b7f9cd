"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from reelstats.llm import phrases
from reelstats.llm.phrases import build_trie, collocations, step

SCHEMA = "lang string, text string, path string, n int"


def expected(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    f: Counter = Counter()
    totals: Counter = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 6)
                     for i in range(len(words) - k + 1))
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    covered = {(p[0], *p[i:i + k]) for p, a in often.items() for k in range(2, len(p) - 1)
               for i in range(1, len(p) - k + 1) if a >= f[(p[0], *p[i:i + k])]}
    out: dict = {}
    for p, a in often.items():
        if p in covered:
            continue
        cuts = [(f[p[:k + 1]], f[(p[0], *p[k + 1:])], k) for k in range(1, len(p) - 1)]
        score, _, l, r = min((1000 * a * totals[p[0]] // (l * r), k, l, r) for l, r, k in cuts)
        out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return sorted((lang, i, p.decode(), -a, l, r, totals[lang], -s) for lang, found in out.items()
                  for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1))


def sample(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["the", "The", "a", "of", "ÉTÉ", "été", "new", "york", "city", "ab", "ba", "x y"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", "!", ", "]
    rows = [(rng.choice(["en", "en", "de", None, "und", ""]),
             "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))))
            for _ in range(n)]
    return rows + [("en", None), (None, ""), ("en", "new york city " * 500), ("de", "ab " * 300)]


@pytest.mark.parametrize("tries, window", [(2_000_000, 4_000_000), (40, 97)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, tries, window):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", tries)
    monkeypatch.setattr(phrases, "WINDOW_BYTES", window)
    rows = sample(window, 300)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    for min_count, top in ((20, 2000), (3, 25)) if tries > 40 else ((20, 2000),):
        got = [tuple(r) for r in collocations(docs, min_count, top).collect()]
        assert sorted(got) == expected(rows, min_count, top)
        assert len(got) > 20


def test_no_text_gives_no_phrase(spark):
    docs = spark.createDataFrame([("en", None, "x", 1), (None, "", "x", 1), ("en", ". ", "x", 1)],
                                 SCHEMA)
    assert collocations(docs).collect() == []
    assert collocations(docs.where("false")).collect() == []


def test_trie_follows_its_phrases_only():
    rng = np.random.default_rng(3)
    words = np.unique(rng.integers(1, 1 << 62, 300).astype(np.uint64))
    known = {(0, int(w)): int(w) for w in words}
    for i in range(5000):
        parent = list(known.values())[int(rng.integers(len(known)))]
        # Some words follow far more phrases than others.
        word = int(words[int(len(words) * rng.random() ** 3)])
        known.setdefault((parent, word), i + 1)
    edges = [(p, w, x) for (p, w), x in known.items()]
    trie = build_trie(*(np.array(c, np.uint64) for c in zip(*edges)))
    state_of = {0: 0} | {int(x): s for s, x in enumerate(trie["phrase"]) if x}
    for p in list(state_of)[:200]:
        to = step(trie, np.full(len(words), state_of[p]), np.arange(len(trie["words"])))
        got = {int(w): int(trie["phrase"][t]) for w, t in zip(trie["words"], to) if t >= 0}
        assert got == {w: x for q, w, x in edges if q == p}


def test_trie_with_many_common_words_is_built_quickly():
    rng = np.random.default_rng(1)
    words = np.unique(rng.integers(1, 1 << 62, 20_000).astype(np.uint64))
    first, second = (len(words) * rng.random((2, 200_000)) ** 3).astype(np.int64)
    pairs = np.unique(first * len(words) + second)
    first, second = words[pairs // len(words)], words[pairs % len(words)]
    phrase = np.arange(1, len(pairs) + 1, dtype=np.uint64) << np.uint64(62 - 20)
    began = time.monotonic()
    trie = build_trie(np.concatenate((np.zeros(len(words), np.uint64), first)),
                      np.concatenate((words, second)), np.concatenate((words, phrase)))
    assert time.monotonic() - began < 15
    state = step(trie, np.zeros(len(first), np.int64), np.searchsorted(trie["words"], first))
    state = step(trie, state, np.searchsorted(trie["words"], second))
    assert (trie["phrase"][state] == phrase).all()
