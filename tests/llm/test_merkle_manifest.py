"""The manifest against a plain recursive Merkle tree."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from reelstats.llm import merkle_manifest
from reelstats.llm.merkle_manifest import verified_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, pos string"


def h(text: str) -> str:
    return sha256(text.encode("utf-8")).hexdigest()


def leaf(row, text) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}"
                     for v in (*row[:4], text)))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands left and right of its path on each level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
    root, above = climb([h("".join(run)) for run in runs])
    return root, [[("".join(run[:j]), "".join(run[j + 1:])), *above[i]]
                  for i, run in enumerate(runs) for j in range(len(run))]


def expected(rows: list[tuple]) -> list[tuple]:
    trees: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))):
        trees.setdefault(row[2], []).append(row)
    langs = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    built = {k: climb([leaf(r, r[4]) for r in trees[k]]) for k in langs}
    if not rows:
        return []
    root, above = climb([built[k][0] for k in langs])
    out = []
    for k, top in zip(langs, above):
        for row, path in zip(trees[k], built[k][1]):
            text = row[4]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf(row, text)
            for left, right in path + top:
                node = h(left + node + right)
            proof = h("".join(a + b for a, b in path + top))
            out.append((row[0], leaf(row, row[4]), built[k][0], root, proof, node, node == root))
    return out


def key(row: tuple) -> tuple:
    return tuple(map(str, row))


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    # With blocks of eight, this needs several tables of nodes, also for the languages.
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    rng = random.Random(levels)
    langs = [None, "", "de", "en", "é", *(f"x{i}" for i in range(9))]
    rows = [(i * 7 - 50, rng.choice([None, "s", "Größe"]),
             "en" if i % 2 else rng.choice(langs), rng.choice([None, i]),
             rng.choice([None, "", "Some TEXT É", "lower", "A" * 50])) for i in range(700)]
    rows += [rows[3], rows[3], (None, None, "en", None, None), (None, None, None, None, "X")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = [tuple(r) for r in verified_manifest(docs).collect()]
    assert sorted(got, key=key) == sorted(expected(rows), key=key)


def test_one_document_and_none(spark):
    row = (5, "s", None, 1, "A")
    docs = spark.createDataFrame([(*row, 1, "x")], SCHEMA)
    assert [tuple(r) for r in verified_manifest(docs).collect()] == expected([row])
    assert verified_manifest(docs.where("false")).collect() == []
