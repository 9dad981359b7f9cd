"""Each stage of the corpus pipeline, and columns that share names with the operators' own."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from reelstats.llm.quality_rules import judge
from reelstats.llm.source_mixing import mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"aa": "abcdefgh", "bb": "efghijkl"}  # two made-up languages


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small made-up tables: 300 texts, some copies, some junk and some without letters."""
    rng = random.Random(8)

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choices(LETTERS[lang], k=5)) for _ in range(n))

    rows = [(i, text(lang := rng.choice(["aa", "aa", "bb"]), 60), lang, f"s{i % 3}", 1)
            for i in range(300)]
    rows += [(1000 + i, rows[5][1], rows[5][2], "s1", 1) for i in range(4)]
    rows += [(2000, None, "aa", "s1", 1), (2001, "123 !?", "aa", None, 1),
             (2002, "abcde " * 50, "aa", "s1", 1), (2003, "abcde", "aa", "s1", 1)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int"
                          ).write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["language", "quality", "copies", "mix", "pack"]

    def ids(df) -> set[int]:
        return {r["doc_id"] for r in df.select("doc_id").collect()}

    known = stages["language"](spark, docs, folder)
    assert ids(docs) - ids(known) == {2000, 2001} and known.columns == docs.columns
    good = stages["quality"](spark, known, folder)
    assert ids(known) - ids(good) == {2002, 2003} and good.columns == docs.columns
    single = stages["copies"](spark, good, folder)
    copies = {5, 1000, 1001, 1002, 1003}
    assert len(ids(single) & copies) == 1 and ids(good) - copies == ids(single) - copies
    mixed = stages["mix"](spark, single, folder)
    assert ids(mixed) <= ids(single) and 0.8 < mixed.count() / single.count() < 1
    packed = stages["pack"](spark, mixed, folder)
    assert ids(packed) == ids(mixed)
    assert corpus_pipeline.run(spark, folder).count() == packed.count()


def test_own_columns_with_the_operators_names_are_kept(spark, folder):
    names = ["_row", "_lang", "_tokens", "_key", "_domain", "_source", "_whole", "_end", "_words",
             "_lines", "_hashes", "domain", "tokens"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for result in (mix(docs), judge(docs, labels)):
        rows = result.select("doc_id", *names).collect()
        assert len(rows) > 250
        assert all(r[name] == f"{name}{r['doc_id']}" for r in rows for name in names)
