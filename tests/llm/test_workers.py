"""Corpus operators on workers that can't import this library."""

from __future__ import annotations

import os
import subprocess
import sys

import reelstats

CODE = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from reelstats.llm import language_id, packing, phrases, token_counts, tokens, toxicity
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
docs = spark.createDataFrame([(1, "some words", "en", 0)],
                             "doc_id long, text string, lang string, toxic int")
assert docs.select(toxicity.toxicity(toxicity.fit_grammar(docs.drop("toxic"), docs), spark,
                                     docs["text"])).count() == 1
found = docs.select(language_id.predict_language(language_id.fit_languages(docs), spark,
                                                 docs["text"]).alias("p"))
assert found.first()["p"]["lang_pred"] == "en"
assert packing.pack(docs, tokens.default_rank_file()).count() == 1
assert phrases.collocations(docs).count() == 0
print("all ran")
"""


def test_workers_need_not_have_the_library(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(reelstats.__file__)))
    code = tmp_path / "run.py"
    code.write_text(CODE.format(root=root))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(code)], cwd=tmp_path, env=env, text=True,
                          capture_output=True, timeout=600)
    assert done.stdout.endswith("all ran\n"), done.stderr[-3000:]
