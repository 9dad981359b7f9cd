"""From raw documents to packed training sequences, one written table per stage.

Texts in no known language go, then what the quality rules reject and all but one of each
group of near copies. The rest is mixed to balanced sources and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import table
from reelstats.llm.language_id import UNKNOWN, fit_languages, predict_language
from reelstats.llm.near_duplicates import without_copies
from reelstats.llm.packing import pack
from reelstats.llm.quality_rules import judge
from reelstats.llm.source_mixing import mix
from reelstats.llm.tokens import default_rank_file
from reelstats.session import materialize

SURE = 0.5
SHARE_MIXED = 0.9


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is surely in one of the learned languages."""
    found = predict_language(fit_languages(docs), spark, F.col("text"))
    return (docs.withColumn("_language", found)
            .where((F.col("_language.lang_pred") != UNKNOWN) & (F.col("_language.score") >= SURE))
            .select(*docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base check and the learned rules."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text")
    return judge(rows, table(spark, sf_dir, "labels")).where("kept").select("_row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_copies(docs)


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep nine tenths of the tokens, spread more evenly over domains, languages and sources."""
    return mix(docs, share=SHARE_MIXED, epochs=1).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack(docs, default_rank_file())


STAGES = [("language", known_language), ("quality", good_quality), ("copies", one_of_each),
          ("mix", balanced_sources), ("pack", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing the result of each."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
