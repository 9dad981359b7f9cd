"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log probabilities, n-gram bins by languages. Texts are scored in
numpy: each n-gram of a text is an entry of a sparse row, and the score is that row times
the matrix. Only letters count; everything else is a gap between words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import Shared, bounded_sample, chunks, is_held_out, table
from reelstats.session import ship_by_value

ship_by_value(sys.modules[__name__])

BINS = 1 << 15
SIZES = (1, 2, 3)
TRAINING_ROWS = 20_000
SMOOTHING = 0.5
UNKNOWN = "und"


class NGrams:
    """Hashed n-grams of the letters in a batch of texts."""

    def __init__(self, bins: int = BINS, sizes: tuple[int, ...] = SIZES):
        self.bins, self.sizes = bins, sizes
        # Letters by themselves, capitals as small letters, all other characters as 0.
        self.letters = np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else
                                 (i if c.isalpha() else 0)
                                 for i, c in enumerate(map(chr, range(0x110000)))], np.uint32)

    def of(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, the bin of every n-gram and where each text begins."""
        joined = "\0" + "\0".join(texts) + "\0"
        codes = self.letters[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
        # A gap longer than one place adds nothing, so it gives no n-gram.
        for size in self.sizes:
            hashed = np.zeros(len(codes) - size + 1, np.uint32)
            for k in range(size):
                hashed = (hashed ^ codes[k:len(codes) - size + 1 + k]) * np.uint32(0x9E3779B1)
                hashed ^= hashed >> np.uint32(15)
            kept = codes[size // 2:len(hashed) + size // 2] > 0
            before = np.concatenate(([0], np.cumsum(kept)))
            yield ((hashed + np.uint32(size)) % np.uint32(self.bins))[kept], before[
                np.minimum(starts, len(hashed))]


@dataclass
class LanguageModel:
    """Learned languages, and a matrix of log probabilities with a row for each bin."""

    languages: list[str]
    matrix: np.ndarray
    ngrams: NGrams

    def score(self, texts: list[str]) -> np.ndarray:
        """Summed log probabilities, texts by languages; rows of zeros where no letter is."""
        total = np.zeros((len(texts), len(self.languages)))
        for bins, starts in self.ngrams.of(texts):
            empty = np.append(starts[1:], len(bins)) == starts
            # One language at a time, so that memory doesn't grow with their number.
            for k, column in enumerate(self.matrix.T):
                sums = np.add.reduceat(np.append(column[bins], np.float32(0)), starts,
                                       dtype=np.float64)
                total[:, k] += np.where(empty, 0, sums)
        return total


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of about ``rows`` rows (all, if there are fewer).

    Rows without a language are left out. Languages weigh the same, however common.
    """
    ngrams = Shared(docs.sparkSession, NGrams())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                seen = totals.setdefault(lang, np.zeros(BINS, np.int64))
                for texts in chunks(group["text"]):
                    for bins, _ in ngrams.value.of(texts):
                        seen += np.bincount(bins, minlength=BINS)
        for lang, seen in totals.items():
            yield pd.DataFrame({"lang": lang, "counts": [seen]})

    sample = bounded_sample(docs.where("lang is not null and text is not null"), rows, "text")
    counts = (sample.select("text", "lang").mapInPandas(count, "lang string, counts array<long>")
              .select("lang", F.posexplode("counts").alias("bin", "n")).where("n > 0")
              .groupBy("lang", "bin").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.collect_list("bin").alias("bins"),
                                   F.collect_list("n").alias("ns")).orderBy("lang").collect())
    matrix = np.full((BINS, len(counts)), SMOOTHING)
    for k, row in enumerate(counts):
        matrix[row["bins"], k] += row["ns"]
    matrix = np.log(matrix / matrix.sum(axis=0))
    return LanguageModel([r["lang"] for r in counts], np.asfortranarray(matrix, np.float32),
                         NGrams())


def predict_language(model: LanguageModel, spark: SparkSession, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score``, the probability given to that language.

    A null text, one without letters, or a model without languages gives ``und`` and 0.
    """
    shared = Shared(spark, model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, sure = [np.empty(0, int)], [np.empty(0)]
            for texts in chunks(batch):
                if not model.languages:
                    best.append(np.full(len(texts), -1))
                    sure.append(np.zeros(len(texts)))
                    continue
                logs = model.score(texts)
                known = logs.any(axis=1)
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                best.append(np.where(known, logs.argmax(axis=1), -1))
                sure.append(np.where(known, 1 / odds.sum(axis=1), 0.0))
            yield pd.DataFrame({"lang_pred": names[np.concatenate(best)],
                                "score": np.concatenate(sure)})

    return F.pandas_udf(predict, "lang_pred string, score double")(text.cast("string"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning only from those not held out."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(~F.coalesce(is_held_out(), F.lit(False))))
    return docs.select("doc_id", is_held_out().alias("held_out"),
                       predict_language(model, spark, F.col("text")).alias("p")
                       ).select("doc_id", "held_out", "p.*")
