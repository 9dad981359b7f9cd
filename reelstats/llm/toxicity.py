"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insults learned from labelled documents, and short fixed lists of threats,
targets, negations and verbs of speech. Small transducers, one for each kind of symbol, are
composed into one that reads a whole clause before it names the clause's pattern, for example an
insult aimed at someone, a threat that is denied, or either in reported speech. A match weighs
the log-odds of its words, times a factor learned for the pattern. A logistic curve fitted to the
labels turns the sum over a text's clauses into a probability.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import Shared, bounded_sample, is_held_out, table
from reelstats.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])

LABELLED_ROWS = 20_000
THRESHOLD = 0.3
LEAST_SHARE = 0.8
# Uses that a word must have to be looked at, and the share of learned insults that may be chance.
LEAST_USES = 4
CHANCE = 0.05

# Words of each symbol in English, German, French and Spanish. An object is what is threatened;
# 'you' may also be who acts, so it must follow the threat.
WORDS = {
    "threat": "kill hurt destroy strangle töten umbringen verletzen tuer tuerai frapper matar "
              "mataré golpear",
    "object": "him them us dich dir euch ihn te toi vous ti os",
    "you": "you",
    "target": "your he she they her du ihr sie tu ils elles tú usted ustedes vosotros",
    "negation": "not never no don't won't isn't aren't wasn't nicht kein keine nie pas jamais "
                "aucun nunca jamás ningún",
    "speech": "said says wrote writes called quoted reported sagte schrieb nannte dit écrit "
              "appelé dijo escribió llamó",
}
# Transducers: what a state becomes on a symbol. They start in "" and stay where no move is named.
# Those of insults and threats also read what the one of negations makes of their words.
NEGATION = {("", "negation"): "denied"}
SPEECH = {("", "speech"): "reported"}
TARGET = {("", kind): "aimed" for kind in ("target", "object", "you")}
INSULT = {("", "insult"): "insult", ("", "denied insult"): "denied",
          ("denied", "insult"): "insult"}
THREAT = {("", "object"): "object", ("", "threat"): "verb", ("", "denied threat"): "denied verb",
          ("verb", "object"): "threat", ("verb", "you"): "threat", ("object", "threat"): "threat",
          ("denied verb", "object"): "denied", ("denied verb", "you"): "denied",
          ("object", "denied threat"): "denied",
          ("denied verb", "threat"): "verb", ("denied", "threat"): "verb"}
# Factors before any label is seen, each worth PRIOR documents; a threat needs a target.
PATTERNS = {
    "plain insult": 1.0, "aimed insult": 1.2, "denied insult": 0.4, "reported insult": 0.4,
    "aimed threat": 1.2, "denied threat": 0.2, "reported threat": 0.2,
}
PRIOR = 2.0
THREAT_LOG_ODDS = 5.0
CLAUSE = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def compose() -> dict[tuple, dict[str, tuple]]:
    """The moves of all transducers run together: from each state by symbol."""
    machines = (SPEECH, TARGET, INSULT, THREAT)
    start = ("",) * (1 + len(machines))
    moves, waiting = {}, [start]
    while waiting:
        state = waiting.pop()
        if state in moves:
            continue
        moves[state] = {}
        for symbol in (*WORDS, "insult"):
            denied = NEGATION.get((state[0], symbol), state[0])
            read = f"denied {symbol}" if denied and symbol in ("insult", "threat") else symbol
            moves[state][symbol] = (denied, *(m.get((at, read), at)
                                              for m, at in zip(machines, state[1:])))
            waiting.append(moves[state][symbol])
    return moves


def patterns(state: tuple) -> Iterator[tuple[str, str]]:
    """The patterns that a clause forms, and the kind of word each weighs, by its last state."""
    _, speech, target, insult, threat = state
    if insult:
        yield f"{speech or (insult if insult == 'denied' else target or 'plain')} insult", "insult"
    if threat in ("threat", "denied"):
        yield f"{speech or ('denied' if threat == 'denied' else 'aimed')} threat", "threat"


MOVES = compose()
START = ("",) * 5


@dataclass
class Grammar:
    """Insults with their log-odds, pattern factors, and the curve from sums to scores."""

    insults: dict[str, float]
    factors: dict[str, float] = field(default_factory=lambda: dict(PATTERNS))
    offset: float = -4.0
    slope: float = 1.0

    def __post_init__(self):
        self.symbols = {w: s for s, words in WORDS.items() for w in words.split()}
        self.symbols |= dict.fromkeys(self.insults, "insult")
        strong = [w for w, s in self.symbols.items() if s in ("insult", "threat")]
        self.trigger = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(strong)))})\b")

    def matches(self, text: str | None) -> list[tuple[str, str]]:
        """The pattern and word of every insult or threat, clause by clause."""
        text = (text or "").lower()
        if not self.trigger.search(text):
            return []
        found = []
        for clause in CLAUSE.split(text):
            if not self.trigger.search(clause):
                continue
            state, words = START, {"insult": [], "threat": []}
            for word in WORD.findall(clause):
                symbol = self.symbols.get(word)
                if symbol:
                    state = MOVES[state][symbol]
                    if symbol in words:
                        words[symbol].append(word)
            found += [(pattern, word) for pattern, kind in patterns(state) for word in words[kind]]
        return found

    def weight(self, text: str | None) -> float:
        """The sum over matches; a word counts once, by its strongest pattern."""
        best: dict[str, float] = {}
        for pattern, word in self.matches(text):
            best[word] = max(best.get(word, 0.0),
                             self.factors[pattern] * self.insults.get(word, THREAT_LOG_ODDS))
        return sum(best.values())

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-min(self.offset + self.slope * self.weight(text), 700)))


def _insults(rows: DataFrame) -> dict[str, float]:
    """Words used almost only in toxic rows, with their log-odds.

    A word's uses are counted once for each document and once for each different word before it,
    and the smaller counts hold: neither copies of a toxic text nor one long text make an insult.
    The more words there are, the more uses it takes to pass, so that few do so by chance.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    uses = materialize(rows.select("doc_id", "toxic", F.inline(F.arrays_zip(
        words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))))
        .where("length(word) > 2").groupBy("word", "before", "doc_id")
        .agg(F.max("toxic").alias("toxic")), "toxic-words")

    def counts(by: str) -> DataFrame:
        return (uses.groupBy("word", by).agg(F.max("toxic").alias("toxic"),
                                             F.min("toxic").alias("always"))
                .groupBy("word").agg(F.sum("toxic").alias("toxic"),
                                     F.sum(1 - F.col("always")).alias("clean")))

    counted = materialize(counts("before").unionByName(counts("doc_id")).groupBy("word").agg(
        F.min("toxic").alias("toxic"), F.max("clean").alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= LEAST_USES), "toxic-counts")
    total = rows.agg(F.sum("toxic"), F.count("*")).first()
    usual = ((total[0] or 0) + 1) / (total[1] + 2)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # How unlikely so many toxic uses are for a word that has nothing to do with toxicity.
    surprise = (F.col("toxic") * F.ln(share / usual)
                + F.when(F.col("clean") > 0, F.col("clean") * F.ln((1 - share) / (1 - usual)))
                .otherwise(0.0))
    likely = counted.where((F.col("toxic") > 0) & (share >= LEAST_SHARE)).select(
        "word", "toxic", "clean", surprise.alias("surprise")).orderBy(
        F.desc("surprise"), "word").collect()
    # The longest list of which chance would bring about no more than the given share.
    tried = counted.count()
    taken = max((k for k, r in enumerate(likely, 1)
                 if r["surprise"] >= math.log(tried / (CHANCE * k))), default=0)
    return {r["word"]: math.log((r["toxic"] + 0.5) / (r["clean"] + 0.5)) for r in likely[:taken]}


def _fit_curve(sums: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Offset and slope of the logistic curve through (weight, toxic rows, all rows)."""
    # One toxic and one clean row at each end keep the curve finite.
    x, toxic, n = np.array([*sums, (0.0, 0, 1), (10.0, 1, 1)], float).T
    design, beta = np.stack([np.ones_like(x), x]), np.array([-4.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ design, -30, 30)))
        hessian = (design * (n * p * (1 - p))) @ design.T + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, design @ (toxic - n * p) - 0.01 * (beta - [-4.0, 1.0]))
        beta = beta + np.clip(step, -1, 1)
    return float(beta[0]), float(max(beta[1], 0.0))


def fit_grammar(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Grammar:
    """Learn insults, factors and the curve from about ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``, 0 or 1; all are used if there are fewer. Only
    the text takes part in a score. Without labels the fixed words and first factors remain.
    """
    known = (bounded_sample(labels.where("toxic is not null"), rows, "doc_id")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    seen = materialize(docs.where("text is not null").select("doc_id", "text")
                       .join(F.broadcast(known), "doc_id").select("doc_id", "text", "toxic"),
                       "toxic-labels")
    grammar = Grammar(_insults(seen))
    first = Shared(docs.sparkSession, grammar)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [(pattern, toxic) for text, toxic in zip(batch["text"], batch["toxic"])
                     for pattern in {pattern for pattern, _ in first.value.matches(text)}]
            yield pd.DataFrame(pairs, columns=["pattern", "toxic"])

    counts = (seen.mapInPandas(match, "pattern string, toxic int").groupBy("pattern")
              .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect())
    overall = (sum(r["toxic"] for r in counts) + 1) / (sum(r["n"] for r in counts) + 1)
    for r in counts:
        grammar.factors[r["pattern"]] = ((r["toxic"] / overall + PATTERNS[r["pattern"]] * PRIOR)
                                         / (r["n"] + PRIOR))
    second = Shared(docs.sparkSession, grammar)

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        return texts.map(second.value.weight).astype("float64")

    sums = (seen.select(F.round(weight("text"), 1).alias("weight"), "toxic").groupBy("weight")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect())
    grammar.offset, grammar.slope = _fit_curve([tuple(r) for r in sums])
    return grammar


def toxicity(grammar: Grammar, spark: SparkSession, text: Column) -> Column:
    """The score of a text column, 0 to 1; a null text scores as an empty one.

    Texts of any length are read whole; an empty table gives no scores.
    """
    shared = Shared(spark, grammar)

    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    return F.pandas_udf(score, "double")(F.coalesce(text.cast("string"), F.lit("")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning only from labels of documents not held out."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~F.coalesce(is_held_out(), F.lit(True)))
    grammar = fit_grammar(docs, labels)
    return (docs.select("doc_id", is_held_out().alias("held_out"),
                        toxicity(grammar, spark, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
