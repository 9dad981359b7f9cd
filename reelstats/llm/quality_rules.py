"""Quality rules: text statistics, and a decision list learned from labelled ones.

Sequential covering learns one rule at a time. A rule is a conjunction of thresholds on
statistics; it grows on two thirds of the labelled rows, is pruned on the others, and then
removes what it covers. The list becomes one ordered Spark conditional expression, so every
document is read once. Everything here is DataFrame work.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import bounded_sample, table
from reelstats.session import materialize

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LABELLED_ROWS = 20_000
BINS = 24
BASE_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _occurrences(text: Column, characters: str) -> Column:
    """How many of the given characters the text has."""
    counts = [F.length(text) - F.length(F.replace(text, F.lit(c), F.lit("")))
              for c in characters]
    return sum(counts[1:], counts[0]).cast("long")


def _twice(k: Column, p: Column) -> Column:
    """Whether the k-th window in ``_sorted``, p, has a neighbour of the same hash."""
    def same(i: Column) -> Column:
        return F.coalesce(F.get("_sorted", i)["h"] == p["h"], F.lit(False))
    return same(k - 1) | same(k + 1)


def _covered(starts: Column) -> Column:
    """Words inside the windows that begin at the given places, in rising order."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"),
                              i.alias("last")), lambda s: s["n"].cast("long"))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the base statistics of a text column, over its whole text.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed
    and carriage return. ``word_chars`` counts the code points in words, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, and ``n_repeat_words`` the words inside windows of eight words that occur twice or
    more. A null text has no words. Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    split = docs.withColumns({
        "_words": F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
        "_lines": F.filter(F.split(body, "\n"), lambda x: F.trim(F.translate(
            x, "\t\x0b\f\r", "    ")) != ""),
        "word_chars": F.length(body).cast("long") - _occurrences(body, BLANKS),
        "n_symbols": _occurrences(body, SYMBOLS)})
    hashed = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w))}
    ).withColumn("_windows", F.when(F.col("n_words") > WINDOW, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_hashes") - WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))))
    # Only texts with a repeated window are sorted.
    placed = hashed.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    starts = placed.withColumn("_starts", F.sort_array(F.filter(F.transform(
        "_sorted", lambda p, k: F.when(_twice(k, p), p["i"])), lambda i: i.isNotNull())))
    found = starts.withColumn("n_repeat_words", F.coalesce(
        _covered(F.col("_starts")), F.lit(0).cast("long")))
    # A generator of one row: later filters stay above it, so nothing is worked out twice.
    return found.select(*[c for c in docs.columns if c not in BASE_STATISTICS],
                        F.inline(F.array(F.struct(*BASE_STATISTICS))))


def fails_base() -> Column:
    """Under 20 words, or over 30% of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _ratios() -> dict[str, Column]:
    """What rules may test, from the base statistics; rates are per word."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"words": F.col("n_words").cast("double"),
            "word_length": F.col("word_chars") / words,
            "symbol_rate": F.col("n_symbols") / words,
            "dup_line_rate": F.col("n_dup_lines") / words,
            "repeat_rate": F.col("n_repeat_words") / words}


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self, value: Column) -> Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule, values: dict[str, Column]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column(values[condition.statistic])
    return out


def _grow(rows: DataFrame, edges: dict[str, list[float]], most: int) -> Rule:
    """Add the condition of most information gain until a rule is pure or nothing gains."""
    values = {name: F.col(name) for name in edges}
    binned = F.inline(F.array(*[F.struct(
        F.lit(name).alias("statistic"),
        sum([(values[name] > cut).cast("int") for cut in cuts], F.lit(0)).alias("bin"))
        for name, cuts in edges.items()]))
    rule: Rule = ()
    while len(rule) < most:
        counts = (rows.where(_holds(rule, values)).select("bad", binned)
                  .groupBy("statistic", "bin")
                  .agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect())
        best, chosen = 1e-9, None
        for name, cuts in edges.items():
            mine = [r for r in counts if r["statistic"] == name]
            bad, n = sum(r["bad"] for r in mine), sum(r["n"] for r in mine)
            if not bad or bad == n:
                continue
            for i, cut in enumerate(cuts):
                over = [r for r in mine if r["bin"] > i]
                p, m = sum(r["bad"] for r in over), sum(r["n"] for r in over)
                for above, hit, size in ((True, p, m), (False, bad - p, n - m)):
                    if hit:
                        gain = hit * (math.log2(hit / size) - math.log2(bad / n))
                        # Of equal cuts, the one that rejects least of what may come.
                        if gain > best or above and gain == best > 1e-9:
                            best, chosen = gain, Condition(name, above, cut)
        if chosen is None:
            break
        rule += (chosen,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, float, int]:
    """The prefix of a rule that does best on rows it did not grow on, its precision, its hits."""
    values = {c.statistic: F.col(c.statistic) for c in rule}
    prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
    row = rows.agg(*[f for k, prefix in enumerate(prefixes) for f in (
        F.sum(F.when(_holds(prefix, values), F.col("bad"))).alias(f"bad{k}"),
        F.count(F.when(_holds(prefix, values), 1)).alias(f"n{k}"))]).first()
    scored = [((row[f"bad{k}"] or 0) / max(row[f"n{k}"], 1), -k) for k in range(len(prefixes))]
    precision, k = max(scored)
    return prefixes[-k], precision, row[f"n{-k}"]


def learn_rules(labelled: DataFrame, min_precision: float = 0.9, min_hits: int = 5,
                most_rules: int = 8, most_conditions: int = 3) -> list[Rule]:
    """Learn an ordered list of rules that reject documents.

    ``labelled`` has the base statistics and ``quality``, 0 for rows to reject. A rule is
    kept if it is right on at least ``min_precision`` of the pruning rows that it covers and
    covers at least ``min_hits`` of them. Without labelled rows the list is empty.
    """
    # No identifier takes part in the split, only the statistics themselves.
    rows = materialize(labelled.where(F.col("quality").isNotNull()).select(
        (F.col("quality") == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64(*BASE_STATISTICS), F.lit(3)) == 0).alias("pruning"),
        *[value.alias(name) for name, value in _ratios().items()]), "quality-labels")
    names = list(_ratios())
    cuts = rows.approxQuantile(names, [i / BINS for i in range(BINS)], 0.001)
    tail = rows.where("bad = 1").approxQuantile(names, [i / BINS for i in range(BINS)], 0.001)
    edges = {}
    for name, a, b in zip(names, cuts, tail):
        values = sorted(set(a) | set(b))
        edges[name] = [(x + y) / 2 for x, y in zip(values, values[1:])]
    rules: list[Rule] = []
    while len(rules) < most_rules:
        rule = _grow(rows.where("not pruning"), edges, most_conditions)
        if not rule:
            break
        rule, precision, hits = _prune(rows.where("pruning"), rule)
        if precision < min_precision or hits < min_hits:
            break
        rules.append(rule)
        rows = rows.where(~_holds(rule, {name: F.col(name) for name in names}))
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that rejects a row, or null: one ordered conditional."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(_holds(rule, _ratios()), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Add the base statistics, ``base_failed``, the ``rule`` that rejects a row, and ``kept``.

    Rules are learned from about ``labelled_rows`` labelled documents that pass the base
    check (all, if there are fewer); the statistics and verdicts cover every row. Documents
    without a label are judged like any other. An empty table gives no rows. Columns of ``docs``
    that are named like an added one are replaced; all others stay as they are.
    """
    known = (bounded_sample(labels.where("quality is not null"), labelled_rows, "doc_id")
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    labelled = text_statistics(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    rules = learn_rules(labelled.where(~fails_base()))
    # Kept apart, a document's own columns can't clash with those used here.
    judged = (text_statistics(docs.select(F.struct("*").alias("_row"), "text"))
              .withColumn("base_failed", fails_base())
              .withColumn("rule", first_rule(rules))
              .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
    added = [*BASE_STATISTICS, "base_failed", "rule", "kept"]
    return judged.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in added],
                         *added)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and the verdict of the quality rules for the documents table."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, table(spark, folder, "labels")).drop("text")
