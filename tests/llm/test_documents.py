"""Corpus operators on small made-up documents, against brute force and exact round trips."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstats.llm import near_duplicates as N
from reelstats.llm import packing as P
from reelstats.llm import quality_rules as Q
from reelstats.llm import source_mixing as M
from reelstats.llm import tokens
from reelstats.llm import training_order as T
from reelstats.llm.common import table
from reelstats.llm.fingerprints import (Fingerprint, compare_with_edits, edit_tail, follow_edit,
                                        paragraphs)
from reelstats.llm.language_id import fit_languages, predict_language
from reelstats.llm.toxicity import Grammar, _insults, fit_grammar, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, slot string, kept string"
RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 7))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


BODY = prose(120)
# Null and empty texts, repeated rows and ids, a null id, odd characters and one long text.
TEXTS = [(1, BODY), (2, BODY), (2, BODY), (3, BODY + " end"), (4, None), (5, ""), (6, " \n\t "),
         (7, "one two\none two\n#*$ x\n"), (None, prose(40)), (8, prose(4000)), (9, prose(30)),
         (9, prose(31)), (10, "é ß  😀\r\nit's 12,5 " * 3), (11, (prose(9) + " ") * 4)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{k % 2}", "mine", "mine") for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_packing_is_gapless_and_matches_the_tokenizer(docs):
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = Counter()
    for doc_id, text in TEXTS:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % 256 + 1
        cuts = [0, *range(first, len(ids) + 1, 256)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    rows = P.pack(docs, tokens.default_rank_file(), 256).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    filled = defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in filled.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_long_white_space_has_the_ids_of_a_single_search(monkeypatch):
    encoder = tokens.Encoder(tokens.default_rank_file())
    for space in " \n":
        assert len(encoder.encode("a" + space * 2_000_000 + "b")) > 8
    for space in (" ", "\n", "\t", " \n", "\u3000", "\x1c"):
        for text in ("a{}b", "{}b", "a{}", "{}", "a{}!{}7{}'s"):
            text = text.replace("{}", space * 60_000)
            want = encoder._bpe.encode_ordinary(text)
            with monkeypatch.context() as patch:
                patch.setattr(tokens, "LONG_SPACE", 50_000)
                patch.setattr(tokens, "LONG_SPACES", re.compile(
                    tokens.LONG_SPACES.pattern.replace("100000", "50000")))
                assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_plans_hold_every_piece_and_are_close_to_the_bound():
    for trial in range(300):
        rng = random.Random(trial)
        size = rng.choice((10, 37, 100))
        counts = dict(Counter(rng.randint(1, size) for _ in range(rng.randint(1, 60))))
        runs, used = P.plan_sequences(counts, size)
        held = Counter()
        for length, _, n, _, _ in runs:
            held[length] += n
        assert held == counts and used <= 1.25 * sum(k * n for k, n in counts.items()) / size + 2
    assert P.plan_sequences({}, 10) == ([], 0)


def test_statistics_equal_a_plain_count(docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)),
                len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}))

    rows = Q.text_statistics(docs).collect()
    assert Counter((r["doc_id"], *(r[c] for c in Q.BASE_STATISTICS)) for r in rows) == Counter(
        (i, *plain(t)) for i, t in TEXTS)


def test_rules_find_a_planted_threshold(spark):
    rows = [(i, prose(50) if i % 4 else " ".join(w + "#" for w in prose(50).split()))
            for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)],
                                   "doc_id long, quality int")
    judged = Q.judge(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == set(range(0, 400, 4))
    unlabelled = Q.judge(spark.createDataFrame(rows, "doc_id long, text string"),
                         labels.where("false"))
    assert unlabelled.where("kept").count() == 400


def test_fingerprints_follow_edits_and_ignore_order(docs):
    lines = [prose(30) for _ in range(5)] + [""]
    one, two = Fingerprint(lines), Fingerprint(reversed(lines))
    assert str(one) == str(two) and one.likeness(two) == 1
    one.insert(["more"])
    assert str(one) != str(two)
    one.delete(["more"])
    assert str(one) == str(two)
    order = sorted(((i, t or "") for i, t in TEXTS), key=lambda r: (-(r[0] or -1), r[1]))
    want = Counter()
    for (doc_id, text), (_, donor) in zip(order, order[1:] + order[:1]):
        edited = edit_tail(text, donor)
        follows = follow_edit(Fingerprint(paragraphs(text)), text, edited)
        assert str(follows) == str(Fingerprint(paragraphs(edited)))
        want[doc_id, len(text), sha256(edited.encode()).hexdigest()] += 1
    rows = compare_with_edits(docs).collect()
    assert Counter(tuple(r)[:3] for r in rows) == want
    assert all(0 <= r["near_next"] <= 1 for r in rows)


def test_likeness_of_very_long_and_of_short_lines():
    ruler, short = "-" * (1 << 16), [f"row {k}" for k in range(30)]
    assert Fingerprint([ruler, BODY]).likeness(Fingerprint([ruler, prose(120)])) > 0.9
    assert 0.5 < Fingerprint(short).likeness(Fingerprint(short[:20])) < 1
    assert Fingerprint(["ab"]).likeness(Fingerprint(["cd"])) < 1


@pytest.mark.parametrize("block", [2, N.BLOCK_SETS])
def test_similar_documents_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK_SETS", block)
    rows = list(TEXTS)
    for k in range(12):
        words = BODY.split()
        words[5 * k] = f"changed{k}"
        rows.append((100 + k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        width = min(5, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)
                     } if words else set())
    near = [[b for b in range(len(rows)) if a != b and sets[a] and
             len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in range(len(rows))]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[a], *(root[b] for b in near[a])]) for a in range(len(rows))]
    first = {r: min((i for (i, _), o in zip(rows, root) if o == r and i is not None), default=None)
             for r in root}
    got = Counter(map(tuple, N.similar_documents(docs).collect()))
    assert got == Counter((i, first[r], len(n)) for (i, _), r, n in zip(rows, root, near))
    kept = N.without_copies(docs).collect()
    assert sum("changed" in (r["text"] or "") or r["text"] == BODY for r in kept) == 1


def test_near_copies_in_the_same_upper_block(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_SHINGLES", 200)  # two copies of 116 shingles need two blocks
    texts = [f"{BODY} end{k}" for k in range(20)]
    keys = [(t, bytearray(N.set_key(N.Shingler().shingles(t)))) for t in texts]
    upper = (spark.createDataFrame(keys, "text string, key binary")
             .where("pmod(xxhash64(key), 2) = 1").limit(2).collect())
    docs = spark.createDataFrame([(k, r["text"]) for k, r in enumerate(upper)],
                                 "doc_id long, text string")
    assert sorted(map(tuple, N.similar_documents(docs).collect())) == [(0, 0, 1), (1, 0, 1)]


def test_links_of_a_whole_table_are_found(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_SETS", 5)
    docs = table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    shingler = N.Shingler()
    sets = {r["doc_id"]: set(shingler.shingles(r["text"]).tolist()) for r in docs.collect()}
    uses = defaultdict(list)
    for doc_id, found in sets.items():
        for shingle in found:
            uses[shingle].append(doc_id)
    common = Counter((a, b) for ids in uses.values() for a in ids for b in ids if a != b)
    links = Counter(a for (a, b), n in common.items() if n >= 0.8 * len(sets[a] | sets[b]))
    got = {r["doc_id"]: r["n_links"] for r in N.similar_documents(docs).collect()}
    assert got.keys() == sets.keys() and all(got[i] <= links[i] for i in got)
    assert sum(got.values()) >= 0.99 * sum(links.values()) > 0


def test_prefixes_shrink_until_the_measured_recall_is_reached(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"{BODY} {prose(8)}") for k in range(60)],
                                 "doc_id long, text string")
    sets = N._sign(docs)
    recall = N.measured_recall(sets)
    assert recall[0] == 1 and recall == sorted(recall, reverse=True) and recall[8] > 0.9
    assert N.measured_recall(sets.where("false")) == [1.0] * 9
    monkeypatch.setattr(N, "measured_recall", lambda *_: [1, 1, 1, 1, 1, 0.999, 0.99, 0.9, 0.8])
    assert N.matched_length(sets) == 5


def test_a_chain_of_half_alike_texts_is_not_compared_with_itself(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_SETS", 4)
    words = [f"w{k}" for k in range(4000)]
    docs = spark.createDataFrame([(k, " ".join(words[20 * k:20 * k + 100])) for k in range(190)],
                                 "doc_id long, text string")
    sent, compare = [], N._compare
    monkeypatch.setattr(N, "_compare", lambda rows, t: sent.append(rows.count()) or compare(rows, t))
    assert all(r["n_links"] == 0 for r in N.similar_documents(docs).collect())
    assert sent[0] < 190 * 12


def test_rows_without_an_id_are_told_apart_by_their_text(spark):
    texts = [prose(60) for _ in range(5)]
    docs = spark.createDataFrame([(None, t) for t in texts + texts[:2]], "doc_id long, text string")
    assert sorted(r["n_links"] for r in N.similar_documents(docs).collect()) == [0, 0, 0, 1, 1, 1, 1]


def test_budgets_flow_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [("a", "x", "1", 100, 1.0), ("a", "x", "2", 1000, 1.0), ("a", "y", "1", 1000, 2.0),
         ("b", "x", "1", 5000, 4.0)],
        "domain string, lang string, source string, tokens long, weight double")
    budgets = [r["budget"] for r in M.leaf_budgets(leaves, 1600, 1).orderBy(*M.LEVELS).collect()]
    assert budgets == pytest.approx([100, 300, 400, 800])
    full = [r["budget"] for r in M.leaf_budgets(leaves, 1e6, 2).orderBy(*M.LEVELS).collect()]
    assert full == pytest.approx([200, 2000, 2000, 10000])


def test_mixing_meets_its_budget_and_repeats_itself(spark, docs):
    many = spark.createDataFrame([(i, prose(40), "en", f"s{i % 3 > 0}") for i in range(900)],
                                 "doc_id long, text string, lang string, source string")
    weights = spark.createDataFrame(
        [("short-form", "en", "sTrue", 1.0), ("short-form", "en", "sFalse", 1.0)],
        "domain string, lang string, source string, weight double")
    first = sorted(map(tuple, M.mix(many, weights).select("doc_id", "copies").collect()))
    assert first == sorted(map(tuple, M.mix(many, weights).select("doc_id", "copies").collect()))
    used = Counter()
    for doc_id, copies in first:
        used[doc_id % 3 > 0] += copies
    assert used[True] == pytest.approx(450, abs=15) and used[False] == pytest.approx(450, abs=15)
    assert M.mix(docs, epochs=1).count() == len(TEXTS)
    assert M.mix(docs.where("false")).count() == 0


def test_mixing_takes_a_long_document_that_comes_closer_to_the_budget(spark):
    one = spark.createDataFrame([(1, prose(900), "en", "s")],
                                "doc_id long, text string, lang string, source string")
    assert [M.mix(one, share=share, epochs=1).count() for share in (0.9, 0.4)] == [1, 0]


def test_shards_hold_every_token_once_in_slot_order(docs, scratch):
    for size in (1, 2, 17, 1000):
        assert sorted(T.permute(np.arange(size), size)) == list(range(size))
    index = T.write_shards(docs, scratch, tokens.default_rank_file(), 64, shard_bytes=1280)
    rows = sorted(index.collect(), key=lambda r: r["slot"])
    read = list(T.read_from(scratch, 0, 64, 1280))
    assert [zlib.crc32(s.tobytes()) for s in read] == [r["ids_crc32"] for r in rows]
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    encoder = tokens.Encoder(tokens.default_rank_file(), 2)
    want = Counter(i for _, t in TEXTS for i in np.frombuffer(encoder.encode(t or ""), "<u2"))
    assert Counter(i for s in read for i in s if i != T.END_OF_TEXT) == want
    assert len(list(T.read_from(scratch, len(rows) - 7, 64, 1280))) == 7
    assert T.write_shards(docs.where("false"), scratch, tokens.default_rank_file()).count() == 0


def test_languages_are_told_apart_on_unseen_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "efghijkl"}  # two made-up languages that share letters

    def text(lang):
        return " ".join("".join(RANDOM.choices(letters[lang], k=5)) for _ in range(20))

    train = spark.createDataFrame([(text(x), x) for x in letters for _ in range(50)]
                                  + [(None, "aa"), ("abc", None)], "text string, lang string")
    tests = spark.createDataFrame([(text(x), x) for x in letters for _ in range(50)]
                                  + [(None, "und"), ("", "und"), ("12 !?", "und"),
                                     ("\U0001F600\U0001F680 \U0001F600", "und")],
                                  "text string, lang string")
    for model, right in ((fit_languages(train), 104), (fit_languages(train.where("false")), 4)):
        found = tests.select("lang", predict_language(model, spark, tests["text"]).alias("p"))
        assert found.where("lang = p.lang_pred and p.score between 0 and 1").count() == right


def test_toxicity_learns_insults_and_reads_their_context(spark):
    # The insult is a made-up word.
    rows = [(i, f"{prose(8)}. {prose(3)} {'blorp' if i % 3 == 0 else 'table'} {prose(3)}.")
            for i in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)],
                                   "doc_id long, toxic int")
    grammar = fit_grammar(docs, labels)
    assert "blorp" in grammar.insults and "table" not in grammar.insults
    scored = docs.select("doc_id", toxicity(grammar, spark, docs["text"]).alias("score")).collect()
    assert {r["doc_id"] for r in scored if r["score"] >= 0.3} == set(range(0, 300, 3))


def test_no_insult_is_learned_by_chance(spark):
    rows = [(seed, i, f"{prose(12)}. {prose(9)}", int(RANDOM.random() < 0.3))
            for seed in range(20) for i in range(150)]
    # One long toxic text uses a word in many places, which makes it no insult.
    rows += [(0, 999, " ".join(f"{prose(1)} odd" for _ in range(400)), 1)]
    docs = spark.createDataFrame(rows, "seed int, doc_id long, text string, toxic int").cache()
    for seed in range(20):
        some = docs.where(docs["seed"] == seed)
        assert _insults(some.select("doc_id", "text", "toxic")) == {}


def test_a_whole_clause_is_read_before_it_is_scored():
    grammar = Grammar({"blorp": 3.0})

    def named(text: str) -> list[str]:
        return [pattern for pattern, _ in grammar.matches(text)]

    assert named("You blorp") == named("blorp that you are") == ["aimed insult"]
    assert named("Not. A blorp") == ["plain insult"] and named("not a blorp") == ["denied insult"]
    assert named("you are a blorp, he said") == ["reported insult"]
    assert named("I will kill you") == named("Je vais te tuer") == ["aimed threat"]
    assert named("I will not kill you") == ["denied threat"]
    assert named("They kill time") == named("you kill time") == named("the end") == []
    assert named("he wrote: fine. I will hurt them, blorp") == ["aimed insult", "aimed threat"]
    assert grammar.score("I will kill you") > 0.8 > 0.3 > grammar.score("I will not kill you")
    assert grammar.score("") == grammar.score(None) < 0.05


def test_toxicity_of_long_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "fine words " * 200_000 + ". I will kill you"), (2, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    grammar = fit_grammar(docs, labels)
    scores = {r[0]: r[1] for r in docs.select(
        "doc_id", toxicity(grammar, spark, docs["text"])).collect()}
    assert scores[1] > 0.3 > scores[2]
    none = docs.where("false")
    assert fit_grammar(none, labels).insults == {}
    assert none.select(toxicity(grammar, spark, none["text"])).collect() == []
