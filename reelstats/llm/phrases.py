"""Collocations: frequent phrases whose words come together more often than chance.

A phrase can be frequent only if all its words and all shorter phrases in it are. So candidates
are found in three scans, each fed by the last: single words, pairs of frequent words, and
longer phrases made of frequent pairs. These scans add up hashes, which may count a phrase too
often but never too seldom. Which hashes are frequent is kept in a bit map of fixed size.

What is left is put into double-array tries over words. A last scan starts a state at every word
of a text and moves all of them through the trie together, one word at a time, and counts the
states that arrive at each phrase. The sums over all tasks are exact.

Words are known by 64-bit hashes of language and letters throughout; among a billion different
words, the chance that any two share one is 3%.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import table
from reelstats.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
NO_LANGUAGE = "und"
# Phrases in one trie; more are spread over several tries, each with a scan of its own.
TRIE_PHRASES = 2_000_000
BIT_MAP_BITS = 27
KEY_BITS = 40
# Sums of hashes are dealt out in one part for so many bytes of text.
PART_BYTES, MOST_PARTS = 8_000_000, 16_384
HELD_HASHES = 4_000_000
STATES = 65_536
WINDOW_BYTES = 4_000_000
EDGE = {"head": "long", "parent": "long", "word": "long", "hash": "long", "lang": "string",
        "letters": "string"}

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
ODD = np.uint64(0x9E3779B97F4A7C15)
STEP = 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    x = (x ^ (x >> np.uint64(29))) * ODD
    return x ^ (x >> np.uint64(32))


def longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase that one more word follows."""
    return mixed(phrase * np.uint64(3) + word)


class Reader:
    """Splits the bytes of many texts into hashed words, all at once."""

    def __init__(self):
        letters = np.arange(256, dtype=np.uint8)
        capital = (letters >= ord("A")) & (letters <= ord("Z"))
        self.lower = np.where(capital, letters + 32, letters).astype(np.uint8)
        self.value = mixed(self.lower.astype(np.uint64) + np.uint64(1))
        self.kind = np.zeros(256, np.uint8)
        self.kind[list(BLANKS)] = 1
        self.kind[list(BREAKS)] = 2
        self.powers = self.inverses = np.ones(1, np.uint64)

    def read(self, data: np.ndarray, starts: np.ndarray, languages: np.ndarray) -> dict:
        """Words of texts that begin at ``starts``: hash, place, text, and whether one follows."""
        if len(self.powers) <= len(data):
            factors = np.full(len(data) + 1, STEP, np.uint64)
            factors[0] = 1
            self.powers = np.cumprod(factors)
            factors[1:] = pow(STEP, -1, 1 << 64)
            self.inverses = np.cumprod(factors)
        kind = self.kind[data]
        inside = kind == 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        new_text = starts[starts < len(data)]
        begins[new_text] = inside[new_text]
        begin = np.flatnonzero(begins)
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:]
        end = np.flatnonzero(ends) + 1
        sums = np.concatenate((np.zeros(1, np.uint64),
                               np.cumsum(self.value[data] * self.powers[:len(data)])))
        text = np.searchsorted(starts, begin, side="right") - 1
        word = mixed((sums[end] - sums[begin]) * self.inverses[begin] ^ languages[text])
        piece = np.concatenate(([0], np.cumsum(kind == 2)))[begin]
        follows = np.zeros(len(begin), bool)
        follows[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
        return {"word": word, "follows": follows, "begin": begin, "end": end, "text": text}


def hashed(texts: list[str]) -> np.ndarray:
    """64-bit hashes of a few short texts."""
    return np.array([int.from_bytes(t.encode("utf-8"), "little") % ((1 << 61) - 1)
                     for t in texts], np.uint64)


def windows(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes of texts after a break or between texts, where no phrase goes across."""
    at = 0
    is_break = np.zeros(256, bool)
    is_break[list(BREAKS)] = True
    while at < len(data):
        end = min(at + WINDOW_BYTES, len(data))
        while end < len(data):
            # The last safe place in the window, or else in the bytes that follow it.
            near = np.flatnonzero(is_break[data[at:end]])[-1:] + at + 1
            text = starts[np.searchsorted(starts, end, side="right") - 1]
            cut = max([*near, text])
            if cut > at:
                end = int(cut)
                break
            end = min(end + WINDOW_BYTES, len(data))
        yield at, end
        at = end


def scan(docs: DataFrame, task: Callable[[], Callable[[dict | None], Iterable]], schema: str
         ) -> DataFrame:
    """Read the words of (lang, text) rows, window by window, with one reader for each task.

    ``task()`` gives a function that takes a window's words, and at the end of the task None; it
    returns the record batches that are ready.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, take = Reader(), task()
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            names = batch.column("lang").dictionary_encode()
            if not len(texts):
                continue
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[
                texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            starts, known = offsets[:-1] - offsets[0], names.dictionary.to_pylist()
            codes = names.indices.to_numpy()
            hashes = hashed(known)[codes]
            for a, b in windows(data, starts):
                first = np.searchsorted(starts, a, side="right") - 1
                last = np.searchsorted(starts, b, side="left")
                words = reader.read(data[a:b], np.maximum(starts[first:last] - a, 0),
                                    hashes[first:last])
                if len(words["word"]):
                    words |= {"bytes": reader.lower[data[a:b]], "languages": known,
                              "language": codes[first:last][words["text"]]}
                    yield from take(words)
        yield from take(None)

    return docs.mapInArrow(run, schema)


def planes(numbers: np.ndarray) -> bytes:
    """Numbers with all their lowest bytes first, then the next: small ones compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def frequent(docs: DataFrame, hashes: Callable[[dict], np.ndarray], min_count: int,
             parts: int) -> np.ndarray:
    """A bit map of the hashes that ``hashes`` finds at least ``min_count`` times in all texts.

    The first 40 bits of a hash are summed. Tasks send them sorted, as differences, in one row for
    each of ``parts`` ranges, which takes a quarter of the room of one row per hash.
    """
    width = (1 << KEY_BITS) // parts + 1

    def task() -> Callable:
        held: list[np.ndarray] = []

        def take(words: dict | None) -> Iterator[pa.RecordBatch]:
            if words is not None:
                held.append(hashes(words) >> np.uint64(64 - KEY_BITS))
            if held and (words is None or sum(map(len, held)) > HELD_HASHES):
                keys, n = np.unique(np.concatenate(held), return_counts=True)
                held.clear()
                part = (keys // np.uint64(width)).astype(np.int64)
                first = np.flatnonzero(np.diff(part, prepend=-1))
                steps = np.diff(keys, prepend=np.uint64(0)).astype(np.uint32)
                steps[first] = keys[first] % np.uint64(width)
                n = np.minimum(n, min_count).astype(np.uint32)
                spans = list(zip(first, [*first[1:], len(keys)]))
                yield pa.record_batch({
                    "part": part[first].astype(np.int32),
                    "steps": pa.array([planes(steps[a:b]) for a, b in spans], pa.binary()),
                    "n": pa.array([planes(n[a:b]) for a, b in spans], pa.binary())})

        return take

    def add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.cumsum(from_planes(x, np.uint32), dtype=np.int64)
                               for x in rows["steps"]])
        n = np.concatenate([from_planes(x, np.uint32) for x in rows["n"]])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        often = np.add.reduceat(n[order], first, dtype=np.int64) >= min_count
        return pd.DataFrame({"hash": keys[first][often] + int(key[0]) * width})

    found = scan(docs, task, "part int, steps binary, n binary").groupBy("part").applyInPandas(
        add_up, "hash long")
    slot = F.col("hash").bitwiseAND((1 << BIT_MAP_BITS) - 1)
    rows = found.groupBy(F.shiftright(slot, 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(1 << (BIT_MAP_BITS - 6), np.uint64)
    bits[rows["cell"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(64 - KEY_BITS)) & np.uint64((1 << BIT_MAP_BITS) - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def candidates(docs: DataFrame, min_count: int) -> DataFrame:
    """All phrases that may be frequent, as edges of a trie.

    An edge leads from the phrase ``parent`` by ``word`` to the phrase ``hash``. ``head`` is the
    phrase's first word, and ``letters`` spell ``word``. Each word of a candidate also has an
    edge from the root, 0.
    """
    share = docs.sparkSession.sparkContext.broadcast
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(max(size // PART_BYTES, (1 << (KEY_BITS - 32)) + 1), MOST_PARTS)
    words = share(frequent(docs, lambda w: w["word"], min_count, parts))

    def pairs_of(w: dict) -> tuple[np.ndarray, np.ndarray]:
        known = in_map(words.value, w["word"])
        first = np.flatnonzero(w["follows"][:-1] & known[:-1] & known[1:])
        return first, longer(w["word"][first], w["word"][first + 1])

    pairs = share(frequent(docs, lambda w: pairs_of(w)[1], min_count, parts))

    def phrases_of(w: dict) -> Iterator[tuple[np.ndarray, ...]]:
        """For each length the places, parents and hashes of phrases made of frequent pairs."""
        first, phrase = pairs_of(w)
        good = in_map(pairs.value, phrase)
        first, parent, phrase = first[good], w["word"][first[good]], phrase[good]
        goes_on = np.zeros(len(w["word"]), bool)
        goes_on[first] = True
        for size in range(2, MAX_WORDS + 1):
            yield first, parent, phrase
            more = goes_on[first + size - 1]
            if size < MAX_WORDS:
                first, parent = first[more], phrase[more]
                phrase = longer(parent, w["word"][first + size])

    longest = share(frequent(docs, lambda w: np.concatenate(
        [phrase for _, _, phrase in list(phrases_of(w))[1:]]), min_count, parts))

    def task() -> Callable:
        seen = np.zeros(0, np.uint64)
        held: list[tuple] = []

        def take(w: dict | None) -> Iterator[pa.RecordBatch]:
            nonlocal seen
            if w is not None:
                found = []
                rooted = np.ones(len(w["word"]), bool)
                for size, (first, parent, phrase) in enumerate(phrases_of(w), 2):
                    if size > 2:
                        # The map may have a phrase by chance whose parent it lacks.
                        good = in_map(longest.value, phrase) & rooted[first]
                        first, parent, phrase = first[good], parent[good], phrase[good]
                        rooted[:] = False
                        rooted[first] = True
                    last = first + size - 1
                    found.append((w["word"][first], parent, phrase, last))
                    if size == 2:
                        both = np.concatenate((first, last))
                        word = w["word"][both]
                        found.append((word, np.zeros(len(both), np.uint64), word, both))
                head, parent, phrase, last = map(np.concatenate, zip(*found))
                phrase, at = np.unique(phrase, return_index=True)
                new = ~np.isin(phrase, seen, assume_unique=True)
                at, last, seen = at[new], last[at[new]], np.concatenate((seen, phrase[new]))
                names = np.array(w["languages"], object)[w["language"][last]]
                held.append((head[at], parent[at], w["word"][last], phrase[new], names, np.array(
                    [w["bytes"][a:b].tobytes().decode("utf-8", "replace") for a, b in zip(
                        w["begin"][last], w["end"][last])], object)))
            if held and (w is None or len(seen) > HELD_HASHES):
                columns = list(map(np.concatenate, zip(*held)))
                held.clear()
                seen = seen[:0]
                order = np.argsort(columns[0])
                part = columns[0][order] // np.uint64((1 << 64) // parts + 1)
                ends = np.flatnonzero(np.diff(part, append=np.uint64(parts))) + 1
                offsets = pa.array([0, *ends], pa.int32())
                if len(order):
                    yield pa.record_batch({"part": part[ends - 1].astype(np.int32), **{
                        name: pa.ListArray.from_arrays(offsets, pa.array(
                            c[order].view(np.int64) if kind == "long" else c[order], pa_type))
                        for (name, kind), c in zip(EDGE.items(), columns)
                        for pa_type in [pa.int64() if kind == "long" else pa.string()]}})

        return take

    def once(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({name: np.concatenate(rows[name].tolist()) for name in EDGE}
                            ).drop_duplicates("hash")

    lists = ", ".join(f"{name} array<{kind}>" for name, kind in EDGE.items())
    return scan(docs, task, f"part int, {lists}").groupBy("part").applyInPandas(
        once, ", ".join(f"{name} {kind}" for name, kind in EDGE.items()))


def fit_rows(number: np.ndarray, first: np.ndarray, sizes: np.ndarray, width: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """Lay rows of numbers below ``width`` over each other so that no two share a cell.

    Returns the base of each row and the cell of each number. Large rows go first. Rows of like
    size are tried together at random bases, and there is more room after every eighth try. A row
    of one number fits everywhere, so these then fill the gaps.
    """
    rng = np.random.default_rng(0)
    used = np.zeros(width + 1, bool)
    used[0] = True
    cell, base_of = np.zeros(len(number), np.int64), np.zeros(len(sizes), np.int64)
    most = width
    while most > 1:
        left = np.flatnonzero((sizes > max(most // 2, 1)) & (sizes <= most))
        tries = 0
        while len(left):
            n = sizes[left]
            if tries % 8 == 0:
                used = np.append(used, np.zeros(n.sum() + width, bool))
            tries += 1
            row = np.repeat(np.arange(len(left)), n)
            at = np.arange(len(row)) + np.repeat(first[left] - np.cumsum(n) + n, n)
            base = rng.integers(0, len(used) - width, len(left), endpoint=True)
            to = base[row] + number[at]
            taken = np.ones(len(to), bool)
            taken[np.unique(to, return_index=True)[1]] = False
            fits = np.bincount(row, taken | used[to], len(left)) == 0
            here = fits[row]
            used[to[here]] = True
            cell[at[here]] = to[here]
            base_of[left[fits]] = base[fits]
            left = left[~fits]
        most //= 2
    alone = np.flatnonzero(sizes == 1)
    used = np.append(used, np.zeros(max(len(alone) - int((~used).sum()), 0), bool))
    free = np.flatnonzero(~used)[:len(alone)]
    cell[first[alone]] = free
    base_of[alone] = free - number[first[alone]]
    return base_of, cell


def build_trie(parent: np.ndarray, word: np.ndarray, phrase: np.ndarray) -> dict:
    """A double-array trie: a state's children lie at its base plus their number.

    A word's number is read in two halves with a state between them. So no state has more children
    than about the root of the number of words, and all find a place quickly.
    """
    words = np.unique(word)
    number = np.searchsorted(words, word)
    bits = (len(words).bit_length() + 1) // 2
    # Nodes are the phrases by hash, then the root, then the states between two halves.
    order = np.argsort(phrase)
    number, phrase, root = number[order], phrase[order], len(phrase)
    above = np.where(parent[order] == 0, root, np.searchsorted(phrase, parent[order]))
    halves, between = np.unique((above << bits) + (number >> bits), return_inverse=True)
    nodes = root + 1 + np.arange(len(halves))
    owner = np.concatenate((halves >> bits, nodes[between]))
    half = np.concatenate((halves, number)) & ((1 << bits) - 1)
    child = np.concatenate((nodes, np.arange(root)))
    order = np.argsort(owner, kind="stable")
    owner, half, child = owner[order], half[order], child[order]
    owners, first, sizes = np.unique(owner, return_index=True, return_counts=True)
    base_of, cell = fit_rows(half, first, sizes, 1 << bits)
    size = int(cell.max(initial=0)) + 1
    state = np.zeros(root + 1 + len(halves), np.int64)
    state[child] = cell
    base, check = np.full(size, size, np.int32), np.full(size, -2, np.int32)
    base[state[owners]] = base_of
    check[cell] = state[owner]
    names = np.zeros(size, np.uint64)
    names[state[:root]] = phrase
    return {"words": words, "bits": bits, "base": base, "check": check, "phrase": names}


def step(trie: dict, state: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Move every state by its word; -1 where the trie has no such phrase."""
    for half in (number >> trie["bits"], number & ((1 << trie["bits"]) - 1)):
        to = trie["base"][state] + half
        to[(to < 0) | (to >= len(trie["base"]))] = 0
        state = np.where(trie["check"][to] == state, to, -1)
    return state


def trie_counts(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Exact counts of all phrases in ``edges``: (hash, n)."""
    rows = edges.select("parent", "word", "hash").toPandas().astype("int64")
    shared = docs.sparkSession.sparkContext.broadcast(
        build_trie(*(rows[c].to_numpy().view(np.uint64) for c in rows)))

    def task() -> Callable:
        trie = shared.value
        words = trie["words"]
        counts = np.zeros(len(trie["base"]), np.int64)

        def take(w: dict | None) -> Iterator[pa.RecordBatch]:
            if w is None:
                blocks = range(0, len(counts), STATES)
                yield pa.record_batch({
                    "block": pa.array([i // STATES for i in blocks], pa.int32()),
                    "n": pa.array([planes(counts[i:i + STATES]) for i in blocks], pa.binary())})
            elif len(words):
                number = np.minimum(np.searchsorted(words, w["word"]), len(words) - 1)
                known = words[number] == w["word"]
                at = np.flatnonzero(known)
                state = np.zeros(len(at), np.int64)
                for _ in range(MAX_WORDS):
                    state = step(trie, state, number[at])
                    at, state = at[state >= 0], state[state >= 0]
                    np.add.at(counts, state, 1)
                    more = w["follows"][at]
                    at, state = at[more] + 1, state[more]
                    at, state = at[known[at]], state[known[at]]

        return take

    def add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        n = sum(from_planes(x, np.int64) for x in rows["n"])
        at = np.flatnonzero(n)
        phrase = shared.value["phrase"][at + int(key[0]) * STATES]
        return pd.DataFrame({"hash": phrase.view(np.int64), "n": n[at]})

    return scan(docs, task, "block int, n binary").groupBy("block").applyInPandas(
        add_up, "hash long, n long")


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent phrase of one to five words: (lang, path, words, n), ``path`` in hashes.

    Of single words, those in no longer frequent phrase are left out.
    """
    edges = materialize(candidates(docs, min_count), "phrase-edges")
    tries = max(1, -(-edges.count() // TRIE_PHRASES))
    parts = [trie_counts(docs, edges.where(F.pmod("head", F.lit(tries)) == i))
             for i in range(tries)]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    counts = materialize(edges.drop("head").join(counts.where(F.col("n") >= min_count), "hash"),
                         "phrase-counts")
    level = counts.where("parent = 0").select(
        "hash", "lang", F.array("word").alias("path"), F.array("letters").alias("words"), "n")
    out = level
    for _ in range(MAX_WORDS - 1):
        above = level.select(F.col("hash").alias("parent"), "path", "words")
        level = counts.join(above, "parent").select(
            "hash", "lang", F.array_append("path", F.col("word")).alias("path"),
            F.array_append("words", F.col("letters")).alias("words"), "n")
        out = out.unionByName(level)
    return out.drop("hash")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how far their parts attract each other.

    Texts are lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line breaks, and those
    into words at blanks and tabs. A phrase has two to five words in one piece and occurs ``a``
    times, at least ``min_count``. Cut in two parts that occur l and r times, it scores
    floor(1000 a n / (l r)), n being the language's number of words; its weakest cut counts, the
    first of equals. Phrases that never occur outside a longer one are left out.

    A null language is read as 'und', null and empty texts have no phrases, repeated rows count
    each, and an empty table gives no rows. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.col("text").cast("string").alias("text")).where(F.length("text") > 0)

    def total(w: dict | None) -> Iterator[pa.RecordBatch]:
        if w is not None:
            n = np.bincount(w["language"], minlength=len(w["languages"]))
            yield pa.record_batch({"lang": pa.array(w["languages"], pa.string()),
                                   "words": n.astype(np.int64)})

    totals = materialize(scan(docs, lambda: total, "lang string, words long").groupBy("lang").agg(
        F.sum("words").alias("total")), "phrase-totals")
    counts = materialize(phrase_counts(docs, min_count), "phrases")
    size = F.size("path")
    spans = F.array(*[F.struct(F.lit(i).alias("at"), F.lit(k).alias("size"))
                      for k in range(1, MAX_WORDS) for i in range(MAX_WORDS - k + 1)])
    parts = (counts.where(size > 1).select("path", F.col("n").alias("a"), size.alias("whole"),
                                           F.explode(spans).alias("s"))
             .where((F.col("s.size") < F.col("whole"))
                    & (F.col("s.at") + F.col("s.size") <= F.col("whole")))
             .select("path", "a", "whole", "s.at", "s.size",
                     F.slice("path", F.col("s.at") + 1, F.col("s.size")).alias("part")))
    covered = parts.where("size > 1").groupBy(F.col("part").alias("path")).agg(
        F.max("a").alias("longest"))
    found = parts.where("at = 0 or at + size = whole").join(
        counts.select(F.col("path").alias("part"), F.col("n").alias("f")), "part")
    cut = F.when(F.col("at") == 0, F.col("size")).otherwise(F.col("at"))
    cuts = found.groupBy("path", cut.alias("k")).agg(
        F.max(F.when(F.col("at") == 0, F.col("f"))).alias("l"),
        F.max(F.when(F.col("at") > 0, F.col("f"))).alias("r"))

    def exact(name: str):
        return F.col(name).cast("decimal(19,0)")

    scored = (counts.where(size > 1).withColumnRenamed("n", "a").join(cuts, "path")
              .join(totals, "lang")
              .withColumn("top", exact("a") * exact("total") * F.lit(1000).cast("decimal(4,0)"))
              .withColumn("bottom", exact("l") * exact("r"))
              .withColumn("score", F.expr("top div bottom")))
    best = scored.groupBy("path").agg(F.min_by(F.struct(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "l", "r",
        F.col("total").alias("n"), "score"), F.struct("score", "k")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(covered, "path", "left")
            .where(F.col("longest").isNull() | (F.col("longest") < F.col("best.a")))
            .select("best.*").withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrases_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents table."""
    return collocations(table(spark, folder, "documents"))
