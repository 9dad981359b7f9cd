"""Main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a union-free regular expression over a page's elements: some are optional,
some repeat, and text slots hold what changes from page to page. It starts as one page and is
aligned with the others of its host; a mismatch becomes an optional or a repeated element.
Tasks fold their own pages first, so only small wrappers are shuffled. The wrapper's region
with the article then says which slots of a page are its text.
"""

from __future__ import annotations

import json
import re
import sys
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import table
from reelstats.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])

# A tag: only a quote after an equals sign opens a value, and nothing is ever read twice.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
# Elements whose content is never text.
HIDDEN = frozenset("script style noscript template textarea svg iframe title".split())
# Elements nested more deeply are read as neighbours, as browsers do.
DEEPEST = 512
# Levels of elements that a wrapper tells apart.
WRAPPER_LEVELS = 100
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q "
                   "s samp small source span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param track".split())
CLOSES_ITSELF = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
PAGE = frozenset("html body main article".split())
DROPPED = frozenset("nav header footer aside form button select menu dialog head".split())
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr header menu modal nav navbar navigation newsletter notice "
    "notices popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "toolbar widget".split())
# Words that may stand beside these in a name, as in site-header or comment-list.
PLACES = frozenset("area bar block box buttons container content global group inner items left links "
                   "list message outer page panel posts right section site slot top bottom text "
                   "wrap wrapper".split())
ARTICLE = frozenset(["article", "main"])
# Elements that never hold the page's text. A form may be all of a page.
ASIDES = DROPPED - {"form"}
SALTS = 64
# A node of a wrapper: element, quantifier ("", "?" or "+"), characters of text, children.
Node = list


@dataclass(eq=False, slots=True)
class Element:
    """An open element; ``mark`` is ``!`` if it or what it is called is not an article's."""

    name: str
    mark: str


def _mark(name: str, attributes: str) -> str:
    if name in PAGE:
        return ""
    if name in DROPPED:
        return "!"
    for found in NAMED.finditer(attributes):
        for called in (found[1] or found[2] or found[3] or "").lower().split():
            # A name such as social-impact is no more than a name.
            words = set(re.split(r"[_-]+", called))
            if words & DROPPED_NAMES and words <= DROPPED_NAMES | PLACES:
                return "!"
    return ""


def _unmark_wrappers(found: list[tuple[tuple[Element, ...], str]]) -> None:
    """Clear the marks of elements around the page's article or most of its text.

    A name such as ``has-sidebar`` tells what is beside the text, not what the element is.
    """
    sized = [(path, len(text)) for path, text in found
             if not any(e.mark and e.name in ASIDES for e in path)]
    if not any(e.mark for path, _ in sized for e in path):
        return

    def shown(rows: list[tuple[tuple[Element, ...], int]]) -> int:
        return sum(size for path, size in rows if not any(e.mark for e in path))

    region = sized
    for name in ("main", "article"):
        # Each block in such an element, with the marked elements around that element.
        inside = [(path, size, [e for e in path[:[e.name for e in path].index(name)] if e.mark])
                  for path, size in sized if any(e.name == name for e in path)]
        fewest = min((len(around) for _, _, around in inside), default=0)
        nearest = [row for row in inside if len(row[2]) == fewest]
        # Articles may also be teasers or comments beside a longer text.
        if fewest and name == "article" and sum(row[1] for row in nearest) < shown(region):
            continue
        for _, _, around in nearest:
            for element in around:
                element.mark = ""
        region = [row[:2] for row in nearest] or region
    while True:
        held: Counter[Element] = Counter()
        for path, size in region:
            outermost = next((e for e in path if e.mark), None)
            if outermost:
                held[outermost] += size
        element, size = max(held.items(), key=lambda row: row[1], default=(None, 0))
        if size <= shown(region):
            return
        element.mark = ""


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Every block of text in page order, with the elements around it.

    References are decoded after markup is removed, and white space becomes one space. Tags
    left open are closed by what follows, as browsers do. Elements that are not an article's
    are marked with ``!``.
    """
    found = list(_blocks(html))
    _unmark_wrappers(found)
    for path, text in found:
        yield tuple([e.name + e.mark for e in path]), text


def _tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Markup in page order: where it begins and ends, a slash if it closes, name, attributes.

    Comments and elements without text have no name. A tag that the page's end cuts off takes
    the rest of the page with it.
    """
    at = 0
    while (at := html.find("<", at)) >= 0:
        start, tag = at, TAG.match(html, at)
        if tag:
            at, name = tag.end(), tag[2].lower()
            if name in HIDDEN and not tag[1] and not (name == "svg" and tag[3].endswith("/")):
                close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
                at = html.find(">", close.end()) + 1 if close else 0
                name = ""
            yield start, at or len(html), tag[1], name, tag[3]
        elif html.startswith("<!--", at):
            at = html.find("-->", at + 4) + 3
            at = at if at > 2 else 0
            yield start, at or len(html), "", "", ""
        elif html[at + 1:at + 2] in ("!", "?", "/") or html[at + 1:at + 2].isalpha():
            at = 0 if html[at + 1].isalpha() else html.find(">", at) + 1
            yield start, at or len(html), "", "", ""
        else:
            at += 1
            continue
        if not at:
            return


def _blocks(html: str) -> Iterator[tuple[tuple[Element, ...], str]]:
    stack: list[Element] = []
    around: tuple[Element, ...] = ()
    parts: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[tuple[Element, ...], str]]:
        nonlocal around
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            # Neighbours share one path, however deep it is.
            if len(around) != len(stack) or around[-1:] != tuple(stack[-1:]):
                around = tuple(stack)
            yield around, text

    for start, end, closes, name, attributes in _tags(html):
        parts.append(html[at:start])
        at = end
        if not name or name in INLINE:
            if name in ("br", "img"):
                parts.append(" ")
            continue
        yield from flush()
        if name in VOID:
            continue
        if closes:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].name == name), None)
            if place is not None:
                del stack[place:]
            continue
        last = stack[-1].name if stack else ""
        if last in CLOSES_ITSELF and (name == last or last[0] in "ph"):
            stack.pop()
        if not attributes.endswith("/") and len(stack) < DEEPEST:
            stack.append(Element(name, _mark(name, attributes)))
    parts.append(html[at:])
    yield from flush()


def _fold(nodes: list[Node]) -> list[Node]:
    """Join neighbours of the same element into one that repeats."""
    out: list[Node] = []
    for node in nodes:
        if out and out[-1][0] == node[0]:
            out[-1] = _merge(out[-1], node)
            out[-1][1] = "+"
        else:
            out.append(node)
    return out


def _merge(a: Node, b: Node) -> Node:
    return [a[0], "+" if "+" in (a[1], b[1]) else a[1] or b[1], a[2] + b[2], align(a[3], b[3])]


def align(a: list[Node], b: list[Node]) -> list[Node]:
    """One expression for two lists of elements: what only one of them has is optional."""
    if [n[0] for n in a] == [n[0] for n in b]:
        return [_merge(x, y) for x, y in zip(a, b)]
    out: list[Node] = []
    steps = SequenceMatcher(None, [n[0] for n in a], [n[0] for n in b], False).get_opcodes()
    for step, i, j, k, m in steps:
        if step == "equal":
            out += [_merge(x, y) for x, y in zip(a[i:j], b[k:m])]
        else:
            out += [[n[0], n[1] or "?", *n[2:]] for n in a[i:j] + b[k:m]]
    return _fold(out)


def page_wrapper(html: str) -> list[Node]:
    """The wrapper of a single page: its elements with text, repeated ones folded."""
    root: Node = ["", "", 0, []]
    opened: list[tuple[str, Node]] = []
    for path, text in blocks(html):
        path = path[:WRAPPER_LEVELS]
        same = 0
        for (label, _), other in zip(opened, path):
            if label != other:
                break
            same += 1
        # Blocks of one parent are siblings; a repeated leaf element is folded below.
        if same == len(path) and path:
            same -= 1
        del opened[same:]
        for label in path[same:]:
            node: Node = [label, "", 0, []]
            (opened[-1][1] if opened else root)[3].append(node)
            opened.append((label, node))
        (opened[-1][1] if opened else root)[3].append(["#", "", len(text), []])

    def fold(node: Node) -> Node:
        children = _fold([fold(child) for child in node[3]])
        return [node[0], node[1], node[2] + sum(child[2] for child in children), children]

    return fold(root)[3]


def expression(wrapper: list[Node]) -> str:
    """A wrapper as a regular expression over elements; ``#`` is a text slot."""
    return " ".join((f"{n[0]}({expression(n[3])})" if n[3] else n[0]) + n[1] for n in wrapper)


def article_paths(wrapper: list[Node]) -> list[str]:
    """Where a wrapper holds its article: article elements, or else all of the page."""
    found: list[str] = []

    def look(nodes: list[Node], path: str) -> None:
        for name, _, chars, children in nodes:
            if name in ARTICLE and chars:
                found.append(f"{path}/{name}/")
            elif not name.endswith("!"):
                look(children, f"{path}/{name}")

    look(wrapper, "")
    return found or ["/"]


def own_article_paths(paths: list[str]) -> list[str]:
    """Where a single page holds its article, at any depth, from the paths of its blocks."""
    found = set()
    for path in paths:
        for article in re.finditer(r"/(?:article|main)/", path):
            if "!" not in path[:article.start()]:
                found.add(path[:article.end()])
            break
    return sorted(found) or ["/"]


def main_text(html: str | None, paths: list[str]) -> str:
    """Blocks inside the article's elements, without menus and the like, one per line.

    A page without any of the given elements is read by its own wrapper.
    """
    html = html or ""
    found = [("/" + "/".join([*path, ""]), text) for path, text in blocks(html)]
    if not any(path.startswith(tuple(paths)) for path, _ in found):
        paths = own_article_paths([path for path, _ in found])
    return "\n".join(text for path, text in found
                     if "!" not in path and path.startswith(tuple(paths)))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host of columns ``host`` and ``html``, as JSON in column ``wrapper``."""
    def join(known: dict[str, list], host: str, wrapper: list[Node]) -> None:
        known[host] = align(known[host], wrapper) if host in known else wrapper

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[str, list] = {}
            for host, html in zip(batch["host"], batch["html"]):
                join(known, host, page_wrapper(html))
            yield as_frame(known)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list] = {}
        for batch in batches:
            for host, wrapper in zip(batch["host"], batch["wrapper"]):
                if held and host not in held:
                    yield as_frame(held)
                    held = {}
                join(held, host, json.loads(wrapper))
        yield as_frame(held)

    def as_frame(known: dict[str, list]) -> pd.DataFrame:
        return pd.DataFrame({"host": list(known), "wrapper": [
            json.dumps(w, ensure_ascii=False) for w in known.values()]}, dtype=object)

    schema = "host string, wrapper string"
    partial = pages.mapInPandas(infer, schema)
    # A host with very many partial wrappers is combined in several tasks first.
    salted = (partial.withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(SALTS)))
              .repartition("host", "salt").sortWithinPartitions("host").select("host", "wrapper")
              .mapInPandas(combine, schema))
    return salted.repartition("host").sortWithinPartitions("host").mapInPandas(combine, schema)


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of every page, and ``n_chars``, its code points.

    A null page counts as empty and has an empty text. Pages without a host in their ``url``
    share one wrapper. Repeated rows are each read; an empty table gives no rows.
    """
    host, wrapper = (f"{name}_{uuid.uuid4().hex}" for name in ("host", "wrapper"))
    pages = (pages.drop("text", "n_chars")
             .withColumn("html", F.coalesce(F.col("html").cast("string"), F.lit("")))
             .withColumn(host, F.coalesce(F.lower(F.regexp_extract(
                 "url", r"^\w+://([^/?#:]+)", 1)), F.lit(""))))
    wrappers = materialize(host_wrappers(pages.select(F.col(host).alias("host"), "html")),
                           "wrappers").toDF(host, wrapper)

    @F.pandas_udf("string")
    def read(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        paths = {w: article_paths(json.loads(w)) for w in set(wrapper)}
        return pd.Series([main_text(h, paths[w]) for h, w in zip(html, wrapper)], dtype=object)

    return (pages.join(wrappers, host).withColumn("text", read("html", wrapper))
            .withColumn("n_chars", F.length("text").cast("long")).drop(host, wrapper))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract(table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
