"""Web pages: main text and archives, on small made-up pages."""

from __future__ import annotations

import io
import time

import pytest

from reelstats.llm import html_text as H
from reelstats.llm import warc as W

ARTICLE = ("<html><body><nav><ul><li><a>Home</a></li><li>More</li></ul></nav>"
           "<article><h1>T{0}</h1><p>One &amp;lt; <b>two</b>\n three<p>Four {0}</article>"
           "<div class='comments'>No</div><script>var t='</article>'</script></body></html>")
PAGES = [(1, "http://a.example/1", ARTICLE.format(1)), (2, "http://a.example/2", ARTICLE.format(2)),
         (2, "http://a.example/2", ARTICLE.format(2)), (3, None, None), (4, "no address", ""),
         (5, "http://b.example/\r\nx y", "plain &eacute; text"), (6, "http://b.example", ""),
         (None, "http://c.example", "<p>x</p>"), (7, "http://c.example", "<p>y" * 3000)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "mine", "mine") for p in PAGES],
                                 "page_id long, url string, html string, text string, wrapper string")


def test_text_of_articles_and_of_pages_without_one(pages):
    found = {r["page_id"]: r["text"] for r in H.extract(pages).collect()}
    assert found[1] == "T1\nOne &lt; two three\nFour 1" and found[2].startswith("T2\n")
    assert found[3] == found[4] == "" and found[5] == "plain é text" and found[None] == "x"
    assert found[7].count("\n") == 2999
    assert H.extract(pages).count() == len(PAGES) and H.extract(pages.where("false")).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<div class='layout has-sidebar'><main><article><p>Text</article></main>"
     "<div class=sidebar>Other things to read</div></div>", "Text"),
    ("<div class=with-comments><article>Text</article></div>"
     "<div class=footer>Long legal text</div>", "Text"),
    ("<article>Text</article><div id=comments><article>A long comment</article></div>", "Text"),
    ("<div class=related><article>More</article></div><p>A longer text", "A longer text"),
    ("<main><h1>T</h1><div id=social-news><p>Long text</div></main>", "T\nLong text"),
    ("<article><p class=social-impact>One<div class=article-header>Two</div><p title=don't>Three"
     "<p class=it's>Four</article>", "One\nTwo\nThree\nFour"),
    ("<article>A longer text<div class=gdpr>We use them</div><div class='comment-list'>Hm</div>"
     "<svg/> more</article>", "A longer text\nmore"),
    ("<p>1 < 2 <!doctype x><? y ?></ z>and <b a='>'>3</b><script>x</script ><p class='cut",
     "1 < 2 and 3"),
    ("<form id=page><nav>Home, news and more</nav><p>Text</form>", "Text")])
def test_elements_around_the_text_are_kept_whatever_their_name(page, text):
    assert H.main_text(page, H.article_paths(H.page_wrapper(page))) == text


@pytest.mark.parametrize("page, text", [
    ("<div>" * 100_000 + "<article>Text</article>", "Text"),
    ("<div>" * 400 + "<nav>Menu</nav><article>Text</article>", "Text"),
    ("<ul><li>x" * 50_000, "x\n" * 49_999 + "x"),
    ("Text" + '<p x="' * 160_001, "Text"), ("Text" + "<p " * 300_000, "Text"),
    ("Text" + "<p x='>'" * 100_000, "Text"), ("Text<!--" * 100_000, "Text")])
def test_broken_pages_of_a_megabyte_are_read(page, text):
    start = time.monotonic()
    H.align(H.page_wrapper(page), H.page_wrapper(page + "<p>more"))
    assert H.main_text(page, H.article_paths(H.page_wrapper(page))) == text
    assert time.monotonic() - start < 60


def test_pages_without_an_article_keep_what_is_beside_the_longest_element():
    page = f"<body><h1>Title</h1><p>Lead</p><div><p>{'long text ' * 50}</p></div><div>End</div></body>"
    text = H.main_text(page, H.article_paths(H.page_wrapper(page)))
    assert text.split("\n")[:2] == ["Title", "Lead"] and text.endswith("long text\nEnd")


def test_wrappers_mark_optional_and_repeated_elements():
    one = H.page_wrapper("<div><h2>a</h2><p>b<p>c</div>")
    two = H.page_wrapper("<div><p>b</p><aside>x</aside></div>")
    assert H.expression(H.align(one, two)) == "div(h2(#)? p(#)+ aside!(#)?)"


def test_pages_come_back_from_archives(pages, scratch):
    archives = W.write_archives(pages, scratch, "2024-01-01T00:00:00Z")
    rows = W.read_archives(archives, scratch).collect()
    stored = {}
    for page_id, _, html in PAGES:
        stored[html or ""] = max(stored.get(html or "", -1), page_id or -1)
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        row = next(r for r in rows if r["page_id"] == page_id)
        data = (html or "").encode()
        first = stored[html or ""] in (page_id, -1)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), W.digest(data))
        assert row["record_type"] == ("response" if first else "revisit")
        assert row["refers_to"] == (None if first else stored[html or ""])
        assert row["payload"] == (data if first else None)


def test_damaged_archives_are_refused():
    import zstandard
    record = W.record_bytes(1, "http://a.example", b"text", "2024-01-01T00:00:00Z")
    good = zstandard.ZstdCompressor().compress(record)
    assert [r.row()[0] for r in W.read_records(io.BytesIO(good * 2))] == [1, 1]
    for data, message in ((good[:-9], "ends within"),
                          (zstandard.compress(record.replace(b"text", b"next")), "digest"),
                          (zstandard.compress(record[:-1]), "length"),
                          (zstandard.compress(b"WARC/1.1\r\nA: b\r\n\r\n\r\n\r\n"), "missing")):
        with pytest.raises(ValueError, match=message):
            list(W.read_records(io.BytesIO(data)))


def foreign(kind, content_type, block, **headers):
    lines = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:1>", "WARC-Date": "2024-01-01T00:00:00Z",
             "Content-Type": content_type, "Content-Length": len(block)}
    lines |= {name.replace("_", "-"): value for name, value in headers.items()}
    return ("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items())
            + "\r\n").encode() + block + b"\r\n\r\n"


def test_archives_made_elsewhere_are_read(spark, scratch):
    import struct

    import zstandard
    known = zstandard.train_dictionary(2000, [f"WARC/1.0 record {k} of many".encode() * 9
                                              for k in range(300)])
    http = "application/http; msgtype=response"
    records = [foreign("warcinfo", "application/warc-fields", b"software: x"),
               foreign("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n"),
               foreign("response", http, b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nbody"),
               foreign("response", http, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\nbody",
                       WARC_Payload_Digest=f"sha1:{W.digest(b'body')}"),
               foreign("revisit", http, b"HTTP/1.1 304 Not Modified\r\n\r\n",
                       WARC_Block_Digest="sha256:other"),
               foreign("resource", "text/plain", b"text")]
    packer = zstandard.ZstdCompressor(dict_data=known)
    packed = zstandard.compress(known.as_bytes())
    with open(f"{scratch}/a.warc.zst", "wb") as out:
        out.write(struct.pack("<II", W.DICTIONARY_MAGIC, len(packed)) + packed)
        out.write(b"".join(map(packer.compress, records)))
    paths = spark.createDataFrame([(f"{scratch}/a.warc.zst",)], "path string")
    rows = W.read_archives(paths, scratch).collect()
    assert [(r["record_type"], r["payload_bytes"], r["payload"]) for r in rows] == [
        ("warcinfo", 11, b"software: x"), ("request", 0, b""), ("response", 4, b"body"),
        ("response", 7, b"4\r\nbody"), ("revisit", None, None), ("resource", 4, b"text")]
    assert rows[2]["payload_digest"] == W.digest(b"body")


def test_empty_tables_and_very_long_pages_are_archived(spark, pages, scratch):
    none = W.write_archives(pages.where("false"), scratch, "2024-01-01T00:00:00Z")
    assert W.read_archives(none, scratch).count() == 0
    page = spark.createDataFrame([(1, "u", "<p>long é" * 1_000_000)],
                                 "page_id long, url string, html string")
    row = W.read_archives(W.write_archives(page, scratch, "2024-01-01T00:00:00Z"), scratch).first()
    assert row["payload"] == b"<p>long \xc3\xa9" * 1_000_000
