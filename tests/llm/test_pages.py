"""Main text of pages, and the archive records derived from responses."""

from __future__ import annotations

import gzip
import zlib

import pyarrow as pa
import pytest

from tributary.llm.html_text import main_text, with_main_text
from tributary.llm.warc import derivatives, digest, page_text, read_head, warc_record, with_derivatives

# Made-up pages.
PROSE = "The ferry to the island leaves at nine, and it is the only one that takes bicycles on the upper deck in winter."
MARKED = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><article>";</script></head><body>
<header><h1>The Daily Site</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice"><p>{PROSE}</p></div>
<main><article><header><h1>Ferries &amp; boats</h1></header><p>{PROSE}<br>Second&nbsp;line</p><p>Yes.</p><!-- <p>no</p> --><p title="a > b">It <b>is</b>n&#39;t <a href="x">far</a>.
<form><label>Mail</label><input></form><div id="comments"><p>{PROSE}</p></div></article></main>
<aside><p>{PROSE}</p></aside><footer>&copy; 2026</footer></body></html>"""
PLAIN = f"""<body><div><a href=1>Home</a> <a href=2>News</a></div><div>Menu</div><h2>Ferries</h2><div>{PROSE}</div><div>Short one.</div><div>{PROSE}</div>
<div>Tags</div><div><a href=3>more of this</a></div><div class="footer">Imprint</div></body>"""


def test_marked_articles_lose_only_their_surroundings():
    assert main_text(MARKED) == f"Ferries & boats\n{PROSE} Second line\nYes.\nIt isn't far."


def test_short_blocks_follow_their_neighbours():
    assert main_text(PLAIN).split("\n") == ["Ferries", PROSE, "Short one.", PROSE]
    assert "Menu" not in main_text(PLAIN) and "more of this" not in main_text(PLAIN)


@pytest.mark.parametrize("start", ["<head><title>T</title><meta charset=utf-8><body>", "<head class=header><style>p{}</style>", "<head><link rel=x></head><select><option>", "<svg><path>"])
def test_omitted_end_tags_hide_no_text(start):
    assert main_text(f"<html>{start}<p>{PROSE}</p>").endswith(PROSE)


@pytest.mark.parametrize("wrapper", ["form id=form1", "div class='page no-sidebar'", "div class=has-sidebar", "div id=search-results"])
@pytest.mark.parametrize("article", ["article", "main", "div role=main", "div"])
def test_wrappers_around_the_article_are_no_furniture(wrapper, article):
    page = f"<body><a href=1>Skip</a><{wrapper}><nav>Menu</nav><{article}><p>{PROSE}</p></{article.split()[0]}></{wrapper.split()[0]}></body>"
    assert main_text(page) == PROSE


def test_header_names_inside_an_article_are_text():
    assert main_text(f"<div class=site-header>Site</div><article><div class=entry-header><h1>Ferries</h1></div><p>{PROSE}</p></article>") == f"Ferries\n{PROSE}"


def test_links_inside_an_article_are_text():
    links = "<ul><li><a href=1>First source</a></li><li><a href=2>Second source</a></li></ul>"
    assert main_text(f"{links}<article><p>{PROSE}</p>{links}<p><a href=3>{PROSE}</a></p></article>") == f"{PROSE}\nFirst source\nSecond source\n{PROSE}"


def test_articles_among_comments_and_lone_forms_stay_out():
    comments = f"<div id=comments><article><p>Made-up comment. {PROSE}</p></article></div>"
    assert main_text(f"<main><article><p>{PROSE}</p></article>{comments}</main>") == PROSE
    assert main_text("<form><label>Mail</label><input></form>") == ""


# Made-up prose in languages without listed stop words.
FOREIGN = [
    "Паром на остров отправляется в девять часов утра, и зимой только он берёт велосипеды на верхнюю палубу.",
    "Prom na wyspę odpływa o dziewiątej rano i tylko on zimą zabiera rowery na górny pokład, jeśli jest miejsce.",
    "开往岛上的渡轮九点出发，冬天只有它允许把自行车放在上层甲板。请提前到达码头。",
    "島へ向かうフェリーは九時に出発し、冬に自転車を載せられるのはこの便だけです。",
]


@pytest.mark.parametrize("prose", FOREIGN)
@pytest.mark.parametrize("notice", ["", f"<p>{PROSE[:80]}</p>"])
def test_prose_of_any_language_is_text(prose, notice):
    page = f"<div><a href=1>Menu</a> <a href=2>News</a></div><div><p>{prose}</p><p>{prose}</p></div><div>tags news sport weather ferry island bicycles winter deck harbour prices</div>{notice}"
    assert main_text(page).startswith(f"{prose}\n{prose}") and "weather" not in main_text(page)


@pytest.mark.parametrize("page", [
    '<article><section aria-label="The hidden costs"><p>{}</p></section></article>',
    '<article><div data-hidden="false" data-id="comments"><p>{}</p></div></article>',
    "<div><p class=share>Share<div>{}</div></div>",
    "<p class=breadcrumbs>Home<article><p>{}</p></article>",
    '<div class="page has-comments"><article><p>{}</p></article></div>',
    '<div class="no-ads"><article><p>{}</p></article></div>',
    '<div class="comments-open"><p>{}</p></div>',
    "<div><a name=x>{}</a></div>",
    "<div><p>{}</p><p><a href=1><b><i><u><s><em>More stories that you may like to read today on this site</em></s></u></i></b></a></p></div>",
])
def test_markup_that_only_looks_like_furniture(page):
    assert main_text(page.format(PROSE)) == PROSE


@pytest.mark.parametrize("html", [None, "", "<p", "<script>never closed", "<!-- never closed", "<nav><a>x</a></nav>"])
def test_damaged_and_empty_pages_give_no_text(html):
    assert main_text(html) == ""


def test_long_damaged_markup_is_read_in_reasonable_time():
    assert main_text("<article>" + '<a "' * 50_000 + "<p>x") is not None
    assert main_text("<article>" + "<div>x" * 5_000).count("x") == 5_000
    assert main_text("<article>" + "<svg>x" * 50_000).count("x") == 50_000


def test_pages_keep_rows_and_columns(spark):
    frame = spark.createDataFrame([(1, PLAIN, "old"), (1, PLAIN, "old"), (2, None, None)], "page_id long, html string, text string")
    assert sorted((r.page_id, r.text) for r in with_main_text(frame).collect()) == [(1, main_text(PLAIN))] * 2 + [(2, "")]


def response(payload: bytes, **more: str) -> bytes:
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Date": "2026-01-01T00:00:00Z", "WARC-Target-URI": "http://a.example/"} | more
    return warc_record(headers, b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n" + payload)


def test_derived_records_link_to_their_response():
    payload = MARKED.replace("Yes.", "Café.").encode("latin-1", "ignore")
    metadata, conversion = derivatives(response(payload))
    assert metadata["refers_to"] == conversion["refers_to"] == "<urn:uuid:1>"
    assert metadata["payload_digest"] == digest(payload)
    version, headers, block = read_head(conversion["record"])
    text = block[: int(headers["content-length"])]
    assert version == "WARC/1.1" and headers["warc-refers-to"] == "<urn:uuid:1>" and headers["warc-target-uri"] == "http://a.example/"
    assert text.decode() == main_text(payload.decode("latin-1")) and "Café." in text.decode()
    assert headers["warc-block-digest"] == digest(text) == conversion["block_digest"]
    fields = read_head(metadata["record"])[2].decode()
    assert "http-set-cookie: a, b\r\n" in fields and f"source-payload-digest: {digest(payload)}\r\n" in fields
    assert conversion["record_id"] in metadata["record"].decode()


def test_all_headers_of_the_source_survive():
    more = {"WARC-IP-Address": "192.0.2.1", "WARC-Truncated": "length", "WARC-Concurrent-To": "<urn:uuid:2>"}
    fields = read_head(derivatives(response(b"<p>hi</p>", **more))[0]["record"])[2].decode()
    assert all(f"source-{k.lower()}: {v}\r\n" in fields for k, v in more.items())


def chunked(data: bytes) -> bytes:
    return b"".join(b"%x;a=b\r\n%s\r\n" % (len(x), x) for x in (data[:50], data[50:])) + b"0\r\n\r\n"


PAGE = f"<article><p>{PROSE}</p></article>".encode()
RAW_DEFLATE = zlib.compressobj(wbits=-15)


@pytest.mark.parametrize(("headers", "payload"), [
    ("Transfer-Encoding: chunked", chunked(PAGE)),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked(gzip.compress(PAGE[:60]) + gzip.compress(PAGE[60:]))),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", PAGE),
    ("Transfer-Encoding: gzip, chunked", chunked(gzip.compress(PAGE))),
    ("Content-Encoding: gzip", gzip.compress(PAGE)[:-8]),
    ("Content-Encoding: deflate", zlib.compress(PAGE)),
    ("Content-Encoding: deflate", RAW_DEFLATE.compress(PAGE) + RAW_DEFLATE.flush()),
    ("Content-Encoding: br", pa.compress(PAGE, "brotli", asbytes=True)),
    ("Content-Encoding: br", PAGE),
    ("Content-Encoding: zstd", pa.compress(PAGE, "zstd", asbytes=True)),
])
def test_encoded_payloads_are_read_and_keep_their_digests(headers, payload):
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>"}
    metadata, conversion = derivatives(warc_record(source, f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload))
    assert read_head(conversion["record"])[2].decode().strip() == PROSE
    assert metadata["payload_digest"] == digest(payload)


@pytest.mark.parametrize("charset", ["utf8mb4", "none", "undefined", "idna", "hex", "rot13", "x-unknown", "", "UTF-8, utf-8", "punycode"])
def test_any_charset_name_can_be_read(charset):
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>"}
    page = f"<article><p>{PROSE} Café.</p></article>"
    for data in (page.encode(), b""):
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={charset}\r\n\r\n".encode()
        text = read_head(derivatives(warc_record(source, head + data))[1]["record"])[2].decode().strip()
        assert text == (f"{PROSE} Café." if data else "")


@pytest.mark.parametrize(("meta", "encoding"), [('<meta charset="windows-1251">', "cp1251"), ("<meta http-equiv=Content-Type content='text/html; charset=koi8-r'>", "koi8-r"), ("", "utf-8-sig"), ("", "utf-16")])
def test_a_page_names_its_own_charset(meta, encoding):
    assert FOREIGN[0] in page_text(f"<html><head>{meta}</head><p>{FOREIGN[0]}</p>".encode(encoding), "text/html")


def test_other_records_give_nothing(spark):
    rows = [(1, response(b"<p>hi</p>"), "x"), (2, response(b"", **{"WARC-Type": "request"}), "x"), (3, None, "x"), (4, b"\xff\x00", "x"), (5, response(b""), "x")]
    out = with_derivatives(spark.createDataFrame(rows, "page_id int, record binary, refers_to string")).collect()
    assert sorted((r.page_id, r.record_type) for r in out) == [(1, "conversion"), (1, "metadata"), (5, "conversion"), (5, "metadata")]
