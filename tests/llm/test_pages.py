"""URL rules, main text and web archives on small invented pages."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from encore.llm.main_text import extract_main_text, main_text
from encore.llm.url_rules import RULES, judge_urls
from encore.llm.web_archive import archived_pages, read_packages, write_packages
from encore.llm.zip_ranges import data_start, members, read_range

PAGES = "page_id long, url string, html string, key string, host string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], PAGES)


def by_hand(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = rest[:min([len(rest)] + [rest.find(c) for c in "/?#" if c in rest])]
        path = rest[len(host):].split("?")[0].split("#")[0]
        host = host.lower()
    fits = [(len(rule), rule, verdict) for rule, verdict in RULES for site, _, start in [rule.partition("/")]
            if f".{host}".endswith(f".{site}") and path.startswith(f"/{start}")]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_longest_rule_decides(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/1?x", "http://example.net/en", "http://net/", "http://net", "http://xnet/",
            "http://a.net-b.org/fr/", "http://b.org/fr/x#y", "http://example.com/de/", "http://www.example.com/de/1", "http://example.com?/de/", "http://a..net/q"]
    rows = [(i, u, None) for i, u in enumerate(urls * 40)]
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages(spark, rows), rules).collect()}
    assert found == {i: by_hand(u) for i, u, _ in rows}
    assert {r.verdict for r in judge_urls(pages(spark, rows), rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages(spark, []), rules).collect() == []


def test_main_text_leaves_furniture_out(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header><nav><ul><li>Home<li>News</ul></nav>
      <div class="cookie-notice">We use cookies on this site, please accept all of them now</div>
      <article><h1>A &amp; B</h1><p>First <b>long</b> paragraph\n of the article, with enough words in it.<p>Short.<div class="ad">Buy this great thing today</div>
      <p>Another paragraph, again with a good number of words.<br>Same block.</p></article><script>var x="</p>";</script>
      <form>Your name</form><section id="comments"><p>I totally disagree with all that is written here</p></section><footer>&copy; 2024</footer></body></html>"""
    text = ("A & B\nFirst long paragraph of the article, with enough words in it.\nShort.\n"
            "Another paragraph, again with a good number of words. Same block.")
    assert main_text(page) == text
    rows = [(1, "u", page), (2, None, None), (3, "", ""), (4, "v", "<p>Only this"), (4, "v", "<p>Only this"), (5, "w", "<div>" * 3000 + "deep")]
    found = [tuple(r) for r in extract_main_text(pages(spark, rows)).orderBy("page_id").collect()]
    assert found == [(1, "u", text, len(text)), (2, None, "", 0), (3, "", "", 0), (4, "v", "Only this", 9), (4, "v", "Only this", 9), (5, "w", "deep", 4)]


@pytest.mark.parametrize("part", ["div", "section", "blockquote"])
@pytest.mark.parametrize("whole", ["article", "main"])
def test_text_around_a_dominant_part_is_kept(part, whole):
    long = [f"Paragraph {i} with {'a good number of words in it ' * 8}".strip() for i in range(12)]
    page = (f"<body><div>Home</div><{whole}><h1>Heading</h1><p>Intro</p><{part}>{''.join(f'<p>{p}</p>' for p in long)}</{part}>"
            f"<p>Closing</p></{whole}><div>Imprint</div></body>")
    assert main_text(page).split("\n") == ["Heading", "Intro", *long, "Closing"]


def test_all_content_is_kept_without_an_article():
    long = [f"Paragraph {i} with {'a good number of words in it ' * 8}".strip() for i in range(13)]
    page = f"<div><ul><li><a>Home</a><li><a>News</a></ul></div><div><div>{''.join(f'<p>{p}</p>' for p in long[:12])}</div><div><p>{long[12]}</p></div></div>"
    assert main_text(page).split("\n") == long


@pytest.mark.parametrize("page", [
    '<body><div class="with-sidebar"><div class="sidebar">Latest news of the day</div><article><p>{}</article></div></body>',
    '<body><div class="page share"><div class="no-comments"><main><p>{}</main></div><div class="comments"><article>I agree</article></div></div></body>',
    '<body><div class="with-sidebar"><p>{}</p><div class="sidebar">Latest news</div></div></body>',
    "<body><form><article><p>{}</article><form>Your name</form></form></body>",
    '<body><article class="post social"><p>{}</article><div class="comments">I agree</div></body>',
    "<html><head><title>T</title><meta charset=utf-8><body><article><p>{}</article></body>",
    "<head><title>T</title><p>{}</p>", "<head><title>T</title>{}"])
def test_wrappers_and_open_heads_hide_no_page(page):
    text = "A paragraph of the article, with enough words in it to count as its text."
    assert main_text(page.format(text)) == text


def test_long_comments_stay_out():
    comments = "<article><p>I totally disagree with all that is written here</p></article>" * 20
    assert main_text(f'<article><p>A short article of a few words</p></article><div class="comments">{comments}</div>') == "A short article of a few words"


def words(n, start="Sentence"):
    return f"{start} number {n} of the article with a good number of plain words in it, as articles have."


@pytest.mark.parametrize(("page", "text"), [
    # headings and sections named after what they say
    (f'<article><h2 id="how-to-search">How to search</h2><p>{words(1)}</p><h2 id="reply-of-the-court" class="related">Reply of the court</h2><p>{words(2)}</p>'
     f'<section id="related-work"><h3>Related work</h3><p>{words(3)}</p></section><div class="share-price">The share price fell</div></article>',
     f"How to search\n{words(1)}\nReply of the court\n{words(2)}\nRelated work\n{words(3)}\nThe share price fell"),
    # teasers after the article, and in one main element with it
    (f'<article><h1>Title</h1><p>{words(1)}</p><p>{words(2)}</p></article><div class="more"><article><a href="/1">Teaser one</a></article><article><a href="/2">Teaser two</a></article></div>',
     f"Title\n{words(1)}\n{words(2)}"),
    (f'<main><h1>Title</h1><article><p>{words(1)}</p><p>{words(2)}</p></article><article><h3><a href="/1">Teaser</a></h3></article></main>', f"Title\n{words(1)}\n{words(2)}"),
    # two articles on one page
    (f"<article><p>{words(1)}</p></article><article><p>{words(2)}</p></article>", f"{words(1)}\n{words(2)}"),
    # named furniture in the article
    (f'<article><p>{words(1)}</p><div class="share-buttons"><a>Post</a><a>Mail</a></div><div class="related-posts"><a>Other</a></div><p>{words(2)}</p></article>', f"{words(1)}\n{words(2)}"),
    # a comment without an end, and one that is text of a script
    (f"<article><p>{words(1)}</p></article><!-- <p>{words(2)}</p>", words(1)),
    (f'<script>var a = "<!--";</script><article><p>{words(1)}</p></article>', words(1))])
def test_pages_of_several_layouts(page, text):
    assert main_text(f"<html><body><nav><a>Home</a></nav>{page}") == text


def test_archived_pages_come_back(spark, tmp_path):
    rows = [(1, "http://a/ä b", "same"), (2, None, "same"), (3, "http://c\r\nX: y", "other é\r\n\r\n"), (4, "http://d", None), (5, "http://e", ""), (6, "http://f", "x" * 300_000)]
    packages = write_packages(pages(spark, rows), str(tmp_path))
    assert sum(r.records for r in packages.collect()) == 6
    found = {r.page_id: r for r in read_packages(packages).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None), 6: ("response", None)}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert bytes(found[i].payload) == (payload if found[i].record_type == "response" else b"")
    assert read_packages(write_packages(pages(spark, []), str(tmp_path))).collect() == []


def test_archive_report_equals_a_plain_one(spark, tmp_path):
    draw = random.Random(9)
    rows = [(i, f"http://{i}/", draw.choice([None, "", "a", "é" * 500, "b" * 70_000, draw.randbytes(40_000).hex()])) for i in range(150)]
    rows += rows[:5]  # repeated rows are all of one kind
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", 0))
    want = []
    for i, _, html in rows:
        payload, kept = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((i, len(payload), digest, *(("response", None) if i == kept else ("revisit", kept))))
    report = archived_pages(spark, str(tmp_path))
    assert sorted(map(tuple, report.collect()), key=str) == sorted(want, key=str)


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    rows = [(i, None, random.Random(i).randbytes(60_000).hex()) for i in range(100)]
    read = read_packages(write_packages(pages(spark, rows).coalesce(1), str(tmp_path)))
    assert read.groupBy(F.spark_partition_id()).count().count() > 1


@pytest.mark.parametrize("wide", [False, True])
def test_members_are_read_in_place(wide, monkeypatch):
    if wide:  # makes the writer use the 64-bit directory for a small package
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as packed:
        packed.writestr("a.txt", b"0123456789" * 5)
        packed.writestr("b/ü.txt", b"abcdefghij" * 5)
        packed.writestr("c", b"packed" * 50, zipfile.ZIP_DEFLATED)
        packed.comment = b"a comment"
    found = members(file)
    assert set(found) == {"a.txt", "b/ü.txt", "c"} and found["b/ü.txt"].size == 50
    assert read_range(file, data_start(file, found["b/ü.txt"]) + 10, 12) == b"abcdefghijab"
    with pytest.raises(ValueError, match="stored"):
        data_start(file, found["c"])
    with pytest.raises(ValueError, match="not a ZIP"):
        members(io.BytesIO(b"x" * 100))
