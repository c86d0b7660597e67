"""The article survives on ordinary pages: omitted tags, wrappers with telling names, short lines. All pages are made up."""

from __future__ import annotations

import pytest

from shelfsearch.llm.main_text import extract, main_text

LONG = "This is a paragraph of the article, which is long enough to be read as text by anyone who sees it."
MORE = "Here is another one, with more to say about the same thing, so that the reader learns something."
TEXT = f"{LONG} {MORE}"
BODY = f"<p>{LONG}<p>{MORE}"
MENU = '<div class="nav"><a href=/>Home</a> <a href=/a>About us</a></div>'
POEM = [f"A line of number {i}" for i in range(20)]


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>No</title><meta charset=utf-8>{MENU}{BODY}", TEXT),
    (f"<!doctype html><title>No</title>{BODY}", TEXT),
    (f"<head><title>No</title><script>var a = '<p>';</script></head>{BODY}", TEXT),
    (f'{MENU}<div id="search-results" class="post">{BODY}</div>', TEXT),
    (f'{MENU}<div class="notice-board">{BODY}</div>', TEXT),
    (f"{MENU}<form>{BODY}</form>", TEXT),
    (f"<p>{LONG}<input list=l><datalist id=l><option>One<option>Two</datalist><p>{MORE}", TEXT),
    (f"<p>{LONG}<select><option>One<option>Two</select><p>{MORE}", TEXT),
    (f"{MENU}<div><h1>A heading</h1>{BODY}<p>The end</div>", f"A heading {TEXT} The end"),
    (f"{MENU}<div><p>{'<p>'.join(POEM)}</div>", " ".join(POEM)),
    (f"{MENU}<div>{'<br>'.join(POEM)}</div>", " ".join(POEM)),
    (f'<article><h1>A heading</h1>{BODY}</article><div id="comments"><article><h1>My view</h1><p>{LONG * 9}</article></div>', f"A heading {TEXT}"),
    (f'<article><h1>A heading</h1>{BODY}</article><div class="cookie-notice"><p>{LONG * 9}</div>', f"A heading {TEXT}"),
    (f'<div>{BODY}</div><div class="sidebar"><p>Read this other story, too.</div><div class="menu">{"<a href=/>A link to a page</a> " * 40}</div>', TEXT),
    ("<nav><a href=/>Home</a></nav>", ""), (" \n ", ""), ("<p> </p>", ""),
    (f"{LONG[:-1]} &amp;\n &lt;b&gt;.", f"{LONG[:-1]} & <b>."),
])
def test_article_of_a_page(page, text):
    assert main_text(page) == text


def test_very_long_pages_and_empty_tables(spark):
    page = "<body>" + MENU + "<div>" + "".join(f"<p>{LONG} {i}." for i in range(20_000)) + "</div>"
    assert main_text(page) == " ".join(f"{LONG} {i}." for i in range(20_000))
    deep = "<div>" * 5000 + BODY
    assert main_text(deep) == TEXT
    pages = spark.createDataFrame([(1, None), (1, None), (2, BODY)], "page_id long, html string")
    assert sorted(r[0] for r in pages.select(extract(pages["html"])).collect()) == ["", "", TEXT]
    assert pages.limit(0).select(extract(pages["html"])).count() == 0
