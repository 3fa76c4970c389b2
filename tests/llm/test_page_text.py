"""Page text on made-up pages, and block alignment against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from sensorkit.llm import page_text as P


def plain_length(a, b):
    for n in range(len(a), 0, -1):
        for c in combinations(a, n):
            rest = iter(b)
            if all(x in rest for x in c):
                return n
    return 0


def test_alignment_equals_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 8))] for _ in "ab")
        kept = P.shared_blocks(np.array(a, np.uint64), np.array(b, np.uint64))
        rest = iter(b)
        assert all(x in rest for x, k in zip(a, kept, strict=True) if k) and kept.sum() == plain_length(a, b)


# invented pages
def marked(body):
    return ("<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a>Home</a></nav>"
            f"<div class='ad'>Buy</div><article>{body}</article><section id='comments'>First!</section><footer>&copy; x</footer>")


def plain(body):
    return f"<div>Home | About</div><div>{body}</div><form>Mail <input></form><div>All rights reserved</div>"


def test_pages(spark):
    rows = [(1, "http://a.example/x/1", marked("<h1>One &amp; two</h1><p><b>a\n b<br>c<p>d&nbsp;e<aside>no</aside>")),
            (2, "http://a.example/x/2", marked("<header><h1>Same</h1></header><p>text</p><div class='share-bar'>Tweet</div>")),
            (3, "http://a.example/x/3", marked("<h1>Same</h1><p>text</p>")),
            (4, "http://b.example/p/1", plain("<p>First text")), (5, "http://b.example/p/2#top", plain("<p>Second text")),
            (6, None, None), (6, None, None), (None, "c.example", "<p>alone"), (8, "http://d.example/", "")]
    got = {(r.page_id, r.url): (r.text, r.n_chars) for r in
           P.page_texts(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()}
    expected = ["One & two\n\na b c\n\nd e", "Same\n\ntext", "Same\n\ntext", "First text", "Second text", "", "", "alone", ""]
    assert got == {(r[0], r[1]): (t, len(t)) for r, t in zip(rows, expected, strict=True)}


@pytest.mark.parametrize("html,expected", [
    ("<body><div class='content has-sidebar'><p>Long text</p></div><div class='sidebar'>Links</div>", "Long text"),
    ("<body><div class='no-sidebar'><p>Long text</p></div>", "Long text"),
    ("<article><h1>Title</h1><section class='related-work'><p>Others did</p></section><div class='related posts'>More</div></article>",
     "Title\n\nOthers did"),
    ("<article><h1>Title</h1><div class='entry social-share-enabled'><p>Text</p></div><div class='social-share'>Tweet</div></article>",
     "Title\n\nText"),
    ("<body><nav><a>Home</a><div><p>Long text</p></div>", "Home\n\nLong text"),
    ("<body><nav><a>Home</a></nav><article>Text<footer>By me</footer> goes on</article><footer>End", "Text\n\ngoes on"),
    ("<body><nav><nav>x</nav>y</nav><p>Text</p><NAV>z</NAV>", "Text")])
def test_names_that_dont_mark_side_text(html, expected):
    assert P.main_text(html, [True] * 99) == expected if "<article" in html else "\n\n".join(t for _, t in P.text_blocks(html)) == expected


def test_large_host_and_empty_table(spark):
    rows = [(k, f"http://a.example/p/{k:04}", plain(f"<p>Text {k}")) for k in range(300)]
    frame = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    assert {(r.page_id, r.text) for r in P.page_texts(frame).collect()} == {(k, f"Text {k}") for k in range(300)}
    assert P.page_texts(frame.limit(0)).collect() == []


def test_nearest_page_across_a_group_border(spark):
    # the notice of a section of two pages, whose places are the last of one group and the first of the next
    rows = [(k, f"http://a.example/{'s/' if k in (63, 64) else 'a/' if k < 63 else 'z/'}{k:04}",
             plain(f"<p>Text {k}" + ("<p>Notice of s" if k in (63, 64) else ""))) for k in range(192)]
    frame = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    assert sorted((r.page_id, r.text) for r in P.page_texts(frame).collect()) == [(k, f"Text {k}") for k in range(192)]
