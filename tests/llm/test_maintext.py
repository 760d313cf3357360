"""Main text of web pages; all pages here are made up for the test."""

import itertools
import time

import numpy as np
import pytest

from eventhouse.llm import maintext

PLAIN = np.zeros(7)


def text(page):
    return maintext.main_text(page, PLAIN)


def test_boilerplate_goes_and_the_article_stays():
    page = """<!DOCTYPE html><html><head><title>Site | Tea</title><style>p{}</style><script>var a="</p>";</script></head><body class="post sidebar">
    <header><h1>The Site</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- <p>old</p> -->
    <div class="cookie-notice"><p>We use cookies.</p></div>
    <article><h1>Tea &amp; more</h1><p>One<b>two</b>
       three&nbsp;four<br>five<p>Open paragraph
    <div class="ad">Buy!</div><ul><li>first<li>second</ul><form><input value=x>Mail: <button>Send</button></form>
    <section id="comments"><p>Nice post.</p></section><p data-x="a > b">Last &lt;b&gt; word.</p></article>
    <aside><p>Related stories</p></aside><footer>&copy; Us</footer></body></html>"""
    assert text(page) == "Tea & more\nOnetwo three four five\nOpen paragraph\nfirst\nsecond\nLast <b> word."


@pytest.mark.parametrize("page, want", [
    (None, ""), ("", ""), (" \n ", ""), ("just text", "just text"), ("a < b & c", "a < b & c"), ("<p>x</p", "x"),
    ("<article><p>cut &am", "cut &am"), ("<p>a<!-- open", "a"), ("<p>a</p><script>p>q", "a"), ("</div></p>a", "a"), ("<p>a</p><p>a</p>", "a\na"),
])
def test_odd_pages(page, want):
    assert text(page) == want


def cut_capacity(costs, ties, side):
    return sum(abs(c) for c, s in zip(costs, side) if (c > 0) != s and c) + sum(w for (i, j), w in ties.items() if side[i] != side[j])


def test_cut_is_minimal():
    draw = np.random.default_rng(1)
    for _ in range(300):
        n = int(draw.integers(1, 9))
        costs = [float(c) for c in draw.integers(-4, 5, n)]
        ties = {(i, j): float(draw.integers(0, 4)) for i in range(n) for j in range(i + 1, n) if draw.random() < 0.5}
        best = min(cut_capacity(costs, ties, side) for side in itertools.product([True, False], repeat=n))
        assert cut_capacity(costs, ties, maintext.minimum_cut(costs, ties)) == pytest.approx(best)


def test_classifier_parts_pages_without_telling_markup(spark):
    words = "The river ran past the old mill, and nobody had asked why. It was late; the lamps were out. " * 3
    menu = "".join(f'<li><a href="/{i}">Link {i}</a></li>' for i in range(8))
    marked = [(i, f"<nav><ul>{menu}</ul></nav><article><h1>Story {i}</h1><p>{words}{i}</p><p>{words}</p></article>") for i in range(30)]
    weights = maintext.classifier(spark.createDataFrame(marked, "page_id long, html string"))
    page = f"<div><ul>{menu}</ul></div><div><p>{words}</p><p>Short line.</p><p>{words}</p></div>"
    assert maintext.main_text(page, weights) == "\n".join([words.strip(), "Short line.", words.strip()])


def test_all_rows_and_columns_stay(spark):
    rows = [(1, "<p>a</p>", "old"), (1, "<p>a</p>", "old"), (None, None, None), (2, "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = maintext.with_main_text(pages).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "<p>a</p>", "a")] * 2 + [(None, None, ""), (2, "", "")], key=str)
    assert maintext.with_main_text(pages.limit(0)).collect() == []


def test_time_grows_with_the_page():
    for part in ("<p>word ", "<select>a", "<div><b>", "<a href='", "< <", "<li>x</ul>", "<!-- a"):
        start = time.process_time()
        text(part * 60_000)
        assert time.process_time() - start < 10, part
