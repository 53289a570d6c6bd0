"""Main text of pages: the cut against all labellings, extraction on pages made up for the test."""

import itertools
import random

from returnlens.llm.main_text import blocks_of, extract_main_text, fit_costs, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav><!-- <p>hidden</p> -->
<div class="cookie-notice">We use cookies.</div>
<article class="post"><h1>Head &amp; line</h1><p>First <b>bold
 text</b>,&nbsp;more.<p>Second<br>line of it.</p><div class="ad">Buy now.</div><p>Short</p>
<blockquote>A quote &lt;b&gt; with 1 < 2.</blockquote><section class="comments"><article><p>Nice text, thank you.</p></article></section></article>
<aside>Other news.</aside><form><input><button>Send</button></form><footer>&copy; Site</footer></body></html>"""
WANTED = "Head & line\nFirst bold text, more.\nSecond line of it.\nShort\nA quote <b> with 1 < 2."


def total(labels, costs, edges):
    own = sum(c if c > 0 and not content else -c if c < 0 and content else 0 for c, content in zip(costs, labels))
    return own + sum(w for i, j, w in edges if labels[i] != labels[j])


def test_cut_is_cheapest_of_all_labellings():
    rnd = random.Random(2)
    for _ in range(1500):
        n = rnd.randint(1, 8)
        costs = [rnd.randint(-9, 9) for _ in range(n)]
        edges = [(rnd.randrange(n), rnd.randrange(n), rnd.randint(1, 6)) for _ in range(rnd.randint(0, 14))]
        best = min(total(labels, costs, edges) for labels in itertools.product([False, True], repeat=n))
        assert total(minimum_cut(costs, edges), costs, edges) == best


def test_article_without_the_rest():
    assert main_text(PAGE, {}) == WANTED
    assert main_text(PAGE[:PAGE.index("<aside")], {}) == WANTED


def test_blocks_of_odd_pages():
    for page in ("", "<", "<p", "a<b", "</div></p>", "<!--", "<script>x", "<a href='x", "<div " * 50 + "x", "&#0;&bogus;", "<li><li></ul><td>"):
        blocks_of(page)
        main_text(page, {})
    assert main_text("<div>" * 20_000 + "deep" + "</div>" * 20_000, {}) == ""


def test_looks_decide_where_a_page_names_no_parts(spark):
    rnd = random.Random(4)
    sentence = lambda: " ".join(rnd.choice(["some", "words", "of", "text", "here"]) for _ in range(rnd.randint(12, 60))) + ", end."
    menu = lambda: "".join(f"<li><a href='/{k}'>part {k}</a></li>" for k in range(6))
    body = lambda: [sentence() for _ in range(5)]
    paragraphs = lambda lines: "".join(f"<p>{line}</p>" for line in lines)
    named = [(k, "u", f"<nav><ul>{menu()}</ul></nav><article>{paragraphs(body())}</article><footer>© us</footer>") for k in range(40)]
    lines = body()
    plain = f"<div><ul>{menu()}</ul></div><div>{paragraphs([*lines[:2], 'Short', *lines[2:]])}</div><div>© us</div>"
    rows = [*named, (100, None, plain), (101, "u", None), (102, "u", ""), (100, "u", "<nav>x</nav>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = extract_main_text(pages, fit_costs(pages))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    texts = {(r.page_id, r.url): r.text for r in found.collect()}
    assert texts[100, None] == "\n".join([*lines[:2], "Short", *lines[2:]])
    assert texts[101, "u"] == texts[102, "u"] == texts[100, "u"] == ""
    assert fit_costs(pages.limit(0)) == {} and extract_main_text(pages.limit(0), {}).count() == 0
