"""Main text extraction: layouts not seen in training, broken markup, and the chain model against all labellings."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from bizlens.llm.chain_model import ChainModel, fit_chain
from bizlens.llm.main_text import extract_main_text, features, fit_main_text, main_text, set_page
from bizlens.llm.page_blocks import read_blocks

from .texts import words


def paragraphs(seed: int) -> list[str]:
    return [" ".join(words(seed * 100 + i, 40)).capitalize() + "." for i in range(20)]


@pytest.fixture(scope="module")
def model():
    pages = [set_page(paragraphs(i), random.Random(i))[0] for i in range(150)]
    return fit_main_text(pages, seed=1)


def test_held_out_pages_are_labelled_right(model):
    wrong = blocks = 0
    for seed in range(1000, 1300):
        html, labels = set_page(paragraphs(seed), random.Random(seed))
        found = model.decode(features(read_blocks(html)))
        assert len(found) == len(labels)
        wrong += sum(a != b for a, b in zip(found, labels))
        blocks += len(labels)
    assert wrong < 0.02 * blocks


# A made-up page with every part that does not belong to an article.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var a = "</p><p>not text</p>";</script></head><body>
<div id="cookie-banner"><p>We use cookies, as every page does.</p></div><header><a href="/">Home page</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<article><h1>A &amp; B</h1><p>First   paragraph with <b>bold</b> words&nbsp;&lt;here&gt;, written<br>on two lines.<p>Short.</p><!-- <p>remark</p> -->
<aside class="ad"><p>Buy this now, it is cheap.</p></aside><p>The last paragraph of the article ends here &copy.</p></article>
<section id="comments"><div><p>I have read this article and I liked it very much.</p></div></section>
<form><label>Your mail</label><input name="mail"></form><footer>&copy; the publisher</footer>"""


def test_only_the_article_stays(model):
    assert main_text(PAGE, model) == (
        "A & B First paragraph with bold words <here>, written on two lines. Short. The last paragraph of the article ends here ©.")


@pytest.mark.parametrize("broken", ["", None, "<", "a < b", "<p", "<p>a<b", "</p></div>", "<!--", "<![if x]>", "<script>", "<title>x", "&#xFFFFFFF;", "<a b=\"" * 9])
def test_broken_pages_are_read(model, broken):
    assert isinstance(main_text(broken, model), str)


def test_long_broken_pages_take_linear_time():
    for piece in ("<a ", "<!--", "<a b=\"", "<", "</", "<title>"):
        assert len(read_blocks(piece * 200_000)) <= 1


def test_decoding_finds_the_best_labelling():
    draw = random.Random(2)
    for _ in range(50):
        model = ChainModel({f: draw.uniform(-2, 2) for f in "abc"}, tuple((draw.uniform(-2, 2), draw.uniform(-2, 2)) for _ in "ab"), (draw.random(), 0.0))
        chain = [[f for f in "abc" if draw.random() < 0.5] for _ in range(7)]

        def score(labels):
            return model.start[labels[0]] + sum(model.steps[a][b] for a, b in zip(labels, labels[1:])) + sum(
                sum(model.weights[f] for f in seen) for seen, label in zip(chain, labels) if label)

        assert score(model.decode(chain)) == pytest.approx(max(map(score, product((0, 1), repeat=7))))
    assert model.decode([]) == []


def test_training_learns_that_labels_come_in_stretches():
    chains = [[["x"]] * 3 + [["y"]] * 3 + [["?"]] * 2 for _ in range(20)]
    model = fit_chain(chains, [[0] * 3 + [1] * 5] * 20)
    assert model.decode([["x"], ["y"], ["?"], ["?"]]) == [0, 1, 1, 1]
    assert model.decode([["x"], ["?"]])[0] == 0


def test_pages_table(spark, model):
    rows = [(1, "u", PAGE, 5), (1, "u", PAGE, 5), (2, None, None, None), (None, "v", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = extract_main_text(pages, model=model)
    assert found.columns == ["page_id", "url", "text"]
    assert Counter((r.page_id, r.url, r.text) for r in found.collect()) == Counter((i, u, main_text(h, model)) for i, u, h, _ in rows)
    assert extract_main_text(pages.limit(0)).count() == 0
    assert extract_main_text(pages).count() == 4
