"""Main text of pages: message passing against all states, held-out layouts and odd pages. All pages are made up."""

import itertools

import numpy as np
import pytest

from folio.llm.main_text import Forest, extract_main_text, fit, main_texts, pass_messages
from folio.llm.page_samples import labelled_pages
from folio.llm.page_tree import PageTree

PROSE = "The old mill stood by the river for two hundred years. Nobody remembers who built it."
PAGES = {
    # blocks around the article, with names and without
    f"""<!doctype html><html><head><title>Mill</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head><body>
    <header class="site-header"><a href="/">Home</a><p>News for everyone, every day.</p></header>
    <nav><ul><li><a href="/a">Sport</a></li><li><a href="/b">Culture</a></li></ul></nav>
    <div class="cookie-notice"><p>We use cookies to make this page better. You can refuse them at any time.</p><button>OK</button></div>
    <article><h1>The&nbsp;mill &amp; the river</h1><p>{PROSE}</p><p>Short.</p>
    <aside><h4>Read also</h4><a href="/c">Ten bridges</a></aside><p>a &lt; b,
       then   more</p></article>
    <aside class="sidebar"><h3>Popular</h3><p>What our readers liked most in the last week of the month.</p></aside>
    <section id="comments"><h2>Comments</h2><div class="comment"><p>I remember that mill. {PROSE}</p></div></section>
    <form class="newsletter"><p>Get our letter every week. It costs nothing.</p><input name=mail></form>
    <footer><p>&copy; 2020 The river press. All rights reserved.</p></footer></body></html>""": [
        "The mill & the river", PROSE, "Short.", "a < b, then more"
    ],
    # no semantic tags
    f"""<div id=header><a href=/>Start</a> | <a href=/x>Contact</a></div><div id="content"><h2>Mill</h2><p>{PROSE}<p>{PROSE}
    <ul><li>one<li>two</ul><div class="share"><a href=/s>Share this</a></div></div><div class="ad">Buy a boat today. It is cheap.</div>
    <div class=footer>Printed on paper by the river press.</div>""": ["Mill", PROSE, PROSE, "one", "two"],
    f"<p>{PROSE}</p><p>{PROSE}": [PROSE, PROSE],
}


@pytest.fixture(scope="module")
def model():
    return fit(labelled_pages(600))


def test_messages_give_the_exact_marginals():
    rng = np.random.default_rng(3)
    forest = Forest.of(["<div><p>a</p><p>b</p></div><ul><li>c</ul>", "d"])
    n = len(forest.parent)
    own, pairs = rng.standard_normal((n, 2)), rng.standard_normal((n, 2, 2))
    marginals, joint = np.zeros((n, 2)), np.zeros((n, 2, 2))
    for states in itertools.product(range(2), repeat=n):
        links = [(i, states[p], states[i]) for i, p in enumerate(forest.parent) if p >= 0]
        weight = np.exp(sum(own[i, s] for i, s in enumerate(states)) + sum(pairs[link] for link in links))
        marginals[np.arange(n), states] += weight
        for link in links:
            joint[link] += weight
    total = marginals[0].sum()
    found, found_joint = pass_messages(forest, own, pairs)
    assert np.allclose(found, marginals / total)
    assert np.allclose(found_joint, joint / total)


def test_held_out_layouts(model):
    forest = Forest.of(labelled_pages(300, seed=99))
    labels = np.array([label for t in forest.trees for label in t.labels])
    texts = (forest.kind == 0) & (labels >= 0)
    assert ((model.probabilities(forest) >= 0.5) == labels)[texts].mean() >= 0.98


def test_written_pages(model):
    assert [t.split("\n") for t in main_texts(list(PAGES), model)] == list(PAGES.values())


def test_tree_of_careless_markup():
    tree = PageTree("a<p>b<b>c<p>d</b> e<ul><li>f<li><ul><li>g</ul>h</ul></div><td>i<!-- <p>no -->j<select><option>k</select><br>l</p>m &eacute;")
    assert list(tree.texts.values()) == ["a", "bc", "d e", "f", "g", "h", "ij l", "m é"]


def test_odd_pages(spark, model):
    deep = "<div>" * 3000 + "<p>deep</p>"
    rows = [(1, "u", None, "old"), (1, "u", "", "old"), (None, None, "<", None), (2, "v", deep, ""), (3, "w", "<article>\x00é</article>", "")]
    table = spark.createDataFrame(rows, "page_id long, `a.b` string, html string, text string")
    found = extract_main_text(table, model)
    assert found.columns == ["page_id", "a.b", "text"]
    texts = [r.text for r in found.collect()]
    assert len(texts) == 5 and texts[:2] == ["", ""] and None not in texts
    assert extract_main_text(table.limit(0), model).collect() == []
