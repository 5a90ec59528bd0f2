"""Main text of pages: held-out layouts, pages written out here, and odd input."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import main_text

# Invented pages in layouts of their own, with the text that should be found.
ARTICLE = "<h1>A title</h1><p>First <b>bold</b>\n words&nbsp;&amp; more.</p><p>Second<br>line, with <a href='/x'>a link</a> inside it.</p>"
FOUND = "A title\n\nFirst bold words & more.\n\nSecond line, with a link inside it."
LAYOUTS = [
    f"<html><head><title>Site</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a> <a href='/n'>News</a></nav><article>{ARTICLE}</article><footer>© Site</footer></body></html>",
    f"<body><header class='site-header'>The Site</header><div id='cookie-notice'><p>We use cookies to improve this site.</p></div><main>{ARTICLE}</main><aside class='sidebar'><h3>Most read</h3><ul><li><a href='/1'>Another story</a></li></ul></aside></body>",
    f"<body><div class='menu'><ul><li><a href='/a'>About</a></li></ul></div><div class='post-content'>{ARTICLE}<div class='ad'>Buy shoes now.</div></div><section id='comments'><h3>2 comments</h3><div class='comment'><p>I liked this long article a lot, thank you.</p></div></section></body>",
    f"<body><script>var a = '<p>no text</p>';</script><article>{ARTICLE}</article><form class='newsletter'><label>Your email</label><button>Subscribe</button></form>",
]


@pytest.fixture(scope="module")
def model():
    return main_text.train_labeller()


def test_labels_of_held_out_layouts(model):
    pages = [main_text.labelled_blocks(seed) for seed in range(10**6, 10**6 + 300)]
    right = [(model.probabilities([page])[0] > 0.5) == labels for page, labels in pages]
    assert np.concatenate(right).mean() > 0.985
    assert np.mean([each.all() for each in right]) > 0.85


def test_main_text_of_written_pages(model):
    assert list(main_text.main_texts(model, LAYOUTS)) == [FOUND] * len(LAYOUTS)


def test_gradients_match_differences():
    model = main_text.Labeller.new(3)
    pages, labels = zip(*(main_text.labelled_blocks(seed) for seed in (1, 2)))
    model.weights = {name: w.astype(np.float64) for name, w in model.weights.items()}

    def loss() -> float:
        parts = [np.where(y > 0, -np.log(p), -np.log(1 - p)) for p, y in zip(model.probabilities(list(pages)), labels)]
        return float(np.concatenate(parts).mean())

    slopes = model.gradients(list(pages), list(labels))
    for name, weights in model.weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        weights[place] += 0.01
        more = loss()
        weights[place] -= 0.02
        assert (more - loss()) / 0.02 == pytest.approx(slopes[name][place], rel=0.02, abs=1e-5)
        weights[place] += 0.01


def test_every_page_gets_a_row(spark, model):
    deep = "<div>" * 5000 + "<article><p>Deep text in an article.</p></article>"
    long = "<article>" + "<p>Many words stand here.</p>" * 5000 + "</article>"
    html = [None, "", "plain text without any markup", "<p", "<!-- never closed <p>x</p>", deep, long, LAYOUTS[0], LAYOUTS[0]]
    pages = spark.createDataFrame([(i, None if i == 2 else "u", h, "clash") for i, h in enumerate(html)], "page_id long, url string, html string, text string")
    rows = {r.page_id: r for r in main_text.with_main_text(pages, model=model).collect()}
    assert len(rows) == len(html) and all(r.n_chars == len(r.text) for r in rows.values())
    assert [rows[i].text for i in (0, 1, 7, 8)] == ["", "", FOUND, FOUND]
    assert rows[6].text.count("Many words") == 5000
    assert main_text.with_main_text(pages.limit(0), model=model).count() == 0
