"""Tests for main-text extraction: HTML parsing, LSTM gradients and held-out accuracy."""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.html.examples import SyntheticPageGenerator, label_by_landmarks
from millwright.llm.html.extraction import (
    block_features,
    extract_main_text,
    learn_block_labeller,
    truncate_at_article_end,
)
from millwright.llm.html.lstm import Pass, init_weights
from millwright.llm.html.markup import extract_leaf_blocks
from millwright.llm.queries import page_main_text
from tests.compare import assert_rows
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    random_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# A synthetic article and reader comments.
ARTICLE_LINES = [
    "Mills of the valley",
    "The first mill was built where the river leaves the gorge, and it ground corn for three "
    "villages until the great flood carried its wheel away.",
    "It was never rebuilt.",
    "Two others followed further down, where the water runs more slowly but never fails, not even "
    "in the driest of summers, and one of them still turns.",
]
ARTICLE = f"<h1>{ARTICLE_LINES[0]}</h1>" + "".join(
    f"<p>{line}</p>" for line in ARTICLE_LINES[1:]
)
READER_COMMENT = "<p>I went there last year with my family and we all thought it was well worth it.</p>"
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Start", "Rivers", "Maps")
)
LAYOUTS = {
    "landmarks": f"<header><h1>The Gazette</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}"
    f'<aside>{READER_COMMENT}</aside></article><section id="comments"><article>{READER_COMMENT}</article>'
    "</section></main><form><label>Your address</label></form><footer>Imprint</footer>",
    "named": f'<div class="cookieNotice">{READER_COMMENT}</div><ul id=menu>{LINKS}</ul>'
    f'<div class="wrap has-sidebar"><div class="entry-content">{ARTICLE}'
    f'<div class="ad-slot">Cheap flour</div></div><div class="comment-list">{READER_COMMENT * 4}</div>'
    f'<div class="sidebar">{READER_COMMENT}</div></div><div id="footer">Printed in the valley.</div>',
    "unnamed": f'<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{ARTICLE}</div>'
    f'<div class="x3"><ul>{LINKS}</ul></div><div>© All rights reserved.</div>',
    "article alone": ARTICLE,
    "anonymous": f"<nav>{LINKS}</nav><main><div>{READER_COMMENT}</div><article>{ARTICLE}</article>"
    f"<section>{f'<div>{READER_COMMENT}</div>' * 3}</section></main>",
    "joined names": f'<div id="mainmenu">{LINKS}</div><div class="cookiebar">{READER_COMMENT}</div>'
    f'<div id="maincontent">{ARTICLE}<div id="usercomments">{READER_COMMENT * 3}</div></div>',
    "states and styles": f'<article class="post comments-open">{ARTICLE}</article>'
    f'<div class="text-sm"><div>{READER_COMMENT}</div></div>',
    "one form": f'<form id="pageForm"><ul id="menu">{LINKS}</ul><div id="content">{ARTICLE}</div>'
    '<div id="footer">Imprint</div></form>',
    "table": f"<table><tr><td>The Gazette<tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>© Gazette",
    "sections": f"<nav>{LINKS}</nav><article><header><h1>{ARTICLE_LINES[0]}</h1></header>"
    + "".join(
        f"<section><div><p>{line}</p></div></section>" for line in ARTICLE_LINES[1:]
    ),
}
MARKUP = [
    *"<>/=\"' &x",
    "<p",
    "</p>",
    "<li>",
    "<b>",
    "</b>",
    "<div>",
    "</div>",
    "<!--",
    "<script>",
]


@pytest.fixture(scope="module")
def labeller(spark):
    """Train a block labeller on synthetic pages only."""
    return learn_block_labeller(make_df(spark, PAGES_SCHEMA, []))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        ("<p>&lt;p&gt; &amp;amp; &#x1F600;&nbsp;1 < 2", ["<p> &amp; 😀 1 < 2"]),
        ('<title>t</title><SCRIPT>"</p><p>x"</script ><style>p{}</style>a', ["a"]),
        ('a<!-- <p>x --><img alt="1 > 0">b<!-- open', ["ab"]),
        (
            "<div hidden><p>x</div><p style='display: none'>x<p>a<svg><text>x</svg>",
            ["a"],
        ),
        ("</div></p><ul><li>a<li>b</ul>c<a href='", ["a", "b", "c"]),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_blocks_from_malformed_markup(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP), max_size=40).map("".join))
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(page):
    assert all(
        block.text and block.text == block.text.strip()
        for block in extract_leaf_blocks(page)
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in init_weights(5, rng, width=8).items()
    }
    return weights, 3 * rng.normal(size=(9, 5)), np.array([2, 0, 4, 3])


def test_gradients_match_finite_differences(network):
    weights, features, lengths = network
    labels = np.arange(9) % 2
    for name, gradient in Pass(weights, features, lengths).gradients(labels).items():
        step = 1e-6 * np.random.default_rng(1).normal(size=gradient.shape)
        losses = []
        for perturbed in (weights[name] + step, weights[name] - step):
            logits = Pass({**weights, name: perturbed}, features, lengths).logits
            losses.append(np.mean(np.logaddexp(0, logits) - labels * logits))
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.sum(gradient * step), 1e-4, 1e-15
        )


def test_block_affects_all_logits_of_its_own_page_only(network):
    weights, features, lengths = network
    perturbed = features.copy()
    perturbed[3] += 5
    logit_deltas = (
        Pass(weights, perturbed, lengths).logits
        - Pass(weights, features, lengths).logits
    )
    assert np.flatnonzero(np.abs(logit_deltas) > 1e-12).tolist() == [2, 3, 4, 5]


def test_accuracy_on_unseen_layouts_and_words(labeller):
    generator = SyntheticPageGenerator(random_text(0, 5000).split(), seed=99)
    pages, labels = zip(*(generator.example() for _ in range(300)))
    features = block_features([block for blocks in pages for block in blocks])
    logits = Pass(labeller.weights, features, np.array(list(map(len, pages)))).logits
    assert np.mean((logits > 0) == np.concatenate(labels)) >= 0.98


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_pages(labeller, layout):
    assert labeller.main_texts(pa.array([LAYOUTS[layout]])).to_pylist() == [
        "\n".join(ARTICLE_LINES)
    ]


def test_truncates_after_main_article_but_not_after_teaser():
    article_blocks = extract_leaf_blocks(
        f"<h1>Rivers</h1><article>{ARTICLE}</article>{READER_COMMENT}"
    )
    assert [block.text for block in truncate_at_article_end(article_blocks)] == [
        "Rivers",
        *ARTICLE_LINES,
    ]
    blocks_with_teaser = extract_leaf_blocks(
        f"<article>Rivers</article><div>{ARTICLE}</div>"
    )
    assert [block.text for block in truncate_at_article_end(blocks_with_teaser)] == [
        "Rivers",
        *ARTICLE_LINES,
    ]


def test_boilerplate_only_page_has_no_main_text(labeller):
    page = f"<header><h1>The Gazette</h1></header><nav>{LINKS}</nav><aside>{READER_COMMENT}</aside>"
    pages = pa.array(
        [page, f"<nav>{LINKS}</nav>", f"<footer>{READER_COMMENT}</footer>"]
    )
    assert labeller.main_texts(pages).to_pylist() == [""] * 3


def test_landmark_labels_prefer_article_over_main():
    _, labels = label_by_landmarks(
        extract_leaf_blocks("<main>a<article>b</article><nav>c</nav></main>")
    )
    assert labels == [False, True, False]
    _, labels = label_by_landmarks(
        extract_leaf_blocks("<main>a<aside><article>b</aside></main>c")
    )
    assert labels == [True, False, False]


def test_query_extracts_article_from_every_page(spark, data_dir):
    folder, expected = str(data_dir / "sf0.1"), []
    for page_id, url, html in spark.read.parquet(f"{folder}/pages.parquet").collect():
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_main_text(spark, folder), expected)


def test_handles_edge_case_rows(spark, labeller):
    long_page = (
        f"<nav>{LINKS}</nav><article>{ARTICLE * 3000}</article><footer>Imprint</footer>"
    )
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<p>"),
        *[(3, "u", long_page)] * 2,
    ]
    extracted = extract_main_text(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows), "text"), labeller
    )
    assert_rows(
        extracted.select("text"), [("",)] * 3 + [("\n".join(ARTICLE_LINES * 3000),)] * 2
    )
    assert_clashing_columns_intact(extracted)
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, []), labeller).isEmpty()
