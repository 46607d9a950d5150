"""Test HTML block parsing, LSTM gradients and main text extraction. All pages are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from marketloom.llm.bilstm import BiLstm
from marketloom.llm.html_blocks import extract_leaf_blocks
from marketloom.llm.html_extraction import (
    vectorize_blocks,
    extract_main_text,
    fit_block_labeller,
    predict_main_texts,
)
from marketloom.llm.page_layouts import generate_labelled_page
from tests.llm.samples import make_documents, random_text

SCHEMA = "page_id long, url string, html string"
ARTICLE = (
    "<h1>Harbour reopens</h1><p>The harbour reopened on Monday after <a href='/storm'>the storm</a> had kept the boats "
    "in for a week, and the first ferry left at dawn.<h2>What next</h2><p>Repairs go on.<ul><li>The north pier<li>The "
    "lighthouse</ul><p>Fishing crews say that they expect the season to recover before the end of the month.</p>"
)
ARTICLE_TEXT = " ".join(block.text for block in extract_leaf_blocks(ARTICLE))
LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
READER_COMMENT = "<p>I was there that morning and I have to say that it was much less dramatic than this makes it sound.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Coast Daily</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}"
    f"<aside>{READER_COMMENT}</aside></article><section id=comments><h2>2 comments</h2><article>{READER_COMMENT}</article></section>"
    "</main><footer>© Us</footer>",
    "named": "<div id=page class='site has-sidebar'><div class=cookie-bar><p>This site stores cookies on your device."
    f"</p></div><div class=mainMenu>{LINKS}</div><div class=post-body>{ARTICLE}"
    f"<div class=ad-slot>Cheap boats, today only!</div></div><div class=sidebar>{READER_COMMENT}</div>"
    f"<div class=comment>{READER_COMMENT}</div><div id=footer>Imprint</div></div>",
    "unmarked": f"<div><div>Coast Daily</div>{LINKS}</div><div><div>{ARTICLE}</div><div><h3>Popular</h3>{LINKS}</div>"
    "</div><form><label>Your email</label><input><button>Send</button></form><div>Copyright Coast Daily</div>",
    "table": f"<table><tr><td>{LINKS}</td><td>{ARTICLE}</td></tr><tr><td><a href=/>Contact</a></td></tr></table>",
    "bare": ARTICLE,
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(make_documents(spark, [], SCHEMA))


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<P>a<B>b</B>\n c<br>d<p>e</p></p></div> f", ["ab c d", "e", "f"]),
        (
            "<p>&lt;i&gt; &amp;amp; &#233;&#x4E2D; &copy 1 < 2</p><p>&nbsp;</p>",
            ["<i> &amp; é中 © 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script>a<!-- <p>b --><style>p{}</style><a title="1>0">c</a>',
            ["ac"],
        ),
        ("a<script>never closed", ["a"]),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=["unclosed", "references", "not text", "cut off", "hostile"],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(n_features=3, width=2)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    features = rng.normal(size=(7, 3))
    offsets = np.array([0, 2, 6, 7])
    labels = np.array([1, 0, 0, np.nan, 1, 1, 0])

    def compute_loss():
        return -np.nansum(
            np.log(np.abs(1 - labels - network.chances(features, offsets)))
        )

    for name, gradient in network.gradients(features, offsets, labels).items():
        baseline_loss = compute_loss()
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        network.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert predict_main_texts(labeller, [LAYOUTS[layout]]) == [ARTICLE_TEXT]


def test_context_improves_accuracy_on_held_out_layouts(labeller):
    rng = random.Random(99)
    words = random_text(rng, 5_000).split()
    pages, labels = zip(*(generate_labelled_page(rng, words) for _ in range(200)))
    vectors, offsets = vectorize_blocks(pages)

    def compute_accuracy(sequence_offsets):
        return np.mean(
            (labeller.chances(vectors, sequence_offsets) >= 0.5)
            == np.concatenate(labels)
        )

    assert compute_accuracy(offsets) > max(
        0.98, compute_accuracy(np.arange(len(vectors) + 1))
    )


def test_handles_edge_case_pages(spark, labeller):
    sentence = "A long story goes on \U0001f600."
    rows = [
        (1, None, None),
        (2, "b", ""),
        (None, "c", f"<nav>{LINKS}</nav>"),
        *[(4, "d", LAYOUTS["semantic"])] * 2,
    ]
    rows.append(
        (
            5,
            "e",
            f"<nav>{LINKS}</nav><article>{f'<p>{sentence}' * 20_000}</article><footer>End</footer>",
        )
    )
    expected_texts = [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        " ".join([sentence] * 20_000),
    ]
    extracted = extract_main_text(
        make_documents(spark, rows, SCHEMA), labeller
    ).collect()
    assert Counter(map(tuple, extracted)) == Counter(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )
    assert extract_main_text(make_documents(spark, [], SCHEMA), labeller).count() == 0
