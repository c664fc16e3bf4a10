"""Tests for leaf block parsing, the linear-chain CRF and main text extraction. All pages are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from studyloom.llm.chain_crf import ChainCrf, LabelledSequences
from studyloom.llm.html_blocks import feature_mask, extract_leaf_blocks
from studyloom.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from tests.llm.corpus import PAGES_SCHEMA, frame, generate_text
from tests.support import to_multiset


def page(seed, n_paragraphs=None):
    """Generate a page and return its HTML and expected main text."""
    rng = random.Random(seed)
    lines = [
        " ".join(generate_text(f"{seed} {n}", rng.choice([2, 9, 60])).split())
        for n in range((n_paragraphs or 5) + 3)
    ]
    advert, comment, footer, *main_lines = lines
    body = [f"<p>{line}" for line in main_lines]
    body.insert(rng.randrange(len(body)), f'<div class="ad-slot">{advert}</div>')
    menu = "<nav><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></nav>"
    html = f'{menu}<article>{"".join(body)}</article><div id="comments"><p>{comment}</div><footer>{footer}</footer>'
    return html, "\n\n".join(main_lines)


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a &amp;amp; <b>b</b>c&nbsp;\n d<br>e &#x1F600;<p>f",
            ["a &amp; bc d e 😀", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c</p> -->seen',
            ["seen"],
        ),
        ("<div>a<div>b</div>c</span></div></div>d", ["a", "b", "c", "d"]),
        (
            '<p hidden>a<p style="display: none">b<p>c<noscript><p>d</p></noscript>',
            ["c"],
        ),
        ("<![weird[ x ]]><p>1 < 2", ["1 < 2"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
        ("<p>cut off" + '<a href="x" ' * 20_000, ["cut off"]),
        ("&#" + "9" * 5000 + "; a" + "<!--" * 20_000, ["\ufffd a"]),
        ("", []),
    ],
    ids=range(9),
)
def test_leaf_blocks_contain_visible_text(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_blocks_inherit_features_only_from_ancestors():
    menu_block, text_block = extract_leaf_blocks(
        '<nav class="siteMenu"><ul><li><a href="/">Home</a></nav><p>Text.'
    )
    mask = feature_mask(["under:nav", "under:ul", "hint:menu", "links:3"])
    assert (menu_block.features & mask, text_block.features & mask) == (mask, 0)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(6, 3))
    links = rng.integers(2, size=6)
    labels = rng.integers(2, size=6)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2, 2)))

    def count_features(labelling):
        transition_counts = np.zeros((2, 2, 2))
        for link, pair in zip(links[1:], pairwise(labelling)):
            transition_counts[link][pair] += 1
        return np.append(np.array(labelling) @ features, transition_counts)

    labellings = list(product((0, 1), repeat=6))
    feature_counts = np.array(list(map(count_features, labellings)))
    potentials = np.exp(feature_counts @ np.append(model.weights, model.transitions))
    assert (
        tuple(model.decode(features, links.tolist())) == labellings[potentials.argmax()]
    )
    duplicated = LabelledSequences(
        np.tile(features, (2, 1)),
        *(np.tile(array, 2) for array in (links, labels, np.arange(6))),
    )
    assert duplicated.gradient(model) == pytest.approx(
        2 * (potentials @ feature_counts / potentials.sum() - count_features(labels))
    )


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark):
    training_df = frame(
        spark,
        [(n, None, page(n)[0]) for n in range(60)] + [(60, None, None)],
        PAGES_SCHEMA,
    )
    model = train_extractor(label_by_markup(training_df), max_pages=50)
    cases = [(n, *page(n)) for n in range(100, 130)] + [
        (1, *page(1, 3000)),
        (None, *page(2)),
        (100, *page(100)),
    ]
    cases += [
        (3, None, ""),
        (4, "", ""),
        (5, "<nav><ul><li><a href=/>Home</a></ul></nav>", ""),
    ]
    extracted_df = extract_main_text(
        frame(spark, [(n, None, html) for n, html, _ in cases], PAGES_SCHEMA), model
    )
    assert sorted(to_multiset(extracted_df).elements(), key=str) == sorted(
        ((n, None, t, len(t)) for n, _, t in cases), key=str
    )


def test_training_and_extraction_handle_empty_input(spark):
    empty_df = frame(spark, [], PAGES_SCHEMA)
    assert (
        extract_main_text(
            empty_df, train_extractor(label_by_markup(empty_df))
        ).collect()
        == []
    )
