"""Extract the main text of web pages by classifying blocks with a conditional random field (CRF).

The CRF combines each block's ancestor and text features with the labels of adjacent blocks, so a short line inside
an article is kept while a long one in the comments section is dropped.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from studyloom.llm.chain_crf import ChainCrf, LabelledSequences
from studyloom.llm.expressions import decodable_text
from studyloom.llm.html_blocks import FEATURES, Block, feature_mask, extract_leaf_blocks
from studyloom.llm.rows import bounded_sample

BLOCK_SEPARATOR = "\n\n"

_MAIN_CONTENT_MASK = feature_mask(["under:article", "under:main"])
_BOILERPLATE_MASK = feature_mask(
    [
        f"under:{tag}"
        for tag in (
            "nav",
            "header",
            "footer",
            "aside",
            "form",
            "dialog",
            "menu",
            "button",
        )
    ]
    + [name for name in FEATURES if name.startswith("hint:") and name != "hint:content"]
)
_EXAMPLE_TYPE = pa.struct(
    {
        "features": pa.int64(),
        "link": pa.bool_(),
        "label": pa.bool_(),
        "place": pa.int32(),
    }
)


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` extracted from the full ``html``, and its ``n_chars``.

    Blocks are joined in order, separated by a blank line. Null or empty pages and pages without main content yield
    an empty string. Rows are processed independently with no shuffle, so null and duplicate IDs and URLs pass through.
    Other columns are ignored, and empty input returns no rows.
    """

    def extract_text(html: str) -> str:
        blocks = extract_leaf_blocks(html)
        labels = model.decode(
            _unpack_masks([b.features for b in blocks]),
            [b.follows_sibling for b in blocks],
        )
        return BLOCK_SEPARATOR.join(
            block.text for block, label in zip(blocks, labels) if label
        )

    @arrow_udf("string")
    def extract_text_udf(documents: pa.Array) -> pa.Array:
        return pa.array([extract_text(html.as_py()) for html in documents], pa.string())

    extracted_df = pages.select(
        "page_id", "url", extract_text_udf(decodable_text("html")).alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def train_extractor(labelled_pages: DataFrame, max_pages: int = 3000) -> ChainCrf:
    """Train the CRF on at most ``max_pages`` rows of ``html`` and the expected ``main_text``.

    Pages are parsed on the executors, and only a few bytes per block are collected. Nulls are treated as empty
    strings. If the training data has no blocks, the model extracts nothing.
    """

    @arrow_udf("array<struct<features:long,link:boolean,label:boolean,place:int>>")
    def build_examples_udf(documents: pa.Array, main_texts: pa.Array) -> pa.Array:
        examples = [
            _label_blocks(extract_leaf_blocks(html.as_py()), text.as_py())
            for html, text in zip(documents, main_texts)
        ]
        return pa.array(examples, pa.list_(_EXAMPLE_TYPE))

    pages = labelled_pages.select(
        decodable_text("html").alias("html"),
        decodable_text("main_text").alias("main_text"),
    )
    sample_df = bounded_sample(
        pages, max_pages, None, build_examples_udf("html", "main_text").alias("blocks")
    )
    columns = sample_df.toArrow()["blocks"].combine_chunks().flatten().flatten()
    features, links, labels, positions = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    return LabelledSequences(_unpack_masks(features), links, labels, positions).fit()


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Weakly label pages that have an ``<article>`` or ``<main>`` tag, returning ``html`` and ``main_text``."""

    def extract_article_text(html: str) -> str:
        blocks = extract_leaf_blocks(html)
        return BLOCK_SEPARATOR.join(
            b.text
            for b in blocks
            if b.features & _MAIN_CONTENT_MASK and not _is_boilerplate(b)
        )

    @arrow_udf("string")
    def extract_article_text_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py()) for html in documents], pa.string()
        )

    candidates = pages.select(decodable_text("html").alias("html")).filter(
        col("html").rlike(r"(?i)<(article|main)\b")
    )
    return candidates.withColumn("main_text", extract_article_text_udf("html"))


def _is_boilerplate(block: Block) -> bool:
    return bool(block.features & _BOILERPLATE_MASK)


def _label_blocks(
    blocks: list[Block], main_text: str
) -> list[tuple[int, bool, bool, int]]:
    """Label the blocks that make up ``main_text``, preferring non-boilerplate blocks when texts are identical."""
    unmatched_counts = Counter(
        " ".join(paragraph.split()) for paragraph in main_text.split(BLOCK_SEPARATOR)
    )
    main_indices = set()
    for index, block in sorted(
        enumerate(blocks), key=lambda item: _is_boilerplate(item[1])
    ):
        if unmatched_counts[block.text]:
            unmatched_counts[block.text] -= 1
            main_indices.add(index)
    return [
        (block.features, block.follows_sibling, index in main_indices, index)
        for index, block in enumerate(blocks)
    ]


def _unpack_masks(masks: list[int] | np.ndarray) -> np.ndarray:
    """Unpack feature bitmasks into a binary matrix with one row per mask."""
    return (
        np.asarray(masks, np.int64)[:, None] >> np.arange(len(FEATURES)) & 1
    ).astype(float)
