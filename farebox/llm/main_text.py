"""Main content extraction from web pages using a minimum cut over their text blocks.

A classifier's log odds for each block set its capacity to the source (content) or the sink
(boilerplate). Smoothness edges connect similar siblings and consecutive blocks, with higher
capacity for consecutive blocks that are closer in the DOM tree. As a result, a short line inside an
article is kept, while a long advert next to a menu is dropped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm import batches, min_cut
from farebox.llm.batches import Columns
from farebox.llm.block_features import MARKUP_PRIOR, PRIOR, extract_block_features
from farebox.llm.html_blocks import Block, Element, Page
from farebox.llm.training import (
    SampleLimits,
    collect_bounded_sample,
    fit_logistic_weights,
    sample_keys,
)

PRIOR_WEIGHTS = np.array(list(PRIOR.values()))

# Capacities are log odds scaled by 100.
_CAPACITY_SCALE = 100
_ADJACENCY_BY_DISTANCE = (150, 150, 150, 60, 30, 15, 10)
_SIMILAR_SIBLING_CAPACITY = 50
_PRIOR_REGULARIZATION = 0.02


def train_block_classifier(
    pages: DataFrame,
    limits: SampleLimits = SampleLimits(rows=500, text_bytes=8 * 1024 * 1024),
) -> np.ndarray:
    """Fit the block classifier's logistic regression weights on a sample of pages within `limits`.

    Labels come from pages whose markup identifies the article. Their blocks are used twice, with
    and without the markup features. The weights start from `PRIOR_WEIGHTS` and are unchanged if the
    sample has no such page.
    """
    html_df = pages.select("page_id", "html")
    sample = collect_bounded_sample(
        html_df, sample_keys(html_df, "page_id", limits.rows), limits, text="html"
    )
    sources = sample["html"].drop_null().to_pylist()
    block_features = _to_feature_matrix(
        [row for source in sources for row in extract_block_features(Page(source))]
    )
    in_article, outside_article = block_features[:, :2].T
    with_markup = block_features[in_article + outside_article > 0]
    without_markup = with_markup * (np.arange(len(PRIOR)) >= len(MARKUP_PRIOR))
    features = np.vstack([with_markup, without_markup])
    labels = np.tile(with_markup[:, 0], 2)
    return fit_logistic_weights(features, labels, PRIOR_WEIGHTS, _PRIOR_REGULARIZATION)


def extract_main_text(
    pages: DataFrame, weights: np.ndarray = PRIOR_WEIGHTS
) -> DataFrame:
    """Add `text`: the content blocks of the full `html` in document order, separated by blank lines.

    HTML entities are decoded, and whitespace within a block, including line breaks, is collapsed to
    one space. Null pages and pages with no content produce an empty string. No shuffle is needed.
    """

    def extract_batch(html: pa.Array) -> Columns:
        return {
            "text": [
                extract_page_text(source or "", weights) for source in html.to_pylist()
            ]
        }

    return batches.with_batch_columns(pages, ["html"], extract_batch, "text string")


def extract_page_text(source: str, weights: np.ndarray = PRIOR_WEIGHTS) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(source)
    unary_scores = (
        np.rint(
            _CAPACITY_SCALE
            * (_to_feature_matrix(extract_block_features(page)) @ weights)
        )
        .astype(int)
        .tolist()
    )
    is_content = min_cut.solve_min_cut(unary_scores, _smoothness_edges(page.blocks))
    return "\n\n".join(
        block.text for block, keep in zip(page.blocks, is_content, strict=True) if keep
    )


def _to_feature_matrix(features: list[tuple]) -> np.ndarray:
    return np.array(features, float).reshape(-1, len(PRIOR))


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_sibling_idx = {}
    for i, block in enumerate(blocks):
        box = block.element.box
        if i:
            distance = _tree_distance(blocks[i - 1].element.box, box)
            yield i - 1, i, _ADJACENCY_BY_DISTANCE[distance]
        sibling_key = (box.parent, box.tag, box.names)
        if sibling_key in last_sibling_idx:
            yield last_sibling_idx[sibling_key], i, _SIMILAR_SIBLING_CAPACITY
        last_sibling_idx[sibling_key] = i


def _tree_distance(left: Element, right: Element) -> int:
    """Return the path length between two elements, capped at the last `_ADJACENCY_BY_DISTANCE` index."""
    distance = 0
    while left is not right and distance < len(_ADJACENCY_BY_DISTANCE) - 1:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
