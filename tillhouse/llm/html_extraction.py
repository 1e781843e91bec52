"""Extract a page's main text with a conditional random field (CRF) over its DOM tree.

Each node is in one of three states: frame (a wrapper around the article), content, or clutter
(boilerplate). Sum-product inference combines node features with parent-child potentials to compute
each block's probability of being content. Blocks are therefore classified in context: a short line
surrounded by prose is kept, and a long comment is dropped with the rest of the comment section.

The model is trained on pages whose main text is known. If no labelled data is available,
``label_by_markup`` derives weak labels from pages whose markup identifies the article.
"""

from dataclasses import replace
from difflib import SequenceMatcher
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length

from tillhouse.llm.arrays import lengths_to_offsets, to_python_bytes
from tillhouse.llm.batches import Batches, rebatch_by_size, map_batches, map_groups
from tillhouse.llm.documents import cast_long_id, uniform_hash, coalesce_to_empty
from tillhouse.llm.html_tree import SemanticHint, NodeKind, PageTrees, parse_pages
from tillhouse.llm.tree_crf import TreeCrf, Forest

FRAME, CONTENT, CLUTTER = range(3)
BLOCK_SEPARATOR = "\n\n"
BATCH_BYTES = 1 << 20

LINK_COST, CORE_SHARE = 3, 0.8
"""A subtree's score is its text length minus ``LINK_COST`` times its link text length. The main
container must reach ``CORE_SHARE`` of the page's best score."""

TEASER_SHARE = 1 / 3
"""An article with no title and less than this share of the longest article's prose is a teaser."""

# Prior weights of each feature for the (FRAME, CONTENT, CLUTTER) states.
_PRIOR_WEIGHTS = {
    "element": (0, 0, 0),
    "block": (-6, -1, 0),
    "in_clutter": (0, 0, 10),
    "in_article": (0, 7, 0),
    "in_named_content": (0, 3, 0),
    "beside_landmark": (0, 0, 7),
    "in_core": (0, 3.5, 0),
    "above_core": (3, 0, 0),
    "link_share": (0, -3, 0),
    "link_share_around": (0, -3, 0),
    "length": (0, 0.5, 0),
    "in_paragraph": (0, 0.5, 0),
    "in_heading": (0, 0.5, 0),
    "in_title": (0, 3, 0),
}
# Prior transition probabilities, P(child state | parent state).
_PRIOR_TRANSITIONS = [[0.3, 0.2, 0.5], [0.001, 0.85, 0.15], [0.001, 0.001, 0.998]]

PRIOR_MODEL = TreeCrf(
    np.array(list(_PRIOR_WEIGHTS.values())), np.log(_PRIOR_TRANSITIONS)
)

_LABELLED_SCHEMA = pa.schema({"html": pa.string(), "text": pa.string()})
_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
_MATRIX_TYPE = pa.list_(pa.list_(pa.float64()))
_MODEL_SCHEMA = pa.schema({"weights": _MATRIX_TYPE, "transitions": _MATRIX_TYPE})


def extract_main_text(pages: DataFrame, model: TreeCrf) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row, without a shuffle.

    The text consists of the blocks with a content probability above 0.5, in document order and
    separated by blank lines. Character references are decoded and whitespace within a block is
    collapsed. Pages are never truncated, regardless of length or depth. Null html, or a page with
    no content, yields an empty string. Rows are processed independently, so ids and URLs may be
    null or duplicated. Other columns are ignored, and empty input returns no rows.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "html", BATCH_BYTES):
            nodes, trees = _parse_trees(batch["html"])
            marginals, _ = model.marginals(trees, _build_features(nodes, trees))
            texts = _join_blocks(nodes, marginals[:, CONTENT] > 0.5)
            yield pa.record_batch(
                [batch["page_id"], batch["url"], texts], schema=_TEXT_SCHEMA
            )

    input_df = pages.select(
        cast_long_id("page_id"), col("url").cast("string"), coalesce_to_empty("html")
    )
    return map_batches(input_df, extract_batches, _TEXT_SCHEMA)


def sample_pages(
    pages: DataFrame, max_pages: int = 500, max_page_bytes: int = 100_000, seed: int = 0
) -> DataFrame:
    """Deterministically sample up to ``max_pages`` rows with ``html`` within ``max_page_bytes``."""
    sample_hash = uniform_hash(seed, "html")
    eligible_df = pages.where(octet_length("html") <= max_page_bytes)
    candidates_df = eligible_df.where(
        sample_hash < 4 * max_pages / max(1, pages.count())
    )
    return candidates_df.orderBy(sample_hash).limit(max_pages)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``(html, text)`` labels for pages whose tags, classes or ids identify the article."""

    def label_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "html", BATCH_BYTES):
            nodes, trees = _parse_trees(batch["html"])
            markup = _extract_markup_flags(nodes, trees)
            texts = _join_blocks(nodes, markup.in_landmark & ~markup.in_clutter)
            yield pa.record_batch([batch["html"], texts], schema=_LABELLED_SCHEMA)

    return map_batches(
        pages.select(coalesce_to_empty("html")), label_batches, _LABELLED_SCHEMA
    ).where("text != ''")


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 500, pull: float = 0.2
) -> TreeCrf:
    """Fit the model to at most ``max_pages`` rows of ``(html, text)``, chosen by ``sample_pages``.

    ``text`` is the expected output of ``extract_main_text``. The training set is augmented with a
    copy of each page with its semantic hints masked, so the model generalises to pages without
    them. ``pull`` is the strength of regularisation towards ``PRIOR_MODEL``, which is returned
    as is if the sample is empty.
    """

    def fit_model(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("html", "ascending"), ("text", "ascending")])
        augmented = (
            pa.concat_tables([examples, examples]).combine_chunks().to_batches()[0]
        )
        nodes, trees = _parse_trees(augmented["html"])
        nodes = replace(
            nodes,
            cue=np.where(nodes.page < len(examples), nodes.cue, SemanticHint.NONE),
        )
        states = _derive_target_states(nodes, trees, augmented["text"].to_pylist())
        model = PRIOR_MODEL.fit(trees, _build_features(nodes, trees), states, pull)
        return pa.table(
            [[model.weights.tolist()], [model.transitions.tolist()]],
            schema=_MODEL_SCHEMA,
        )

    sample_df = sample_pages(
        labelled_pages.select(coalesce_to_empty("html"), coalesce_to_empty("text")),
        max_pages,
    )
    model_row = map_groups(
        sample_df.withColumn("model", lit("")), ["model"], fit_model, _MODEL_SCHEMA
    ).first()
    return TreeCrf(*map(np.array, model_row)) if model_row else PRIOR_MODEL


class _MarkupFlags(NamedTuple):
    """Per-node flags derived from markup. A landmark is an element marked as the main content."""

    in_clutter: np.ndarray
    in_article: np.ndarray
    in_landmark: np.ndarray
    beside_landmark: np.ndarray


def _parse_trees(pages: pa.Array) -> tuple[PageTrees, Forest]:
    nodes = parse_pages(
        page.decode("utf-8-sig", "replace") for page in to_python_bytes(pages)
    )
    return nodes, Forest(nodes.parent, nodes.depth)


def _extract_markup_flags(nodes: PageTrees, trees: Forest) -> _MarkupFlags:
    hint = nodes.cue
    root = trees.nearest(nodes.parent < 0)
    in_explicit_clutter = trees.within(hint == SemanticHint.CLUTTER)
    is_title = nodes.kind == NodeKind.TITLE

    # A wrapper class such as "sidebar-layout" must not mark the article inside it as clutter.
    in_header = trees.within(hint == SemanticHint.HEADER)
    is_content_marker = (
        (is_title & ~in_header)
        | (hint == SemanticHint.ARTICLE)
        | (hint == SemanticHint.MAIN)
    ) & ~in_explicit_clutter
    marker_cumsum = np.cumsum(is_content_marker)
    has_first_marker = (
        trees.sum_below(is_content_marker & (marker_cumsum - marker_cumsum[root] == 1))
        > 0
    )
    is_named_clutter = hint == SemanticHint.NAMED_CLUTTER
    in_clutter = in_explicit_clutter | trees.within(
        is_named_clutter & ~has_first_marker
    )
    prose_chars = trees.sum_below((nodes.chars - nodes.link_chars) * ~in_clutter)
    in_clutter |= trees.within(
        is_named_clutter & (2 * prose_chars <= prose_chars[root])
    )

    has_prose = ~in_clutter & (prose_chars > 0)
    has_title = trees.sum_below(is_title) > 0
    is_article = (hint == SemanticHint.ARTICLE) & has_prose
    is_article &= has_title | (
        prose_chars >= TEASER_SHARE * _page_maximum(prose_chars * is_article, root)
    )
    is_named_content = (
        ((hint == SemanticHint.MAIN) | (hint == SemanticHint.NAMED_CONTENT))
        & has_prose
        & ~in_header
    )
    is_landmark = np.where(
        trees.sum_below(is_article)[root] > 0, is_article, is_named_content
    )
    has_landmark = trees.sum_below(is_landmark) > 0

    # The title or its header may be a sibling of the body text. A top-level one is the site title.
    is_inner_title = has_title & (nodes.depth > 1)
    landmarks_lack_title = trees.sum_below(is_landmark & has_title)[root] == 0
    is_landmark |= (
        is_title & is_inner_title & landmarks_lack_title & has_landmark[nodes.parent]
    )
    in_article = trees.within(is_article)
    in_landmark = trees.within(is_landmark)
    has_prose_sibling = np.isin(
        nodes.parent, nodes.parent[(nodes.kind == NodeKind.PARAGRAPH) & has_prose]
    )
    is_headline = in_article | (is_inner_title & (in_landmark | has_prose_sibling))
    in_clutter |= trees.within(
        (hint == SemanticHint.HEADER) & ~is_headline & ~has_landmark
    )
    beside_landmark = has_landmark[root] & ~has_landmark & ~in_landmark
    return _MarkupFlags(in_clutter, in_article, in_landmark, beside_landmark)


def _build_features(nodes: PageTrees, trees: Forest) -> np.ndarray:
    markup = _extract_markup_flags(nodes, trees)
    is_block = nodes.kind == NodeKind.TEXT
    is_candidate = ~markup.in_clutter
    link_density = trees.sum_below(nodes.link_chars * is_candidate) / np.maximum(
        1, trees.sum_below(nodes.chars * is_candidate)
    )

    is_container = (trees.sum_below(is_block) > 1) | (nodes.parent < 0)
    is_main_container = _find_main_container(
        nodes, trees, is_container, is_candidate & ~markup.beside_landmark
    )
    parent_kind = nodes.kind[nodes.parent]
    features = {
        "element": ~is_block,
        "block": is_block,
        "in_clutter": markup.in_clutter,
        "in_article": markup.in_article & is_candidate,
        "in_named_content": markup.in_landmark & ~markup.in_article & is_candidate,
        "beside_landmark": markup.beside_landmark,
        "in_core": trees.within(is_main_container) & is_candidate,
        "above_core": trees.sum_below(is_main_container) > is_main_container,
        "link_share": link_density,
        "link_share_around": link_density[trees.nearest(is_container)] * is_block,
        "length": np.log1p(nodes.chars / 40),
        "in_paragraph": is_block & (parent_kind == NodeKind.PARAGRAPH),
        "in_heading": is_block & (parent_kind == NodeKind.HEADING),
        "in_title": trees.within(nodes.kind == NodeKind.TITLE),
    }
    return np.column_stack([features[name] for name in _PRIOR_WEIGHTS])


def _find_main_container(
    nodes: PageTrees, trees: Forest, is_container: np.ndarray, is_scored: np.ndarray
) -> np.ndarray:
    """Flag each page's deepest container with a near-best score, or its best node as a fallback."""
    root = trees.nearest(nodes.parent < 0)
    score = trees.sum_below((nodes.chars - LINK_COST * nodes.link_chars) * is_scored)
    best_score = _page_maximum(score, root)
    is_near_best = is_container & (score >= CORE_SHARE * best_score)
    near_best_count = trees.sum_below(is_near_best)
    return np.where(
        near_best_count[root] > 0,
        is_near_best & (near_best_count == 1),
        score == best_score,
    )


def _page_maximum(values: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Return the maximum value on each node's page, with a lower bound of 1."""
    maxima = np.ones_like(values)
    np.maximum.at(maxima, root, values)
    return maxima[root]


def _block_offsets(nodes: PageTrees) -> np.ndarray:
    """Return each page's offset into ``nodes.blocks``."""
    page = nodes.page
    return lengths_to_offsets(
        np.bincount(page[nodes.kind == NodeKind.TEXT], minlength=page[-1] + 1)
    )


def _join_blocks(nodes: PageTrees, is_content: np.ndarray) -> list[str]:
    keep_mask = is_content[nodes.kind == NodeKind.TEXT].tolist()
    return [
        BLOCK_SEPARATOR.join(compress(nodes.blocks[start:end], keep_mask[start:end]))
        for start, end in pairwise(_block_offsets(nodes))
    ]


def _derive_target_states(
    nodes: PageTrees, trees: Forest, texts: list[str]
) -> np.ndarray:
    """Label as content the paths to the target blocks from the lowest element containing them all."""
    block_indices = np.flatnonzero(nodes.kind == NodeKind.TEXT)
    is_target = np.zeros(len(nodes.kind), bool)
    for text, (start, end) in zip(texts, pairwise(_block_offsets(nodes))):
        target_blocks = [
            " ".join(block.split()) for block in text.split(BLOCK_SEPARATOR)
        ]
        for match in SequenceMatcher(
            None, nodes.blocks[start:end], target_blocks
        ).get_matching_blocks():
            is_target[block_indices[start + match.a :][: match.size]] = True

    target_count = trees.sum_below(is_target)
    has_all_targets = (target_count > 0) & (
        target_count == target_count[trees.nearest(nodes.parent < 0)]
    )
    states = np.where(target_count > 0, CONTENT, CLUTTER)
    states[
        nodes.parent[
            has_all_targets & (nodes.kind != NodeKind.TEXT) & (nodes.parent >= 0)
        ]
    ] = FRAME
    return states
