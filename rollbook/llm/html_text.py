"""Main content extraction from web pages using tag ratios (Weninger, Hsu and Han, 2010)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import find_true_runs, with_columns
from rollbook.llm.corpus import map_blocks, read_table, sanitize_text
from rollbook.llm.html_lines import HEADING_TAGS, Block, Line, parse_lines
from rollbook.llm.html_priors import compute_line_weights

SMOOTHING_SIGMA = 1.0

_CLUSTER_ITERATIONS = 20

# Cap the ratio: beyond this length, text without markup is no more likely to be content.
_MAX_CHARACTERS_PER_TAG = 200

# A core line's unsmoothed ratio is at least this fraction of the typical content ratio.
_CORE_FRACTION = 0.75

# Elements that form part of an article, as opposed to containers that may hold a whole one.
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """blockquote caption dd details dl dt figcaption figure li ol p pre table tbody tfoot thead tr
    ul""".split()
)
_PAGE_TAGS = ("", "html", "body")


def extract_main_text(pages_df: DataFrame, sigma: float = SMOOTHING_SIGMA) -> DataFrame:
    """Return page_id, url, text (the ``main_text`` of ``html``) and n_chars (in code points).

    Produces one row per input row, including duplicates and rows with a null id or url. Null or
    empty html yields empty text, and malformed or very long html is parsed in full. Empty input
    produces no rows. Other columns are ignored. No shuffle is required.
    """

    def extract_block(block: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html, sigma) for html in block["text"].to_pylist()]
        return with_columns(block, text=pa.array(texts, pa.string()))

    html_df = pages_df.select("page_id", "url", sanitize_text("html"))
    extracted_df = map_blocks(html_df, extract_block, html_df.schema.toDDL())
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def main_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Return the article's lines in document order, joined by single spaces.

    Each line's text-to-tag ratio is weighted by ``html_priors`` and smoothed with a Gaussian of
    ``sigma`` lines. Links count as markup. Runs of lines in the higher of two clusters form the
    content regions. All of them are kept, so no tie-breaking is needed. Smoothing blurs their
    boundaries, which are then snapped to those of the enclosing elements.
    """
    lines, blocks = parse_lines(html)
    if not lines:
        return ""
    lengths = np.array([max(len(line.text) - line.linked, 0) for line in lines])
    chars_per_tag = lengths / np.maximum([line.tags for line in lines], 1)
    weights = compute_line_weights(lines, blocks, lengths)
    ratios = np.sqrt(np.minimum(chars_per_tag, _MAX_CHARACTERS_PER_TAG)) * weights
    if not ratios.any():
        return ""
    smoothed_ratios = smoothed(ratios, sigma) * (weights > 0)
    threshold = cluster_threshold(smoothed_ratios)
    regions = _find_core_lines(smoothed_ratios >= threshold, ratios, lengths)
    core_indices = np.concatenate(regions)
    is_selected = np.zeros(len(lines), np.bool_)
    has_core_weight = weights >= weights[core_indices].max()
    for first, end in [
        *((r[0], r[-1] + 1) for r in regions),
        *_find_content_ranges(core_indices, lines, blocks),
    ]:
        is_selected[first:end] = True
    is_selected[
        _find_title_line(
            int(is_selected.argmax()), lines, has_core_weight
        ) : core_indices[0]
    ] = True
    keep_mask = is_selected & (
        has_core_weight | _overrides_priors(weights, ratios >= threshold)
    )
    return " ".join(line.text for line, keep in zip(lines, keep_mask) if keep)


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the lower centroid fixed at zero."""
    threshold = 0.0
    for _ in range(_CLUSTER_ITERATIONS):
        previous = threshold
        threshold = values[values >= threshold].mean() / 2
        if threshold == previous:
            break
    return threshold


def _find_core_lines(
    is_content: np.ndarray, ratios: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return, for each region, the indices of the lines with a high ratio before smoothing.

    A region with only one such line is dropped as a notice, unless no other region is longer.
    """
    is_core = ratios >= _CORE_FRACTION * 2 * cluster_threshold(ratios[is_content])
    regions = [
        first + np.flatnonzero(is_core[first:end])
        for first, end in zip(*find_true_runs(is_content))
    ]
    max_length = max(lengths[r].sum() for r in regions)
    return [
        r for r in regions if len(r) > 1 or len(r) and lengths[r].sum() == max_length
    ]


def _find_content_ranges(
    core_indices: np.ndarray, lines: Sequence[Line], blocks: Sequence[Block]
) -> Iterator[tuple[int, int]]:
    """Yield the line range of each container of core lines, trimming non-content edge blocks."""
    core_tags = defaultdict(set)
    children = defaultdict(list)
    for i in core_indices:
        core_tags[_find_container(lines[i].block)].add(lines[i].block.tag)
    for block in blocks:
        children[block.parent].append(block)
        if block.tag == "article" and np.diff(
            np.searchsorted(core_indices, [block.first, block.end])
        ):
            yield block.first, block.end
    for container, tags in core_tags.items():
        tags = set() if container.tag in _PAGE_TAGS else tags
        non_content = [
            b for b in children[container] if not (_is_text_block(b) or b.tag in tags)
        ]
        first, end = container.first, container.end
        for child in non_content:
            first = child.end if child.first == first else first
        for child in reversed(non_content):
            end = child.first if child.end == end else end
        yield first, end


def _find_container(block: Block) -> Block:
    """Return the nearest enclosing element that is an article or a multi-line container."""
    while block.parent and block.tag != "article":
        if not _is_text_block(block) and block.end - block.first > 1:
            break
        block = block.parent
    return block


def _is_text_block(block: Block) -> bool:
    return (
        block.tag in _TEXT_BLOCK_TAGS
        or block.tag == "section"
        and block.parent.tag not in _PAGE_TAGS
    )


def _find_title_line(
    first: int, lines: Sequence[Line], has_core_weight: np.ndarray
) -> int:
    """Return the index of the top-ranked heading, scanning back from ``first`` until boilerplate."""
    best_index = first
    best_tag = lines[first].block.tag
    for i in range(first - 1, -1, -1):
        if not has_core_weight[i]:
            break
        if (tag := lines[i].block.tag) in HEADING_TAGS and (
            best_tag not in HEADING_TAGS or tag < best_tag
        ):
            best_index, best_tag = i, tag
    return best_index


def _overrides_priors(weights: np.ndarray, meets_threshold: np.ndarray) -> np.ndarray:
    """Flag runs of equal-weight lines in which any line's weighted ratio meets the threshold."""
    run_ids = np.cumsum(np.diff(weights, prepend=weights[0]) != 0)
    return np.bincount(run_ids, meets_threshold & (weights > 0))[run_ids] > 0
