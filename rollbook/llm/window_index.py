"""SimHash fingerprints and blocking keys for word windows sized to match benchmark items.

Two fingerprints within Hamming distance r agree on at least one of r + 1 blocks (Manku, Jain and
Das Sarma, 2007), so each block yields a blocking key. Only aligned windows are compared: they must
have the same size and word prefix, both of which are part of every key. This costs little recall,
since a match retains most of an item's shingles and therefore most prefixes. In return, chance key
collisions stay rare regardless of the benchmark's size.

A segment's window starts at the prefix with the minimum hash in its first quarter (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Identical segments therefore have identical windows, and
adjacent segments tend to share one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np

from rollbook.llm.arrays import (
    GOLDEN_RATIO_64,
    range_coverage_mask,
    group_bounds,
    mix64,
    window_hashes,
)
from rollbook.llm.bit_slices import to_bits, from_bits

PREFIX_WORDS = 3

# Tolerance for floating-point error when comparing sums of weights.
ROUNDING_TOLERANCE = 1e-9

# Longer windows use bigrams as SimHash features, because common words would otherwise dominate.
_MAX_WORD_VOTES = 64

_WORDS_PER_BATCH = 1 << 14
_POSITION_MASK = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for deciding whether a document contains a benchmark item.

    A document is a candidate if one of its windows is within Hamming distance ``radius`` of one of
    the item's, or if it has enough signature shingles (see ``select_signature_shingles``). It is a
    match if the shingles it contains account for at least ``min_similarity`` of the item's weight.
    """

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not (
            0 <= self.radius < 64
            and self.shingle_words > 0
            and 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"No document could be judged by {self}")


class WordHashes:
    """Concatenated word hashes of a batch of texts, used to select and fingerprint windows."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self._ranks: dict[int, np.ndarray] = {}

    def windows(
        self, span: int, start_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window starts and prefix keys for the selected segments of ``span`` words.

        ``start_mask`` indicates, for each word, whether a segment starts there.
        """
        size = window_size(span)
        ranks = self._ranked(min(size, PREFIX_WORDS))
        n_compared = 1
        while n_compared <= span - size:
            step = min(n_compared, span - size + 1 - n_compared)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            n_compared = n_compared + step
        selected = ranks[: len(start_mask)][start_mask[: len(ranks)]]
        selected = selected[np.diff(selected, prepend=~selected[:1]) != 0]
        return (selected & _POSITION_MASK).astype(np.int64), mix64(
            selected & ~_POSITION_MASK | np.uint64(span)
        )

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return the SimHash of each window of ``size`` words. ``starts`` must be ascending."""
        simhashes = np.empty(len(starts), np.uint64)
        if len(starts):
            for first, end in pairwise(group_bounds(starts // _WORDS_PER_BATCH)):
                word_hashes = self.hashes[starts[first] : starts[end - 1] + size]
                simhashes[first:end] = _compute_window_fingerprints(
                    word_hashes, starts[first:end] - starts[first], size
                )
        return simhashes

    def _ranked(self, width: int) -> np.ndarray:
        """Return the hash of each prefix, with its position packed into the low bits."""
        if width not in self._ranks:
            prefix_hashes = mix64(window_hashes(self.hashes, width))
            self._ranks[width] = prefix_hashes & ~_POSITION_MASK | np.arange(
                len(prefix_hashes), dtype=np.uint64
            )
        return self._ranks[width]


def window_size(span: int) -> int:
    """Return the window size in words that fits a segment from any start in its first quarter."""
    return span - max(span // 4 - 1, 0)


def compute_blocking_keys(
    prefix_keys: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return a row of blocking keys per window. Aligned windows within ``radius`` share a key."""
    block_bounds = [64 * block // (radius + 1) for block in range(radius + 2)]
    masks = np.array(
        [(1 << end) - (1 << start) for start, end in pairwise(block_bounds)], np.uint64
    )
    return mix64(
        mix64(fingerprints[:, None] & masks)
        + prefix_keys[:, None]
        + masks * GOLDEN_RATIO_64
    )


def iter_item_segments(
    weights: np.ndarray, shingle_words: int, min_similarity: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each span at which an item is indexed, with a mask of the segments that get a window.

    ``weights`` holds the normalized weight of each shingle of ``shingle_words`` words, in text
    order. The first span is roughly the length of the shortest run with weight ``min_similarity``,
    and the second that of the shortest run with half that weight. A match made of one or two
    contiguous runs therefore contains a full segment. Segments whose weight is too low to be the
    maximum in such a run, such as template boilerplate, are skipped.
    """
    cum_weights = np.append(0, np.cumsum(weights))
    for target_weight in (
        min_similarity - ROUNDING_TOLERANCE,
        min_similarity / 2 - ROUNDING_TOLERANCE,
    ):
        ends = np.searchsorted(cum_weights, cum_weights[:-1] + target_weight)
        is_minimal = np.diff(ends, append=len(cum_weights)) > 0
        lengths = (ends - np.arange(len(ends)))[is_minimal]
        span = max(
            _round_down_span(int(lengths.min()) + shingle_words - 1), shingle_words
        )
        n_shingles = span - shingle_words + 1
        min_segment_weight = target_weight / ceil(lengths.max() / n_shingles)
        yield span, cum_weights[n_shingles:] - cum_weights[
            :-n_shingles
        ] >= min_segment_weight


def select_signature_shingles(
    weights: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of an item's highest-weight shingles and the evidence score of each.

    A match is missing at most ``1 - min_similarity`` of the item's weight, so it must contain any
    signature weight in excess of that (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
    Scores are scaled so that this excess equals 1. Enough shingles are selected to make the excess
    a quarter of a match's weight, which one or two common phrases do not reach.
    """
    order = np.argsort(-weights, kind="stable")
    fractions = weights[order] / weights.sum()
    max_missing = 1 - min_similarity + 2 * ROUNDING_TOLERANCE
    count = np.searchsorted(np.cumsum(fractions), max_missing + min_similarity / 4) + 1
    return order[:count], fractions[:count] / max(
        fractions[:count].sum() - max_missing, ROUNDING_TOLERANCE
    )


def weighted_containment(
    shingles: np.ndarray, weights: np.ndarray, doc_shingles: np.ndarray
) -> float:
    """Return the weighted fraction of ``shingles`` in ``doc_shingles``, which must be sorted."""
    if not len(doc_shingles):
        return 0.0
    is_present = (
        doc_shingles.take(np.searchsorted(doc_shingles, shingles), mode="clip")
        == shingles
    )
    return float(weights[is_present].sum() / weights.sum())


def _round_down_span(n_words: int) -> int:
    """Round a length down to its two most significant bits to limit the number of distinct spans."""
    shift = max(n_words.bit_length() - 2, 0)
    return n_words >> shift << shift


def _compute_window_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Compute each window's SimHash from differences of prefix sums, where overflows cancel out."""
    if size > _MAX_WORD_VOTES:
        hashes = mix64(window_hashes(hashes, 2))
        size = size - 1
    covered_indices = np.flatnonzero(
        range_coverage_mask(starts, starts + size, len(hashes))
    )
    count_dtype = np.min_scalar_type(size)
    offsets = np.searchsorted(covered_indices, starts)
    bits = to_bits(np.append(np.uint64(0), hashes[covered_indices])).astype(
        count_dtype, copy=False
    )
    prefix_sums = bits.view(np.uint64).cumsum(axis=0)
    return from_bits(
        (prefix_sums[offsets + size] - prefix_sums[offsets]).view(count_dtype)
        > size // 2
    )
