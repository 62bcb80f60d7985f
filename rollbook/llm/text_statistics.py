"""Surface-level text statistics: word, character and repetition counts."""

import string

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import (
    GOLDEN_RATIO_64,
    range_coverage_mask,
    segment_sums,
    find_true_runs,
    window_hashes,
)
from rollbook.llm.texts import TextBuffer, make_byte_class

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Characters counted by each statistic, matched on their leading UTF-8 byte.
_COUNTED_BYTE_CLASSES = {
    "word_chars": make_byte_class(
        bytes(range(256)).translate(
            None, string.whitespace.encode() + _CONTINUATION_BYTES
        )
    ),
    "n_symbols": make_byte_class(b"#*$%&|<>"),
    "n_capitals": make_byte_class(string.ascii_uppercase.encode()),
    "n_digits": make_byte_class(string.digits.encode()),
    "n_punctuation": make_byte_class(b".,:;!?"),
}
_REPEAT_NGRAM_SIZE = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_dup_line_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)


def compute_text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. Words and lines are compared by 64-bit hash.

    A duplicate line is a non-blank line equal to an earlier line in the same text. A word counts as
    repeated if it is in any occurrence, including the first, of a trigram that repeats in its text.
    """
    texts = TextBuffer(column)
    starts, ends = texts.words()
    counts = {
        name: texts.count(byte_class)
        for name, byte_class in _COUNTED_BYTE_CLASSES.items()
    }
    counts["n_words"] = np.diff(texts.bounds(starts))
    counts["n_repeat_words"] = _count_repeated_words(texts, starts, ends)
    counts["n_dup_lines"], counts["n_dup_line_words"] = _count_duplicate_lines(
        texts, starts
    )
    return {name: counts[name] for name in STATISTICS}


def _count_repeated_words(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    bounds = texts.bounds(starts)
    text_indices = np.repeat(np.arange(len(texts.each)), np.diff(bounds))
    ngram_hashes = window_hashes(texts.hashes(starts, ends), _REPEAT_NGRAM_SIZE)
    ngram_starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[_REPEAT_NGRAM_SIZE - 1 :]
    )
    keys = _salt_hashes_by_text(ngram_hashes[ngram_starts], text_indices[ngram_starts])
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = ngram_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return segment_sums(
        range_coverage_mask(
            repeat_starts, repeat_starts + _REPEAT_NGRAM_SIZE, len(starts)
        ),
        bounds,
    )


def _count_duplicate_lines(
    texts: TextBuffer, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = find_true_runs(texts.bytes != ord("\n"))
    word_counts = np.searchsorted(word_starts, ends) - np.searchsorted(
        word_starts, starts
    )
    keys = _salt_hashes_by_text(texts.hashes(starts, ends), texts.owners(starts))
    word_counts[np.unique(keys, return_index=True)[1]] = 0
    bounds = texts.bounds(starts)
    return segment_sums(word_counts > 0, bounds), segment_sums(word_counts, bounds)


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO_64
