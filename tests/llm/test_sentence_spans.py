"""Test sentence-span deduplication against a brute-force scan of all spans."""

import random
import re

import pyarrow.parquet as pq
import pytest

from rollbook.llm.sentence_spans import (
    SpanConfig,
    remove_repeated_spans,
    sentence_span_dedup,
)
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

SENTENCE_PATTERN = re.compile(
    r"""(?=\S)(.*?(?:[.!?]["')\]]?(?=\s)|\S(?=\s*\n|\s*\Z)))(\s*)""", re.ASCII
)


def brute_force(rows, config):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        sentences, removed = list(SENTENCE_PATTERN.finditer(text)), set()
        for start in range(len(sentences)):
            for length in span_ends([match[1] for match in sentences[start:]], config):
                span = tuple(match[1] for match in sentences[start : start + length])
                if span in seen:
                    removed.update(range(start, start + length))
                seen.add(span)
        prefix = text[: sentences[0].start()] if sentences else text
        result[doc_id] = prefix + "".join(
            match[0] for i, match in enumerate(sentences) if i not in removed
        )
    return result


def span_ends(sentences, config):
    n_words = 0
    for n_sentences, sentence in enumerate(sentences, 1):
        prev_n_words = n_words
        n_words = n_words + len(sentence.encode().split())
        if (
            n_sentences < config.sentences
            and prev_n_words < config.long_words <= n_words
        ):
            yield n_sentences
        if n_sentences >= config.sentences and n_words >= config.min_words:
            yield n_sentences
            return


@pytest.mark.parametrize("rule", [SpanConfig(), SpanConfig(2, 1, 9)])
def test_remove_repeated_spans_matches_brute_force(spark, rule):
    rng = random.Random(1)
    pool = [
        generate_text(seed, n_words) for seed, n_words in enumerate([1, 2, 7, 12, 40])
    ] + ['"So!"', "a\n"]
    rows = [
        (
            doc_id,
            "".join(
                rng.choice([" ", "  ", "\n"]) + part for part in rng.choices(pool, k=6)
            ),
        )
        for doc_id in range(120)
    ]
    result = remove_repeated_spans(documents(spark, rows), rule).collect()
    assert {row.doc_id: row.text for row in result} == brute_force(rows, rule)
    assert all(row.n_bytes - row.n_removed == len(row.text.encode()) for row in result)


def test_matches_brute_force_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.001"
    columns = pq.read_table(sample_dir / "documents.parquet").to_pydict()
    result = sentence_span_dedup(spark, str(sample_dir)).collect()
    expected = brute_force(zip(columns["doc_id"], columns["text"]), SpanConfig())
    assert {row.doc_id: row.text for row in result} == expected
    assert any(row.n_spans for row in result)


def test_removes_only_later_occurrences(spark):
    rows = [
        (2, "New. A b. C d!\nE f? End."),
        (1, "A b. C d! E f? Old."),
        (3, "A b. C d! Other."),
    ]
    result = remove_repeated_spans(
        documents(spark, rows), SpanConfig(min_words=6)
    ).collect()
    assert sorted((row.doc_id, row.text, row.spans) for row in result) == [
        (1, "A b. C d! E f? Old.", []),
        (2, "New. End.", [(5, 20)]),
        (3, "A b. C d! Other.", []),
    ]


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (None, generate_text(4, 80))]
    result = remove_repeated_spans(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert len(result) == len(rows)
    assert [(row.doc_id, row.text) for row in result if row.n_removed] == [(None, "")]
    assert [row.text for row in result if row.doc_id == 1] == [""]


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
