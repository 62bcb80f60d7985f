"""Stage-by-stage and end-to-end tests for the corpus pipeline."""

import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from rollbook.llm.corpus import write_step
from rollbook.llm.tokens import load_tokenizer
from rollbook.llm.toxicity import toxicity_scores
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write input tables with no documents and every fourth doc_id from 100 labelled toxic."""
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 300)]
    tables = {
        "documents": documents(spark, []),
        "labels": table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": table(
            spark, [(1, generate_text(1000, 30))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_changes_only_its_target_rows(spark, folder):
    # The insult and the credential are fake test data.
    rows = [
        (i, generate_text(i, 40) + " Grawlix!" * (i % 4 == 0)) for i in range(100, 300)
    ]
    rows += [
        (20, generate_text(101, 40).replace(" ", "\t")),
        (21, f"{generate_text(21, 50)} {generate_text(1000, 30)}"),
    ]
    rows += [(22, "my password = k9Qz7Lm2Xv4T here"), *make_edge_case_rows()]
    docs_df, affected_ids = with_clashing_columns(documents(spark, rows)), {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, write_step(stage(spark, docs_df, folder))
        assert docs_df.columns == input_df.columns
        affected_ids[name] = [
            row.doc_id
            for row in input_df.exceptAll(docs_df).orderBy("doc_id").collect()
        ]
    assert affected_ids == {
        "toxicity": list(range(100, 300, 4)),
        "near_duplicates": [None, 2, 3, 4, 101],
        "decontamination": [21],
        "secrets": [22],
    }
    redacted = docs_df.where("doc_id = 22").first()
    assert (redacted.text, redacted.n_chars) == ("my password = [REDACTED] here", 29)
    packed_ids_df = (
        packing_stage(spark, docs_df, folder).where("start = 0").select("doc_id")
    )
    assert (
        packed_ids_df.orderBy("doc_id").collect()
        == docs_df.select("doc_id").orderBy("doc_id").collect()
    )


def reference_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_pipeline_matches_reference_on_sample_data(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    toxic_ids = {
        row.doc_id for row in toxicity_scores(spark, sample).where("rejected").collect()
    }
    texts = {
        doc_id: text
        for doc_id, text in zip(docs["doc_id"], docs["text"])
        if doc_id not in toxic_ids
    }
    simhashes, groups = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }, []
    for doc_id, simhash in simhashes.items():
        matched = [
            group
            for group in groups
            if any((simhash ^ simhashes[n]).bit_count() < 3 for n in group)
        ]
        groups = [group for group in groups if group not in matched] + [
            {doc_id}.union(*matched)
        ]
    items = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    benchmark_re = re.compile(
        "|".join(re.escape(" ".join(item.split())) for item in items)
    )
    clean_ids = [
        doc_id
        for doc_id in map(min, groups)
        if not benchmark_re.search(" ".join(texts[doc_id].split()))
    ]
    secret_re = re.compile(
        r"""((?i:password|token|api_?key) *[:=] *"?)[\w+/.=-]{6,}|AKIA\w{16}"""
    )
    redacted = {
        doc_id: secret_re.sub(r"\1[REDACTED]", texts[doc_id]) for doc_id in clean_ids
    }
    assert (
        toxic_ids
        and len(texts) > len(groups) > len(clean_ids)
        and redacted.items() - texts.items()
    )

    packed_tokens = defaultdict(list)
    tokenizer = load_tokenizer()
    for piece in sorted(corpus_pipeline.run(spark, sample).collect()):
        packed_tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert packed_tokens.keys() == redacted.keys()
    for doc_id, text in redacted.items():
        assert packed_tokens[doc_id] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ], doc_id


def test_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
