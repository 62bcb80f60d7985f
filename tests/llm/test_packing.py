"""Sequence packing tests that reconstruct each document's token ids from the packed output."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers.normalizers import Lowercase

from rollbook.llm.packing import (
    PackingConfig,
    pack_documents,
    packed_pieces,
    assemble_sequences,
    plan_streams_and_tasks,
)
from rollbook.llm.sum_of_squares import SumOfSquaresPacker, Piece
from rollbook.llm.tokens import Encoder, load_tokenizer
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def encode_token_ids(tokenizer, text, suffix_ids=(1,)):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


_EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\x1c\x85\xa0 　'sa1.,é漢😀", "  ", "'ll", "\n\n", "<|endoftext|>"]
)


@settings(deadline=None)
@example(["ends in\n\n", "next"])
@given(
    st.lists(
        st.lists(_EDGE_CASE_FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.encode(pa.array(texts)) == [
        encode_token_ids(tokenizer, text, ()) for text in texts
    ]


def test_special_tokens_are_recognized_unless_encoded_as_text(tokenizer, encoder):
    texts = pa.array(["a <|endoftext|> b"])
    literal_tokenizer = load_tokenizer()
    literal_tokenizer.encode_special_tokens = True
    assert np.frombuffer(*encoder.encode(texts), "<u4").tolist() == [
        64,
        220,
        50256,
        275,
    ]
    assert Encoder(tokenizer.to_str(), True).encode(texts) == [
        encode_token_ids(literal_tokenizer, str(texts[0]), ())
    ]


def test_full_word_cache_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr("rollbook.llm.tokens._CACHED_BYTES", 2000)
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert encoder.encode(pa.array([text, ""])) == [
            encode_token_ids(tokenizer, text, ()),
            b"",
        ]


def test_tokenizer_with_normalizer_uses_full_text_encoding():
    uncased_tokenizer = load_tokenizer()
    uncased_tokenizer.normalizer = Lowercase()
    assert Encoder(uncased_tokenizer.to_str()).encode(pa.array(["A B"])) == [
        encode_token_ids(uncased_tokenizer, "a b", ())
    ]


@pytest.mark.parametrize("max_open", [1000, 3])
def test_each_placement_minimises_the_sum_of_squares(max_open):
    rng = random.Random(1)
    packer = SumOfSquaresPacker(20, max_open)

    def cost(level, size):
        counts = Counter(dict(enumerate(packer.levels.tolist())))
        counts.update({level: -1, level + size: 1})
        return sum(counts[i] ** 2 for i in range(1, 20))

    for doc_id in range(500):
        size = rng.randint(1, 20)
        open_levels = np.flatnonzero(packer.levels).tolist()
        new_window = [0] * (size == 20 or int(packer.levels.sum()) < max_open)
        candidates = (
            new_window + [level for level in open_levels if level + size <= 20]
            or open_levels
        )
        assert packer.best_level(size) == min(
            candidates, key=lambda x: (cost(x, size), -x)
        )
        list(packer.add(Piece(doc_id, 0, size, np.zeros(size))))


def test_packer_limits_open_windows_and_emits_full_ones_when_pieces_do_not_fit():
    packer = SumOfSquaresPacker(100, 5)
    token_counts = Counter()
    for doc_id in range(300):
        for window in packer.add(Piece(doc_id, 0, 51, np.arange(51))):
            assert sum(len(piece.ids) for piece in window) == 100
            token_counts.update(
                (piece.doc_id, token) for piece in window for token in piece.ids
            )
        assert packer.levels.sum() <= 5
    for window in packer.flush(0):
        token_counts.update(
            (piece.doc_id, token) for piece in window for token in piece.ids
        )
    assert token_counts == Counter(
        (doc_id, token) for doc_id in range(300) for token in range(51)
    )


def test_stream_and_task_counts_scale_with_corpus_size():
    assert plan_streams_and_tasks(1000, 200, PackingConfig()) == (1, 1)
    assert plan_streams_and_tasks(100 << 40, 200, PackingConfig()) == (
        100 << 16,
        100 << 10,
    )


def test_sample_data_is_packed_losslessly_with_little_padding(
    spark, data_dir, tokenizer
):
    sample_dir = data_dir / "sf0.001"
    docs = pq.read_table(sample_dir / "documents.parquet").to_pydict()
    ids = {
        doc_id: encode_token_ids(tokenizer, text)
        for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    pieces = packed_pieces(spark, str(sample_dir)).collect()
    doc_lengths = Counter()
    seq_lengths = Counter()
    for row in sorted(pieces):
        assert (row.start, row.doc_tokens) == (
            doc_lengths[row.doc_id],
            len(ids[row.doc_id]) // 4,
        )
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][4 * row.start :][: 4 * row.length]
        )
        doc_lengths[row.doc_id] += row.length
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert doc_lengths == {doc_id: len(encoded) // 4 for doc_id, encoded in ids.items()}
    assert (
        max(seq_lengths.values()) == 2048
        and len(seq_lengths) <= doc_lengths.total() // 2048 + 2
    )


def test_packing_is_independent_of_input_order_and_partitioning(spark, configure):
    rows = [(doc_id, generate_text(doc_id, doc_id % 30)) for doc_id in range(90)]
    config = PackingConfig(capacity=64, stream_bytes=3000)
    pieces_df = pack_documents(documents(spark, rows), rule=config)
    configure({"spark.sql.shuffle.partitions": 2})
    repacked = pack_documents(
        documents(spark, rows[::-1]).repartition(5), rule=config
    ).collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    for row in repacked:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.ids[4 * row.offset :].startswith(row.ids)
            and row.offset in sequence.offsets
        )
        assert len(sequence.ids) == 4 * row.padded_length


def test_edge_case_rows(spark, tokenizer):
    actual = defaultdict(int)
    expected = defaultdict(int)
    pieces_df = pack_documents(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    for row in pieces_df.collect():
        actual[row.doc_id] += len(row.ids)
    for doc_id, text, *_ in make_edge_case_rows():
        expected[doc_id] += len(encode_token_ids(tokenizer, text))
    assert actual == expected
    sequences = assemble_sequences(with_clashing_columns(pieces_df)).collect()
    assert sum(
        np.count_nonzero(np.frombuffer(row.ids, "<u4")) for row in sequences
    ) * 4 == sum(expected.values())


def test_power_of_two_length_sequence_is_not_padded(spark):
    pieces = pack_documents(documents(spark, [(1, None), (2, "")])).collect()
    assert [row.padded_length for row in pieces] == [2, 2]


def test_empty_table(spark):
    pieces_df = pack_documents(documents(spark, []))
    assert pieces_df.collect() == assemble_sequences(pieces_df).collect() == []
