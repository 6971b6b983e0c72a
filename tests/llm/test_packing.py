"""Test that sequence packing preserves every document's tokens and adds little padding."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support import sql_to_pandas
from tillworks.llm import packing_plan, queries
from tillworks.llm.packing import PackingConfig, assemble_sequences, pack_documents


def token_ids(texts, config: PackingConfig = PackingConfig()) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], config.tokenizer)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def compute_padding_ratio(pieces, window: int) -> float:
    """Return the padding ratio, asserting that sequence ids and piece offsets are contiguous."""
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id] and piece.length > 0
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= window
    )
    return 1 - seq_lengths.total() / (len(seq_lengths) * window)


def test_solve_repeats_satisfies_nnls_optimality_conditions():
    combinations = np.array(list(packing_plan._integer_partitions(24, 3, 24)))
    counts = np.append(0, np.random.default_rng(0).integers(0, 1000, 24))
    assert len(combinations) == 61 and set(combinations.sum(axis=1)) == {24}
    solution = packing_plan.solve_repeats(combinations, counts)
    repeats = np.array([solution.get(n, 0) for n in range(len(combinations))])
    packing_matrix = np.array([np.bincount(row, minlength=25) for row in combinations])
    neg_gradient = packing_matrix @ (
        np.arange(25) ** 2 * (counts - repeats @ packing_matrix)
    )
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.1
        and np.abs(neg_gradient[repeats > 0]).max() < 0.1
    )


def test_least_squares_finds_optimal_packing_where_greedy_fails():
    patterns = packing_plan.plan_patterns(
        {4: 600, 3: 1200}, window=10, depth=3, bins=10
    )
    assert patterns == [packing_plan.PackingPattern(((4, 1), (3, 2)), 600)]


def test_plan_for_trillions_of_tokens_assigns_each_piece_once():
    histogram = {
        n: int(1e9 * np.exp(-(np.log(n / 700) ** 2))) + n % 7 for n in range(1, 4097)
    }
    patterns = packing_plan.plan_patterns(histogram, 4096, 3, 128)
    assigned = Counter()
    for pattern in patterns:
        for length, num_pieces in pattern.runs:
            assigned[length] += num_pieces * pattern.repeats
    assert (
        assigned == Counter(histogram)
        and max(pattern.tokens for pattern in patterns) <= 4096
    )
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(patterns) < 20_000 and total_tokens > 0.98 * 4096 * sum(
        pattern.repeats for pattern in patterns
    )


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_assembled_sequences(spark, tokenizer):
    rows = list(
        enumerate(
            [text for _, text in make_edge_case_rows()]
            + [generate_text(n, n) for n in range(90)]
        )
    )
    config = PackingConfig(tokenizer=tokenizer, window=250, bins=32)
    pieces_df = pack_documents(create_documents_df(spark, rows), config)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(pieces_df).collect()
    }
    restored = defaultdict(list)
    pieces = pieces_df.orderBy("doc_id", "start").collect()
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert list(restored.values()) == token_ids((text for _, text in rows), config)
    assert compute_padding_ratio(pieces, 250) < 0.01


@pytest.mark.parametrize(("max_padding", "sequences"), [(0.02, 60), (1, 100)])
def test_splits_unpackable_duplicate_rows_only_to_meet_max_padding(
    spark, max_padding, sequences
):
    docs = create_documents_df(spark, [(None, "a " * 59), (1, "a " * 59)] * 50)
    pieces = pack_documents(
        docs, PackingConfig(window=100, bins=20, max_padding=max_padding)
    ).collect()
    assert compute_padding_ratio(pieces, 100) == pytest.approx(1 - 60 / sequences)
    assert sum(piece.length for piece in pieces) == 6000


def test_empty_input(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []


def test_full_table_packs_all_tokens_with_low_padding(spark, medium):
    docs = sql_to_pandas("FROM documents", medium)
    pieces = queries.packed_pieces(spark, medium).collect()
    tokens_by_doc = dict(zip(docs.doc_id, token_ids(docs.text), strict=True))
    packed_counts = Counter()
    for piece in sorted(pieces):
        tokens = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert compute_padding_ratio(pieces, 4096) < 0.015
