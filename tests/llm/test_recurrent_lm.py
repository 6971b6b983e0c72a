"""Test the GRU against a reference implementation and document scores against unigram counts."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, connect_duckdb, to_pandas
from tillworks.llm import gru, queries, queries_sql
from tillworks.llm.batches import lengths_to_offsets, unpack_binary
from tillworks.llm.lexicon import build_lexicon, count_tokens
from tillworks.llm.recurrent_lm import RecurrentModelConfig, score_documents

TOKEN_COUNTS = np.array([5.0, 40, 20, 9, 4, 3, 2, 1, 1])
NETWORK = gru.Network.for_counts(TOKEN_COUNTS, classes=3, embedding=3, hidden=4)
PARAM_VECTOR = np.random.default_rng(0).normal(
    0, 0.7, len(NETWORK.initial_vector(TOKEN_COUNTS))
)
BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def token_by_token(ids: list[int]) -> float:
    weights, state, log_likelihood = (
        NETWORK.weights(PARAM_VECTOR),
        np.zeros(NETWORK.hidden),
        0.0,
    )
    for previous, token in zip([gru.END, *ids], ids, strict=False):
        input_proj = np.split(weights.inputs @ [*weights.embeddings[previous], 1], 3)
        hidden_proj = np.split(weights.recurrent @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[n] - hidden_proj[n])) for n in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_scores, token_scores = (
            np.exp(matrix @ [*state, 1]) for matrix in weights[-2:]
        )
        token_class = NETWORK.class_of[token]
        log_likelihood += math.log(class_scores[token_class] / class_scores.sum())
        log_likelihood += math.log(
            token_scores[token] / token_scores[NETWORK.class_of == token_class].sum()
        )
    return log_likelihood


def test_hidden_state_persists_across_windows_and_resets_between_documents(monkeypatch):
    monkeypatch.setattr(gru, "_TOKENS_PER_SOFTMAX", 7)
    texts = [
        [*random.Random(n).choices(range(1, 9), k=n), gru.END]
        for n in (3, 0, 60, 11, 3)
    ]
    actual = NETWORK.log_likelihoods(
        PARAM_VECTOR, np.concatenate(texts), lengths_to_offsets(list(map(len, texts)))
    )
    assert actual == pytest.approx(list(map(token_by_token, texts)), rel=1e-6)


def test_gradient_matches_finite_differences():
    batch = np.array([[3, 1, 0, 8, 2, 0], [5, 5, 7, 1, 4, 0]])

    def loss(params: np.ndarray) -> float:
        return -NETWORK.log_likelihoods(
            params, batch.ravel(), np.array([0, 3, 6, 12])
        ).sum()

    gradient, _ = NETWORK.gradient(
        PARAM_VECTOR, np.roll(batch, 1).T, batch.T, np.zeros((NETWORK.hidden, 2))
    )
    perturbations = 1e-5 * np.eye(len(PARAM_VECTOR))
    assert gradient == pytest.approx(
        [
            (loss(PARAM_VECTOR + delta) - loss(PARAM_VECTOR - delta)) / 2e-5
            for delta in perturbations
        ],
        abs=1e-6,
    )


def test_word_shape_probability_is_split_among_seen_words_and_one_unseen_word(spark):
    lexicon = build_lexicon(
        count_tokens(create_documents_df(spark, [(1, "of of of of tart tart text")])), 1
    )
    encoded = lexicon.encode(pa.array(["tart", "text", "toast", "of"]))
    assert len(set(unpack_binary(encoded["ids"], "<u2")[0][[0, 2, 4]])) == 1
    assert 10 ** encoded["shaped_log"] == pytest.approx([3 / 6, 2 / 6, 1 / 6, 1])


def test_learns_word_order(spark):
    phrases = [generate_text(n, 6) for n in range(12)]
    rows = [(n, " ".join(random.Random(n).choices(phrases, k=20))) for n in range(400)]
    shuffled_text = " ".join(random.Random(0).sample(rows[0][1].split(), 120))
    docs_df = create_documents_df(spark, [*rows, (-1, shuffled_text)])
    scored = to_pandas(
        score_documents(docs_df, F.col("doc_id") <= 0, RecurrentModelConfig(turns=2))
    )
    original, shuffled = (scored.set_index("doc_id").loc[n] for n in (0, -1))
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score < 2 * original.score


def test_edge_case_counts_are_exact_with_broadcast_or_joined_vocabulary(spark):
    rows = make_edge_case_rows() + [(1, "Unseen WORDS and the")]
    base_config = RecurrentModelConfig(vocabulary=6, turns=1)
    tokenized_docs = [
        (doc_id, [*tokenize_lowercase(text), ""]) for doc_id, text in rows
    ]
    counts = Counter(
        token for doc_id, tokens in tokenized_docs if doc_id != 1 for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokenized_docs:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            )
        )
    scores = []
    for config in (base_config, replace(base_config, common_words=20)):
        scored_df = score_documents(
            create_documents_df(spark, rows), F.col("doc_id") == 1, config
        )
        assert_same_rows(scored_df.select(BASE_COLUMNS).collect(), expected)
        scores.append(sorted(to_pandas(scored_df).score))
    assert scores[0] == pytest.approx(scores[1], rel=1e-5) and max(scores[0]) < 0


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_handles_empty_training_set(spark, rows):
    scored_df = score_documents(
        create_documents_df(spark, rows), F.lit(True), RecurrentModelConfig(turns=1)
    )
    actual = scored_df.where("score < 0").select(BASE_COLUMNS).collect()
    assert actual == [(1, 3, 0, 0, 0.0)] * len(rows)


def test_unigram_baseline_matches_sql_and_model_beats_it_on_held_out_documents(
    spark, medium
):
    scored_df = queries.text_likelihoods(spark, medium)
    folds = [(n, zlib.crc32(str(n).encode()) % 7 == 2) for n in range(1000)]
    with connect_duckdb(medium) as connection:
        connection.register(
            "folds", pd.DataFrame(folds, columns=["doc_id", "held_out"])
        )
        expected = connection.sql(queries_sql.UNIGRAM_SCORES).fetchall()
    assert_same_rows(scored_df.select(BASE_COLUMNS).collect(), expected)
    held_out = to_pandas(scored_df.where("held_out"))
    assert (held_out.score > held_out.base_score).mean() > 0.95
