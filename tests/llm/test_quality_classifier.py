"""Test the additive model on synthetic signals and the quality classifier on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support import roc_auc, sql_to_pandas, to_pandas
from tillworks.llm import queries
from tillworks.llm.additive_model import BoostingConfig, fit_additive_model
from tillworks.llm.quality_classifier import (
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from tillworks.llm.text_features import FEATURE_COLUMNS, describe_texts
from tillworks.runtime import create_summary_df


def labels(spark, rows):
    return create_summary_df(spark, rows, "doc_id bigint, quality int")


def test_additive_model_learns_nonlinear_boundary():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    is_positive = np.abs(features[:, 1]) < 0.4
    model = fit_additive_model(
        features[:3000], is_positive[:3000] * 1.0, BoostingConfig(pairs=0)
    )
    assert (
        (model.probabilities(features[3000:]) >= 0.5) == is_positive[3000:]
    ).mean() > 0.98
    assert max(model.terms, key=lambda term: np.ptp(term.table)).features == (1,)


def test_xor_requires_pairwise_interaction():
    features = np.random.default_rng(1).normal(size=(4000, 5))
    targets = ((features[:, 1] > 0) != (features[:, 3] > 0)) * 1.0
    main_effects_model, interaction_model = (
        fit_additive_model(features[:3000], targets[:3000], BoostingConfig(pairs=n))
        for n in (0, 1)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        roc_auc(targets[3000:], main_effects_model.probabilities(features[3000:])) < 0.6
    )
    assert (
        roc_auc(targets[3000:], interaction_model.probabilities(features[3000:])) > 0.95
    )


def test_extracts_features_from_short_and_empty_text():
    features = describe_texts(pa.array(["A b. ##\nA b. ##", ""]))
    assert list(features) == list(FEATURE_COLUMNS) and not any(
        values[1] for values in features.values()
    )
    ratios = {
        "symbol_share": 0.4,
        "capital_share": 0.2,
        "sentence_ends": 1 / 3,
        "distinct_words": 0.5,
    }
    expected = ratios | {
        "repeated_words": 1,
        "repeated_lines": 0.5,
        "mean_word_length": 10 / 6,
    }
    assert {name: features[name][0] for name in expected} == pytest.approx(expected)


def test_classifies_held_out_documents(spark, medium):
    scored = to_pandas(queries.quality_scores(spark, medium))
    assert list(scored.held_out) == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(sql_to_pandas("FROM labels", medium))
    assert (
        len(scored) == 1000 and (held_out.predicted == held_out.quality).mean() > 0.97
    )


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (n, generate_text(n, 60) if n % 2 else "### " * 60) for n in range(60)
    ] + make_edge_case_rows()
    label_rows = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 0),
        (5, 7),
    ]
    features_df = extract_document_features(create_documents_df(spark, rows))
    model = fit_quality_model(
        features_df, labels(spark, label_rows), max_training_rows=40
    )
    scored = to_pandas(score_quality(features_df, model)).set_index("doc_id")
    assert len(scored) == len(rows) and scored.score.between(0, 1).all()
    assert list(scored.predicted[range(60)]) == [0, 1] * 30
    assert scored.score[900] == scored.score[901]


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_score_defaults_to_half_without_labels(spark, rows):
    features_df = extract_document_features(create_documents_df(spark, rows))
    scored_df = score_quality(
        features_df, fit_quality_model(features_df, labels(spark, []))
    )
    assert scored_df.collect() == [(1, 0.5, 1)] * len(rows)
