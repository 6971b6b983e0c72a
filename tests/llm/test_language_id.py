"""Test the spectrum kernel and ridge regression against their definitions, and held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support import sql_to_pandas, to_pandas
from tillworks.llm import queries
from tillworks.llm.language_id import (
    SpectrumKernel,
    fit_language_model,
    identify_languages,
)

KERNEL = SpectrumKernel()


def kernel_matrix(left: list[str], right: list[str]) -> np.ndarray:
    return KERNEL.between(
        *(KERNEL.signatures(pa.array(texts)) for texts in (left, right))
    )


def make_bilingual_rows(count: int) -> list[tuple]:
    """Simulate two languages with the same alphabet by reversing the text of odd-numbered ids."""
    return [(n, generate_text(n, 15)[:: -1 if n % 2 else 1]) for n in range(count)]


def create_labelled_df(spark, rows):
    lang = F.when(
        F.col("doc_id") < 900, F.when(F.col("doc_id") % 2 == 0, "on").otherwise("back")
    )
    return create_documents_df(spark, rows).withColumn("lang", lang)


def test_kernel_is_mean_cosine_similarity_of_ngram_sets():
    def cosine_similarity(n: int) -> float:
        a, b = (
            {text[start : start + n] for start in range(len(text) - n + 1)}
            for text in (" banana é ", " ananas ")
        )
        return len(a & b) / math.sqrt(len(a) * len(b))

    expected = sum(map(cosine_similarity, range(1, 5))) / 4
    assert kernel_matrix(["Banana,É"], ["ananas", "banana é"])[0] == pytest.approx(
        [expected, 1]
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = make_bilingual_rows(30)
    model = fit_language_model(create_labelled_df(spark, rows[:20]), ridge=0.1)
    train, test = ([text for _, text in split] for split in (rows[:20], rows[20:]))
    targets = np.array([[n % 2, 1 - n % 2] for n in range(20)])
    expected_scores = kernel_matrix(test, train) @ np.linalg.solve(
        kernel_matrix(train, train) + 0.1 * np.eye(20), targets
    )
    assert model.predict(pa.array(test))["score"] == pytest.approx(
        expected_scores.max(axis=1), abs=1e-3
    )


def test_handles_edge_case_rows_with_capped_training_sample(spark):
    rows = (
        make_bilingual_rows(200)
        + [(0, generate_text(0, 15)), (202, None), (204, "12 + 3 😀")]
        + make_edge_case_rows()
    )
    docs = create_labelled_df(spark, rows)
    model = fit_language_model(docs, rows_per_language=40, landmarks=40)
    predictions = identify_languages(docs, model).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [by_id[n].lang_pred for n in range(200)] == ["on", "back"] * 100
    assert {by_id[n][1:] for n in (202, 204, 900, 901, 902)} == {("und", 0.0)}
    assert by_id[903].lang_pred == "on" and by_id[905].lang_pred != "und"


@pytest.mark.parametrize("rows", [[], [(950, "no label")]])
def test_predicts_undetermined_without_training_data(spark, rows):
    docs = create_labelled_df(spark, rows)
    predictions_df = identify_languages(docs, fit_language_model(docs))
    assert predictions_df.collect() == [(950, "und", 0)] * len(rows)


def test_full_table_held_out_accuracy(spark, medium):
    predictions = to_pandas(queries.predicted_languages(spark, medium))
    assert list(predictions.held_out) == [
        zlib.crc32(str(n).encode()) % 4 == 2 for n in predictions.doc_id
    ]
    test_set = predictions[predictions.held_out].merge(
        sql_to_pandas("SELECT doc_id, lang FROM documents", medium)
    )
    assert (
        len(predictions) == 1000 and (test_set.lang_pred == test_set.lang).mean() > 0.98
    )
