"""Tests for learners, encoders and the model store, using synthetic data with a known signal."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from tests.support import to_pandas
from tillworks.ml.base import Constant, Examples, Learner, Predictor
from tillworks.ml.encoding import FeatureEncoder
from tillworks.ml.layout import Layout
from tillworks.ml.linear import LogisticLearner
from tillworks.ml.trees import Forest
from tillworks.runtime import checkpoint, create_summary_df


@dataclass(frozen=True)
class FailingLearner(Learner, Predictor):
    """Test stub that raises RuntimeError on fit, score and save."""

    def _fit(self, examples):
        raise RuntimeError("no luck")

    def score(self, df, output):
        raise RuntimeError("no luck")

    def save(self, spark, folder):
        raise RuntimeError("no luck")


@pytest.fixture(scope="module")
def rows(spark):
    """Labelled data where class 1 is far from the origin or has a large x; shop "b" raises its odds."""
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(2, 1200))
    shop = rng.choice(["a", "b", "c", None], 1200)
    label = x * x + y * y + 2 * x + 2 * (shop == "b") > 2
    values = zip(range(1200), x, y, shop, label.astype(int), strict=True)
    schema = "id bigint, x double, y double, shop string, label int"
    return checkpoint(create_summary_df(spark, values, schema).repartition(1))


def test_single_class_training_data_yields_constant_predictor(rows):
    examples = Examples.of(rows.where("label = 1"), Layout(["x"]), "id")
    assert Forest().fit(examples) == LogisticLearner().fit(examples) == Constant(1.0)


def test_encoder_imputes_nulls_and_sets_no_slot_for_unseen_categories(spark):
    schema = "x double, same double, shop string, tier string"
    train_rows = [
        (1, 0.1, "b", "z"),
        (2, 0.1, "c", "y"),
        (6, 0.1, "c", None),
        (None, None, "b", "y"),
    ]
    encoder = FeatureEncoder.fit(
        create_summary_df(spark, train_rows, schema),
        ["x", "same"],
        ["shop"],
        ["tier"],
        fill="median",
    )
    test_df = create_summary_df(
        spark, [(None, 0.1, None, None), (2.75, None, "a", "y")], schema
    )
    encoded_pdf = to_pandas(encoder.transform(test_df)).sort_values("x_z")
    assert list(encoded_pdf.x_z) == pytest.approx([-0.75 / np.std([1, 2, 6, 2]), 0])
    assert list(encoded_pdf.same_z) == [0, 0]
    assert list(encoded_pdf.tier_z) == pytest.approx(
        (np.array([2, 0]) - 0.75) / np.std([1, 0, 2, 0])
    )
    assert encoded_pdf.shop_slot.iloc[0] == 3 and pd.isna(encoded_pdf.shop_slot.iloc[1])
    assert encoder.slot_names([4, 0]) == ["shop=c", "x"]
