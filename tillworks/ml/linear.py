"""Logistic and least-squares regression, fitted with Spark ML and scored as a column expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numeric import sum_columns, lookup_by_index, zero_if_null
from tillworks.ml.base import ClassWeight, Examples, Learner, Predictor, sigmoid


@dataclass(frozen=True)
class LinearModel(Predictor):
    """A fitted linear model with one coefficient per feature index.

    Coefficients for the numeric columns in ``numbers`` come first. The columns in ``slots`` hold
    the coefficient indices of the one-hot encoded features.
    """

    numbers: Sequence[str]
    slots: Sequence[str]
    coefficients: Sequence[float]
    intercept: float
    is_logistic: bool

    @classmethod
    def fit(cls, estimator: Estimator, examples: Examples) -> Self:
        layout = examples.layout
        model = examples.fit(estimator, values_per_row=len(layout.columns))
        coef_by_index = dict(
            zip(layout.slots, model.coefficients.toArray(), strict=True)
        )
        coefficients = [
            float(coef_by_index.get(index, 0))
            for index in range(max(coef_by_index) + 1)
        ]
        index_cols = list(layout.indicators)
        is_logistic = isinstance(estimator, LogisticRegression)
        return cls(
            layout.numbers, index_cols, coefficients, model.intercept, is_logistic
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        numeric_terms = zip(self.numbers, self.coefficients, strict=False)
        raw_score = self.intercept + sum_columns(
            F.col(name) * coef for name, coef in numeric_terms
        )
        raw_score += sum_columns(
            zero_if_null(lookup_by_index(self.coefficients, F.col(name)))
            for name in self.slots
        )
        return df.withColumn(
            output_col, sigmoid(raw_score) if self.is_logistic else raw_score
        )


@dataclass(frozen=True)
class LogisticLearner(Learner):
    """L2-regularised logistic regression.

    Minimises ``c`` times the total log loss plus half the sum of squared coefficients.
    """

    class_weight: ClassWeight = "none"
    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-6

    def _fit(self, examples: Examples) -> Predictor:
        examples = examples.weighted(self.class_weight)
        # Spark minimises the mean loss, so the penalty is divided by the total weight.
        total_weight = examples.rows.agg(F.sum("weight")).first()[0]
        estimator = LogisticRegression(
            regParam=1 / (self.c * total_weight),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        return LinearModel.fit(estimator, examples)


@dataclass(frozen=True)
class LeastSquaresLearner(Learner):
    """Linear regression using L-BFGS, which handles thousands of collinear one-hot features."""

    max_iterations: int = 300
    tolerance: float = 1e-7

    def _fit(self, examples: Examples) -> Predictor:
        estimator = LinearRegression(
            solver="l-bfgs", maxIter=self.max_iterations, tol=self.tolerance
        )
        return LinearModel.fit(estimator, examples)
