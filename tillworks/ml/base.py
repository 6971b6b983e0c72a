"""Shared ML abstractions: a learner fits training examples and returns a predictor for scoring."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal, Self

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.ml import weights
from tillworks.ml.layout import FEATURES_COL, Layout
from tillworks.runtime import checkpoint, map_concurrently
from tillworks.sources import files

_MIN_ROWS_PER_TASK = 1_500
_MAX_ROWS_PER_TASK = 2_000_000
# Below this many values per task, scheduling overhead outweighs the computation.
_MIN_VALUES_PER_TASK = 500_000

ClassWeight = Literal["none", "balanced", "positives"]


@dataclass(frozen=True)
class Examples:
    """Training set whose ``rows`` have ``id``, ``label``, ``weight`` and the ``layout`` columns."""

    rows: DataFrame
    layout: Layout
    count: int
    label_sum: float
    label_range: tuple[float | None, float | None]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        layout: Layout,
        id_col: Column | str,
        label: str = "label",
        weight: Column | None = None,
    ) -> Self:
        """Build a training set, sorted and checkpointed in partitions sized for iterative fitting.

        The fixed order makes floating-point sums reproducible, and the checkpoint protects against
        executor loss.
        """
        train_df = df.select(
            (F.col(id_col) if isinstance(id_col, str) else id_col).alias("id"),
            F.col(label).cast("double").alias("label"),
            (F.lit(1.0) if weight is None else weight).alias("weight"),
            *layout.columns,
        )
        count, label_sum, *label_range = train_df.agg(
            F.count("*"), F.sum("label"), F.min("label"), F.max("label")
        ).first()
        return cls(
            _repartition_and_checkpoint(train_df, count),
            layout,
            count,
            label_sum or 0.0,
            tuple(label_range),
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def class_sizes(self) -> weights.ClassCounts:
        return {0: self.count - round(self.label_sum), 1: round(self.label_sum)}

    def seeing(self, layout: Layout) -> Self:
        """Return a copy restricted to the features in ``layout``."""
        return replace(self, layout=layout)

    @property
    def constant(self) -> "Constant | None":
        """A constant predictor if there are fewer than two distinct labels, otherwise None."""
        min_label, max_label = self.label_range
        return Constant(min_label) if min_label == max_label else None

    def class_weights(self, class_weight: ClassWeight) -> tuple[float, float]:
        """Return the class weights for labels 0 and 1. Both classes must be present."""
        num_negative, num_positive = self.class_sizes.values()
        if class_weight == "balanced":
            return self.count / (2 * num_negative), self.count / (2 * num_positive)
        return 1.0, num_negative / num_positive if class_weight == "positives" else 1.0

    def weighted(self, class_weight: ClassWeight) -> Self:
        """Return a copy with the sample weights multiplied by the class weights."""
        neg_weight, pos_weight = self.class_weights(class_weight)
        weight = F.col("weight") * F.when(F.col("label") == 1, pos_weight).otherwise(
            neg_weight
        )
        return replace(self, rows=self.rows.withColumn("weight", weight))

    def merged(self) -> Self:
        """Deduplicate examples by label and features, summing their weights."""
        grouped = self.rows.groupBy("label", *self.layout.columns)
        deduplicated_df = grouped.agg(
            F.min("id").alias("id"), F.sum("weight").alias("weight")
        )
        return self.of(deduplicated_df, self.layout, "id", weight=F.col("weight"))

    def for_passes(self, values_per_row: int) -> DataFrame:
        """Coalesce the rows to limit task scheduling overhead in each training iteration."""
        return self.rows.coalesce(
            self.count * values_per_row // _MIN_VALUES_PER_TASK + 1
        )

    def fit(self, estimator: Estimator, values_per_row: int) -> Model:
        """Fit a Spark ML estimator that processes ``values_per_row`` values per row per pass."""
        features_df = self.layout.with_vector(self.for_passes(values_per_row))
        estimator.setFeaturesCol(FEATURES_COL).setWeightCol("weight")
        return estimator.fit(features_df.select(FEATURES_COL, "label", "weight"))


def _repartition_and_checkpoint(df: DataFrame, row_count: int) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(row_count // _MIN_ROWS_PER_TASK, parallelism),
        row_count // _MAX_ROWS_PER_TASK,
        1,
    )
    return checkpoint(df.repartition(num_partitions, "id").sortWithinPartitions("id"))


class Predictor(ABC):
    """A fitted model. Default persistence expects a dataclass of JSON-serialisable fields."""

    @abstractmethod
    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``: the probability of label 1, or the predicted value for regression."""

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/parameters.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**files.read_json(spark, f"{path}/parameters.json"))


@dataclass(frozen=True)
class Constant(Predictor):
    """Predictor for training data with one distinct label. Scores null if the data was empty."""

    value: float | None

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, F.lit(self.value).cast("double"))


class Learner(ABC):
    """A training algorithm and its hyperparameters."""

    def fit(self, examples: Examples) -> Predictor:
        return examples.constant or self._fit(examples)

    def fit_each(self, datasets: Sequence[Examples]) -> list[Predictor]:
        """Fit one model per dataset concurrently."""
        return map_concurrently(datasets[0].spark, self.fit, datasets)

    @abstractmethod
    def _fit(self, examples: Examples) -> Predictor:
        """Fit on examples that have at least two distinct labels."""


def fit_all(
    learners: Mapping[str, Learner], examples: Examples
) -> dict[str, Predictor]:
    """Fit several learners concurrently on the same examples."""
    predictors = map_concurrently(
        examples.spark, lambda learner: learner.fit(examples), learners.values()
    )
    return dict(zip(learners, predictors, strict=True))


def score_all(df: DataFrame, predictors: Mapping[str, Predictor]) -> DataFrame:
    """Add one score column per predictor, named by its key."""
    for output_col, predictor in predictors.items():
        df = predictor.score(df, output_col)
    return df


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
