"""Null imputation, numeric standardisation, and ordinal or one-hot encoding of categories."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.ml.layout import Layout
from tillworks.operators.quantiles import compute_quantiles
from tillworks.operators.vocabulary import ColumnStats, Vocabulary
from tillworks.runtime import collect_summary
from tillworks.sources import files

ImputeStrategy = Literal["none", "zero", "median"]


@dataclass(frozen=True)
class ScalingParams:
    """Z-score parameters for one column. A constant column uses deviation 1 and scales to 0."""

    mean: float
    deviation: float
    fill: float | None = None

    def standardised(self, value: Column) -> Column:
        return (_impute(value, self.fill) - self.mean) / self.deviation


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted encoder mapping numeric columns to ``NAME_z`` and categorical ones to ``NAME_slot``.

    Numeric features occupy the first slots, followed by each categorical column's values in sorted
    order. A column with both scaling parameters and a vocabulary is ordinal: values are encoded as
    their index in sorted order, with null and unseen values last.
    """

    scales: dict[str, ScalingParams]
    vocabulary: Vocabulary | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
        ordinal_cols: Sequence[str] = (),
        fill: ImputeStrategy = "none",
    ) -> Self:
        """Fit means and population standard deviations after imputing nulls as set by ``fill``."""
        string_cols = [*ordinal_cols, *categorical_cols]
        vocabulary = Vocabulary.fit(df, string_cols) if string_cols else None
        fill_values = dict.fromkeys(
            [*numeric_cols, *ordinal_cols], 0.0 if fill == "zero" else None
        )
        if fill == "median":
            medians = compute_quantiles(df, numeric_cols, [0.5])
            fill_values |= {
                name: float(medians.get((name,), [0])[0]) for name in numeric_cols
            }

        imputer = cls(
            {
                name: ScalingParams(0.0, 1.0, value)
                for name, value in fill_values.items()
            },
            vocabulary,
        )
        imputed_cols = imputer.layout.numbers
        agg_exprs = (
            F.array(F.avg(name), F.stddev_pop(name), F.min(name))
            for name in imputed_cols
        )
        stats = imputer._with_numbers(df).agg(*agg_exprs).first()
        scales = {
            name: ScalingParams(
                mean if stddev else min_value or 0.0, stddev or 1.0, fill_values[name]
            )
            for name, (mean, stddev, min_value) in zip(fill_values, stats, strict=True)
        }
        return cls(scales, vocabulary)

    @property
    def inputs(self) -> list[str]:
        return [*self.scales, *self._slots()]

    @property
    def deviations(self) -> list[float]:
        return [scale.deviation for scale in self.scales.values()]

    @property
    def slot_count(self) -> int:
        return len(self.scales) + sum(map(len, self._slots().values()))

    @property
    def layout(self) -> Layout:
        slot_ranges = {
            f"{name}_slot": slot_range for name, slot_range in self._slots().items()
        }
        return Layout([f"{name}_z" for name in self.scales], slot_ranges)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the encoded columns. Null categories map to the mode; unseen ones get a null slot."""
        df = self._with_numbers(df)
        for name, slot_range in self._slots().items():
            mode_if_null = F.when(F.isnull(name), self._texts[name].commonest)
            slot = mode_if_null.otherwise(F.col("_code")) + slot_range.start
            encoded_df = self.vocabulary.with_code(df, name, "_code")
            df = encoded_df.withColumn(f"{name}_slot", slot).drop("_code")
        return df

    def filling_with_means(self) -> Self:
        """Return a copy that imputes numeric nulls with the mean, so they standardise to 0."""
        scales = {
            name: replace(scale, fill=scale.mean) for name, scale in self.scales.items()
        }
        return replace(self, scales=scales)

    def slot_names(self, slots: Sequence[int]) -> list[str]:
        """Return feature names, such as ``amount`` or ``city=Ankara``, for a small set of slots."""
        names = dict(enumerate(self.scales))
        for column, slot_range in self._slots().items():
            codes = [slot - slot_range.start for slot in slots if slot in slot_range]
            is_requested = (F.col("column") == column) & F.col("code").isin(codes)
            for row in collect_summary(self.vocabulary.table.where(is_requested)):
                names[slot_range.start + row.code] = f"{column}={row.value}"
        return [names[slot] for slot in slots]

    def save(self, spark: SparkSession, path: str) -> None:
        if self.vocabulary:
            self.vocabulary.table.write.parquet(
                f"{path}/vocabulary.parquet", "overwrite"
            )
        params = {
            "scales": {name: asdict(scale) for name, scale in self.scales.items()},
            "texts": {name: asdict(stats) for name, stats in self._texts.items()},
        }
        files.write_json(spark, f"{path}/encoder.json", params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        params = files.read_json(spark, f"{path}/encoder.json")
        scales = {
            name: ScalingParams(**scale) for name, scale in params["scales"].items()
        }
        column_stats = {
            name: ColumnStats(**stats) for name, stats in params["texts"].items()
        }
        if not column_stats:
            return cls(scales)
        return cls(
            scales,
            Vocabulary(spark.read.parquet(f"{path}/vocabulary.parquet"), column_stats),
        )

    @property
    def _texts(self) -> dict[str, ColumnStats]:
        return self.vocabulary.columns if self.vocabulary else {}

    def _slots(self) -> dict[str, range]:
        slot_ranges, start = {}, len(self.scales)
        for name, stats in self._texts.items():
            if name not in self.scales:
                slot_ranges[name] = range(start, start + stats.count)
                start += stats.count
        return slot_ranges

    def _with_numbers(self, df: DataFrame) -> DataFrame:
        scaled_cols = {}
        for name, scale in self.scales.items():
            value = F.col(name)
            if name in self._texts:
                df = self.vocabulary.with_code(df, name, f"{name}_z")
                value = F.coalesce(f"{name}_z", F.lit(self._texts[name].count))
            scaled_cols[f"{name}_z"] = scale.standardised(value)
        return df.withColumns(scaled_cols)


def _impute(value: Column, fill: float | None) -> Column:
    value = value.cast("double")
    return value if fill is None else F.coalesce(value, F.lit(fill))
