"""Define a learner's feature columns and assemble them into a Spark ML vector."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES_COL = "_features"


@dataclass(frozen=True)
class Layout:
    """Non-null numeric columns, and categorical slot columns with their one-hot slot ranges."""

    numbers: Sequence[str]
    indicators: Mapping[str, Sequence[int]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, *self.indicators]

    @property
    def slots(self) -> list[int]:
        """The feature slot for each position in the vector."""
        return list(chain(range(len(self.numbers)), *self.indicators.values()))

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the feature vector: numeric, then one-hot features. It is sparse when smaller."""
        numeric_vector = array_to_vector(
            F.array(*(F.col(name).cast("double") for name in self.numbers))
        )
        indicators = {name: slots for name, slots in self.indicators.items() if slots}
        if not indicators:
            return df.select(
                "*",
                _with_size_metadata(numeric_vector, FEATURES_COL, len(self.numbers)),
            )

        index_cols, one_hot_cols = (
            [f"_{name}_{suffix}" for name in indicators] for suffix in ("at", "hot")
        )
        indexed_df = df.select(
            "*",
            *map(_slot_to_category_index, indicators, indicators.values(), index_cols),
        )
        # The encoder takes category counts from column metadata, so fitting it scans no data.
        encoder = OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols).fit(
            indexed_df
        )
        encoded_df = encoder.transform(indexed_df).select(
            *df.columns,
            _with_size_metadata(numeric_vector, "_numbers", len(self.numbers)),
            *map(
                _with_size_metadata,
                map(F.col, one_hot_cols),
                one_hot_cols,
                map(len, indicators.values()),
            ),
        )
        assembler = VectorAssembler(
            inputCols=["_numbers", *one_hot_cols], outputCol="_all"
        )
        vector = _with_size_metadata(F.col("_all"), FEATURES_COL, len(self.slots))
        return assembler.transform(encoded_df).select(*df.columns, vector)


def _with_size_metadata(vector: Column, name: str, size: int) -> Column:
    """Keep only the vector size as metadata. Per-feature names would bloat every query plan."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


def _slot_to_category_index(column: str, slots: Sequence[int], name: str) -> Column:
    """Convert a slot to its zero-based index in the contiguous range ``slots``.

    Null and out-of-range slots map to an extra last category, which the one-hot encoder drops.
    """
    slot = F.col(column)
    index = F.when(slot.between(slots[0], slots[-1]), slot - slots[0])
    nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(slots) + 1}}
    return F.coalesce(index, F.lit(len(slots))).alias(name, metadata=nominal_metadata)
