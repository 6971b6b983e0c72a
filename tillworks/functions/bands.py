"""Labelled bins with fixed edges."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_at(labels: Sequence[str], position: Column) -> Column:
    """Return the label at a 1-based position, or null if the position is null."""
    return F.get(F.lit(list(labels)), position.cast("int") - 1)


@dataclass(frozen=True)
class Bins:
    """Contiguous bins defined by ascending ``edges``; ``closed`` sets which edge is inclusive."""

    edges: tuple
    labels: tuple[str, ...]
    closed: Literal["lower", "upper"]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("bands need one more edge than labels")

    def position(self, value: Column) -> Column:
        """Return the 1-based bin index, or null if the value is null or out of range."""
        position = F.when(self._ends_by(value, self.edges[0]), None)
        for bin_index, edge in enumerate(self.edges[1:], start=1):
            position = position.when(self._ends_by(value, edge), bin_index)
        return position

    def label(self, value: Column) -> Column:
        return label_at(self.labels, self.position(value))

    def _ends_by(self, value: Column, edge) -> Column:
        if math.isinf(edge):
            return value.isNotNull() if edge > 0 else F.lit(False)
        return value <= F.lit(edge) if self.closed == "upper" else value < F.lit(edge)
