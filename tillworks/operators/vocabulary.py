"""Ordinal encoding of string columns, with codes assigned in sorted order."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import look_up
from tillworks.operators.ranking import with_running_totals
from tillworks.runtime import checkpoint, collect_summary

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class ColumnStats:
    """A column's distinct count, estimated vocabulary size in bytes, and most frequent code."""

    count: int = 0
    bytes: int = 0
    commonest: int | None = None


@dataclass(frozen=True)
class Vocabulary:
    """A ``(column, value, rows, code)`` lookup table that stays distributed regardless of size.

    Each column's non-null values get zero-based codes in code point order.
    """

    table: DataFrame
    columns: dict[str, ColumnStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        value_counts = (
            df.unpivot([], list(columns), "column", "value")
            .where(F.isnotnull("value"))
            .groupBy("column", "value")
            .agg(F.count("*").alias("rows"))
        )
        ranked_df = with_running_totals(value_counts, [F.col("value")], by=["column"])
        table = checkpoint(
            ranked_df.selectExpr("column", "value", "rows", "int(position - 1) code")
        )
        summary_df = table.groupBy("column").agg(
            F.count("*"),
            F.sum(F.octet_length("value") + _ROW_OVERHEAD_BYTES),
            F.min(F.struct(-F.col("rows"), "code"))["code"],
        )
        stats_by_column = {
            name: ColumnStats(*stats) for name, *stats in collect_summary(summary_df)
        }
        return cls(
            table, {name: stats_by_column.get(name, ColumnStats()) for name in columns}
        )

    def with_code(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Encode ``input_col`` as ``output_col``. Null and unseen values get a null code.

        Uses a broadcast join if the column's vocabulary is small enough, otherwise a shuffle join.
        """
        lookup_df = self.table.where(F.col("column") == input_col).select(
            F.col("value").alias(input_col), F.col("code").alias(output_col)
        )
        if self.columns[input_col].bytes <= MAX_BROADCAST_BYTES:
            encoded_df = df.join(F.broadcast(lookup_df), input_col, "left")
        else:
            encoded_df = look_up(df, lookup_df, [input_col])
        return encoded_df.select(*df.columns, output_col)
