"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from tillworks.sources.schemas import SALES, TableSpec


@dataclass(frozen=True)
class JobRun:
    """A finished job: where it read and wrote, and what it returned."""

    data_dir: str
    output: Path
    result: DataFrame
    table: pa.Table

    @property
    def rows(self) -> pd.DataFrame:
        return _to_pandas_with_floats(self.table)

    @property
    def tuples(self) -> list[tuple]:
        return [tuple(row.values()) for row in self.table.to_pylist()]


def mark_job_run(job: Callable, data: str, **options) -> pytest.MarkDecorator:
    """Have the ``run`` fixture run a job on the folder of the fixture named ``data``."""
    return pytest.mark.job.with_args(job, data, **options)


def to_arrow_table(table: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Rows in a table's schema. Absent fields are null; plain numbers may stand for decimals."""

    def typed(name: str, value):
        is_decimal = isinstance(table.columns[name], DecimalType) and value is not None
        return Decimal(str(value)) if is_decimal else value

    records = [
        {name: typed(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def write_table(folder: Path, table: TableSpec, rows: Iterable[dict]) -> str:
    """Store rows as one of a data folder's tables, and return the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def write_sales(folder: Path, rows: Iterable[dict]) -> str:
    """Store sales lines, numbering those that have no line id."""
    return write_table(
        folder, SALES, ({"orderdetailid": n, **row} for n, row in enumerate(rows))
    )


def read_rows(data_dir: str, table: TableSpec) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def read_json(path: Path):
    return json.loads(path.read_text(encoding="utf-8"))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view of each table in the folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def run_sql(sql: str, data_dir: str, columns: Sequence[str]) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert result.columns == list(columns)
        return result.fetchall()


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def to_pandas(frame: DataFrame) -> pd.DataFrame:
    """A frame's rows with decimals as floats."""
    return _to_pandas_with_floats(frame.toArrow())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """The same rows in any order. Floats may differ by rounding; all else must be equal."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(frame.collect(), run_sql(sql, data_dir, frame.columns))


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """The share of positive-negative pairs that are in the right order, ties counting half."""
    is_positive = np.asarray(labels) == 1
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def _to_pandas_with_floats(table: pa.Table) -> pd.DataFrame:
    decimals = [field.name for field in table.schema if pa.types.is_decimal(field.type)]
    return table.to_pandas().astype(dict.fromkeys(decimals, float))


def _sort_key(row: tuple) -> tuple:
    exact = [_format_value(value) for value in row if not isinstance(value, float)]
    return exact, [float(f"{value:.9g}") for value in row if isinstance(value, float)]


def _format_value(value) -> str:
    return (
        f"{Decimal(value).normalize():f}"
        if isinstance(value, Decimal | int)
        else repr(value)
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
