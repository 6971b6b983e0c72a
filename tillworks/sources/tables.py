"""Read input tables from Parquet files or CSV exports in a data directory."""

import logging
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField

from tillworks.errors import InputError
from tillworks.functions.delimited import HEADER_ALIASES
from tillworks.functions.parsing import parse_as
from tillworks.runtime import map_concurrently, materialize
from tillworks.sources import files
from tillworks.sources.csv import HAS_OPEN_QUOTE, IS_TOO_LONG, read_tolerant_csv
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.schemas import (
    RAW_CUSTOMERS,
    RAW_DETAILS,
    RAW_ORDERS,
    SALES,
    TableSpec,
)

ROW_KEY = "row_key"
MERGED_SALES = "merged_sales"
RAW_EXPORT_TABLES = (RAW_DETAILS, RAW_ORDERS, RAW_CUSTOMERS)


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``InputError`` listing any required columns missing from ``source``."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(f"{source} lacks the required columns: {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, table: TableSpec, required: Sequence[str]
) -> DataFrame:
    """Rename and cast columns to the table's schema, filling missing optional columns with null.

    Names are matched case-insensitively and through the header aliases. If the ``itemcode`` column
    is missing, ``itemid`` is used instead.
    """
    fields = {field.name.lower(): field for field in reversed(df.schema.fields)}
    for alias, name in {**HEADER_ALIASES, "ITEMID": "ITEMCODE"}.items():
        if alias.lower() in fields:
            fields.setdefault(name.lower(), fields[alias.lower()])
    require_columns(fields, required, table.name)
    if df.schema == table.schema:
        return df
    return df.select(
        *(
            _cast_field(fields.get(name), dtype).alias(name)
            for name, dtype in table.columns.items()
        )
    )


def _cast_field(field: StructField | None, dtype: DataType) -> Column:
    if field is None:
        return F.lit(None).cast(dtype)
    if isinstance(field.dataType, StringType):
        return parse_as(F.col(field.name), dtype)
    return F.col(field.name).try_cast(dtype)


def parquet_path(data_dir: str, table: TableSpec) -> str:
    return f"{data_dir}/{table.name}.parquet"


class ReadResult(NamedTuple):
    """A table's ``rows``, with counts of the malformed rows found when reading from CSV."""

    rows: DataFrame
    skipped_rows: int = 0
    rows_with_open_quote: int = 0


def open_table(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    *columns: str,
    multiline: bool = False,
) -> ReadResult:
    """Read ``NAME.parquet``, falling back to ``NAME.csv``, and conform it to the table's schema.

    The sales table also falls back to the merged sales table. If ``columns`` are given, they are
    required and only they are returned. Otherwise, the key columns are required and all declared
    columns are returned. ``multiline`` allows line breaks in quoted CSV fields.
    """
    path = resolve_source_path(spark, data_dir, table)
    error_counts = ()
    if path.endswith(".csv"):
        source_df, *error_counts = _read_csv(spark, path, multiline or table.multiline)
    elif path.endswith(MERGED_SALES):
        source_df = KeyedTable(spark, path, table.keys).read()
    else:
        source_df = spark.read.parquet(path)
    conformed_df = conform_to_schema(source_df, table, columns or table.keys)
    return ReadResult(
        conformed_df.select(*columns) if columns else conformed_df, *error_counts
    )


def resolve_source_path(spark: SparkSession, data_dir: str, table: TableSpec) -> str:
    fallbacks = [MERGED_SALES] if table == SALES else []
    for name in (f"{table.name}.parquet", f"{table.name}.csv", *fallbacks):
        if files.exists(spark, f"{data_dir}/{name}"):
            return f"{data_dir}/{name}"
    raise InputError(
        f"{data_dir} holds neither {table.name}.parquet nor {table.name}.csv"
    )


def _read_csv(spark: SparkSession, path: str, multiline: bool) -> ReadResult:
    """Read and materialize a CSV so it is parsed only once, and warn about malformed rows."""
    parsed_df = materialize(read_tolerant_csv(spark, path, multiline))
    error_counts = parsed_df.agg(
        F.count_if(IS_TOO_LONG), F.count_if(HAS_OPEN_QUOTE)
    ).first()
    if any(error_counts):
        message = (
            "%s: %d over-long rows were skipped, and %d rows have an unpaired quote"
        )
        logging.getLogger(__name__).warning(message, path, *error_counts)
    return ReadResult(parsed_df.where(~F.col(IS_TOO_LONG)), *error_counts)


def read_table(
    spark: SparkSession, data_dir: str, table: TableSpec, *columns: str
) -> DataFrame:
    return open_table(spark, data_dir, table, *columns).rows


def read_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, SALES, *columns)


def read_keyed_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read sales with a ``row_key`` that distinguishes duplicates and is stable on task retry.

    For Parquet, the key is a hash of the relative file path and row index, so it is deterministic
    across runs. Other formats have no row index, so IDs are generated and materialized.
    """
    sales_df = read_sales(spark, data_dir, *columns)
    if not files.exists(spark, parquet_path(data_dir, SALES)):
        return materialize(
            sales_df.withColumn(ROW_KEY, F.monotonically_increasing_id())
        )
    relative_path = F.substring_index(
        "_metadata.file_path", parquet_path("", SALES), -1
    )
    return sales_df.withColumn(
        ROW_KEY, F.xxhash64(relative_path, "_metadata.row_index")
    )


def open_exports(
    spark: SparkSession, data_dir: str, multiline: bool = False
) -> list[ReadResult]:
    """Read raw order details, orders and customers, failing on a missing table or key column."""
    return map_concurrently(
        spark,
        partial(open_table, spark, data_dir, multiline=multiline),
        RAW_EXPORT_TABLES,
    )


def read_exports(
    spark: SparkSession, data_dir: str, multiline: bool = False
) -> list[DataFrame]:
    return [export.rows for export in open_exports(spark, data_dir, multiline)]
