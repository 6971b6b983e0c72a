"""Parse uploaded sales files, each with its own encoding, delimiter and header.

Spark's CSV reader supports one dialect per scan. Here the dialect is a column, so a single scan can
read mixed dialects. The input columns are ``file_id``, ``file_name``, ``content`` and
``is_ignored``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import delimited
from tillworks.functions.numeric import sum_money
from tillworks.functions.parsing import parse_as
from tillworks.functions.text import is_blank, null_if_empty
from tillworks.runtime import get_shuffle_partitions
from tillworks.sources.schemas import SALES

# Files missing any of these columns are rejected.
REQUIRED_HEADERS = ("ORDERID", "USERID", "DATE_", "AMOUNT", "UNITPRICE", "TOTALPRICE")
LOADED_COLUMNS = tuple("""
    orderdetailid orderid userid date_ amount unitprice totalprice
    itemcode branch_id usergender city addresstext
    """.split())
RECORDS_PER_CHUNK = 2000

_FILE_COLUMNS = ("file_id", "file_name", "is_ignored")


def profile_dialects(uploads_df: DataFrame) -> DataFrame:
    """Detect each file's dialect and header, and count records with too few or too many fields."""
    dialect_cols = ["file_id", "encoding", "delimiter", "column_names"]
    field_count = F.array_size(
        delimited.split_quoted(F.col("line"), F.col("delimiter"))
    )
    return (
        _split_into_chunks(uploads_df)
        .select(*dialect_cols, F.explode_outer("lines").alias("line"))
        .withColumn("surplus", field_count - F.array_size("column_names"))
        .groupBy(dialect_cols)
        .agg(
            F.count("line").alias("record_count"),
            F.count_if(F.col("surplus") < 0).alias("short_records"),
            F.count_if(F.col("surplus") > 0).alias("long_records"),
        )
    )


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse each record into a typed row with an ``outcome``: loaded, or skipped for extra fields.

    A file that is rejected for ``missing_columns``, or has no records, yields one row with a null
    outcome. Cache the result before passing it to both ``loaded_records`` and
    ``build_upload_ledger``.
    """
    column_names = F.col("column_names")
    missing_columns = F.array_except(F.lit(list(REQUIRED_HEADERS)), column_names)
    chunks_df = _split_into_chunks(uploads_df).select(
        *_FILE_COLUMNS,
        "delimiter",
        F.array_join(missing_columns, ", ").alias("missing_columns"),
        F.array_size(column_names).alias("width"),
        F.array(*(_field_index(column_names, name) for name in LOADED_COLUMNS)).alias(
            "indexes"
        ),
        F.when(F.array_size(missing_columns) == 0, F.col("lines")).alias("lines"),
    )
    records_df = chunks_df.withColumn("line", F.explode_outer("lines")).withColumn(
        "fields", delimited.split_quoted(F.col("line"), F.col("delimiter"))
    )
    extra_fields = F.array_size("fields") - F.col("width")
    raw_values = (
        F.get("fields", F.col("indexes")[i]) for i in range(len(LOADED_COLUMNS))
    )
    return records_df.select(
        *_FILE_COLUMNS,
        "missing_columns",
        F.when(extra_fields > 0, "skipped")
        .when(extra_fields <= 0, "loaded")
        .alias("outcome"),
        *(
            parse_as(null_if_empty(raw_value), SALES.columns[name]).alias(name)
            for name, raw_value in zip(LOADED_COLUMNS, raw_values, strict=True)
        ),
    )


def loaded_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("outcome") == "loaded").select(
        "file_id", *LOADED_COLUMNS
    )


def build_upload_ledger(parsed_df: DataFrame) -> DataFrame:
    """Summarize each file's load status, missing columns, record counts and revenue."""
    is_loaded = F.col("outcome") == "loaded"
    status = F.when(F.col("is_ignored"), "ignored").when(
        F.col("missing_columns") == "", "loaded"
    )
    status = status.otherwise("refused").alias("status")
    return parsed_df.groupBy("file_id", "file_name", status, "missing_columns").agg(
        F.count_if(is_loaded).alias("loaded_records"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped_records"),
        sum_money(F.when(is_loaded, F.col("totalprice"))).alias("revenue"),
    )


def _split_into_chunks(uploads_df: DataFrame) -> DataFrame:
    """Detect each file's dialect, then chunk and repartition it to avoid skew from large files."""
    lines = F.split(delimited.decoded(F.col("content")), r"[\r\n]+")
    header = F.get("lines", 0)
    column_names = delimited.parse_header(header, F.col("delimiter"))
    last_line = F.greatest(F.array_size("lines"), F.lit(2))
    chunk_starts = F.sequence(F.lit(2), last_line, F.lit(RECORDS_PER_CHUNK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, RECORDS_PER_CHUNK)
    )
    encoding = F.when(delimited.is_utf8(F.col("content")), "utf-8")
    return (
        uploads_df.select(
            *_FILE_COLUMNS,
            encoding.otherwise(delimited.LEGACY_ENCODING).alias("encoding"),
            F.filter(lines, lambda line: ~is_blank(line)).alias("lines"),
        )
        .withColumn("delimiter", delimited.detect_delimiter(header))
        .withColumn(
            "column_names", F.coalesce(column_names, F.array().cast("array<string>"))
        )
        .select(
            *_FILE_COLUMNS,
            "encoding",
            "delimiter",
            "column_names",
            F.posexplode_outer(chunks).alias("chunk", "lines"),
        )
        .repartition(
            get_shuffle_partitions(uploads_df.sparkSession), "file_id", "chunk"
        )
    )


def _field_index(header: Column, column: str) -> Column:
    """Return a column's zero-based index, or -1 if missing. ITEMCODE falls back to ITEMID."""
    position = F.array_position(header, column.upper())
    if column == "itemcode":
        position = F.when(position > 0, position).otherwise(
            F.array_position(header, "ITEMID")
        )
    return (position - 1).cast("int")
