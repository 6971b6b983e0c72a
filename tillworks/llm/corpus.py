"""Helpers for reading corpus tables and keying their rows without assuming ``doc_id`` is unique."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.joins import join_lookup_table

DOC_KEY_COLUMNS = ("doc_order", "doc_digest")
MAX_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Make text safe for Python workers: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` falls in ``fold``, by the CRC-32 of its string form. False for null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def hash_fraction(*columns: Column | str) -> Column:
    """Hash columns to a pseudo-random number in [0, 1) that is stable across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def id_sort_key(column: str) -> Column:
    """Convert an id to a non-null sort key that orders null ids last."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(MAX_ID))


def document_key() -> list[Column]:
    """Build the ``DOC_KEY_COLUMNS``. Keys sort by id and match only for rows with equal id and text."""
    return [
        id_sort_key("doc_id").alias("doc_order"),
        F.xxhash64("doc_id", "text").alias("doc_digest"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the document key and the original row, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys`` on the document key, preserving all columns."""
    return join_lookup_table(
        to_keyed_rows(docs),
        excluded_keys.select(*DOC_KEY_COLUMNS).distinct(),
        DOC_KEY_COLUMNS,
        "left_anti",
    ).select("row.*")
