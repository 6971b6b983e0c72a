"""Read a malformed flat sales file as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import InputError
from tillworks.functions.delimited import decoded
from tillworks.operators.ranking import with_running_totals
from tillworks.runtime import checkpoint
from tillworks.sources import files
from tillworks.sources.csv import read_header_names
from tillworks.sources.schemas import DAMAGED_LINES, FLAT_FILE_FIELDS
from tillworks.sources.tables import read_table


def read_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines below the header of the file ``damaged_lines.txt``, or else the table of that name.

    A damaged file may mix encodings, so each of its lines is decoded on its own.
    """
    path = f"{data_dir}/{DAMAGED_LINES.name}.txt"
    if not files.exists(spark, path):
        return read_table(spark, data_dir, DAMAGED_LINES, *DAMAGED_LINES.columns)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("arrival"),
        decoded(F.col("value").cast("binary")).alias("line_text"),
    )
    numbered_lines = with_running_totals(
        checkpoint(lines), [F.col("block"), F.col("arrival")]
    )
    return numbered_lines.where("position > 1").selectExpr(
        "position - 1 AS line_no", "line_text"
    )


def read_field_names(spark: SparkSession, header_path: str | None) -> tuple[str, ...]:
    """Return the header of a well-formed file, or ``FLAT_FILE_FIELDS`` if no path is given."""
    if header_path is None:
        return FLAT_FILE_FIELDS
    if not files.exists(spark, header_path):
        raise InputError(f"the header file {header_path} does not exist")
    return tuple(read_header_names(spark, header_path))
