"""CSV I/O: a tolerant reader for third-party exports and a lossless internal dialect."""

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.errors import InputError
from tillworks.functions import delimited
from tillworks.functions.text import is_blank, null_if_empty
from tillworks.operators.joins import join_lookup_table
from tillworks.runtime import checkpoint, collect_summary
from tillworks.sources import files

# Flag columns added by ``read_tolerant_csv``.
IS_TOO_LONG = "_is_too_long"
HAS_OPEN_QUOTE = "_has_open_quote"

# Semicolon-delimited with a header and minimal quoting; embedded quotes are doubled.
_CLEAN_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_COLUMN = "_ragged"


def write_clean_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_CLEAN_CSV_OPTIONS, emptyValue="").csv(path)


def read_clean_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**_CLEAN_CSV_OPTIONS, mode="FAILFAST")
        .csv(path)
    )


def read_tolerant_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read all records of a CSV file or directory of part files as strings, plus two flag columns.

    The header, delimiter and encoding are detected per file: UTF-8 if every line is valid UTF-8,
    otherwise Windows-1254. Columns are matched by name, and short rows are padded with nulls. By
    default each line is one record, so files are splittable and an unclosed quote affects only its
    own record. With ``multiline``, quoted fields may contain line breaks; a file with such fields
    is read by a single task and must have balanced quotes.
    """
    lines = _read_nonblank_lines(spark, path)
    file_profiles = checkpoint(_profile_part_files(lines))
    headers = collect_summary(file_profiles.select("names").distinct().orderBy("names"))
    column_names = list(
        dict.fromkeys(name for header in headers for name in header.names)
    )
    if not column_names:
        raise InputError(f"{path} has no header")
    is_multiline_file = F.lit(multiline) & (F.col("open_lines") > 0)
    record_dfs = [
        _parse_single_line_records(
            lines, file_profiles.where(~is_multiline_file), column_names
        )
    ]
    if multiline:
        if unbalanced := file_profiles.where(F.col("open_lines") % 2 == 1).first():
            raise InputError(f"{unbalanced.file} has a quote that is never closed")
        dialects = file_profiles.where(is_multiline_file).groupBy(
            "delimiter", "names", "is_unicode"
        )
        dialects = collect_summary(dialects.agg(F.collect_list("file").alias("files")))
        record_dfs += [
            _read_multiline_records(spark, dialect, column_names)
            for dialect in dialects
        ]
    return reduce(DataFrame.union, record_dfs).toDF(
        *map(str.lower, column_names), IS_TOO_LONG, HAS_OPEN_QUOTE
    )


def read_header_names(spark: SparkSession, path: str) -> list[str]:
    """Return the normalized, lowercase column names from the header of a delimited file."""
    file_profile = _profile_part_files(
        _read_nonblank_lines(spark, path).limit(1)
    ).first()
    if file_profile is None:
        raise InputError(f"{path} has no header")
    return [name.lower() for name in file_profile.names]


def _read_nonblank_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"),
    )
    return lines.where(~is_blank(delimited.decoded(F.col("line"))))


def _has_odd_quotes(text: Column) -> Column:
    return F.regexp_count(text, F.lit('"')) % 2 == 1


def _profile_part_files(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    header = delimited.decoded(F.col("header"))
    return (
        lines.withColumn("place", F.struct("block", F.monotonically_increasing_id()))
        .groupBy("file")
        .agg(
            F.min_by(line, "place").alias("header"),
            F.bool_and(delimited.is_utf8(line)).alias("is_unicode"),
            F.count_if(_has_odd_quotes(line.cast("string"))).alias("open_lines"),
        )
        .withColumn("delimiter", delimited.detect_delimiter(header))
        .withColumn("names", delimited.parse_header(header, F.col("delimiter")))
    )


def _parse_single_line_records(
    lines: DataFrame, file_profiles: DataFrame, column_names: list[str]
) -> DataFrame:
    field_indexes = F.array(
        *((F.array_position("names", name) - 1).cast("int") for name in column_names)
    )
    layouts = file_profiles.withColumns(
        {"indexes": field_indexes, "width": F.array_size("names")}
    ).drop("names")
    legacy_text = delimited.transcode_from_latin1(F.decode("line", "ISO-8859-1"))
    text = F.when(F.col("is_unicode"), F.col("line").cast("string")).otherwise(
        legacy_text
    )
    return (
        join_lookup_table(lines, layouts, ["file"], "inner")
        .where(F.col("line") != F.col("header"))
        .withColumn("text", text)
        .withColumn("fields", delimited.split_quoted(F.col("text"), F.col("delimiter")))
        .select(
            *(
                null_if_empty(F.get("fields", F.col("indexes")[i]))
                for i in range(len(column_names))
            ),
            F.array_size("fields") > F.col("width"),
            _has_odd_quotes(F.col("text")),
        )
    )


def _read_multiline_records(
    spark: SparkSession, dialect: Row, column_names: list[str]
) -> DataFrame:
    positional_cols = [f"_{index}" for index in range(len(dialect.names))]
    raw_df = spark.read.option("columnPruning", False).csv(
        [files.escape_glob(unquote(uri)) for uri in dialect.files],
        schema=", ".join(
            f"{col_name} string"
            for col_name in [*positional_cols, _CORRUPT_RECORD_COLUMN]
        ),
        sep=dialect.delimiter,
        header=True,
        escape='"',
        multiLine=True,
        unescapedQuoteHandling="RAISE_ERROR",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        encoding="UTF-8" if dialect.is_unicode else "ISO-8859-1",
    )

    def resolve_column(name: str) -> Column:
        if name not in dialect.names:
            return F.lit(None).cast("string")
        text = F.col(positional_cols[dialect.names.index(name)])
        return text if dialect.is_unicode else delimited.transcode_from_latin1(text)

    # Spark marks rows with too few or too many fields as corrupt, but only with column pruning off.
    field_count = F.array_size(
        delimited.split_quoted(F.col(_CORRUPT_RECORD_COLUMN), F.lit(dialect.delimiter))
    )
    is_short = F.isnull(positional_cols[-1]) & (field_count <= len(positional_cols))
    return raw_df.select(
        *map(resolve_column, column_names),
        F.isnotnull(_CORRUPT_RECORD_COLUMN) & ~is_short,
        F.lit(False),
    )
