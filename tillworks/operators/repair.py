"""Three strategies for parsing malformed semicolon-delimited files, and an audit of the repairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import parsing
from tillworks.functions.delimited import split_plain, split_quoted
from tillworks.functions.numeric import total
from tillworks.functions.text import is_blank, null_if_empty, trim_whitespace
from tillworks.runtime import create_summary_df
from tillworks.sources.schemas import FLAT_FILE_FIELDS

# Flat sales file fields, grouped by the kind of repair applied.
NUMBER_FIELDS = {
    "amount": parsing.QUANTITY_TYPE,
    "unitprice": parsing.MONEY_TYPE,
    "totalprice": parsing.MONEY_TYPE,
    "totalbasket": parsing.MONEY_TYPE,
    "age": parsing.QUANTITY_TYPE,
}
DATE_FIELDS = ("date_", "userbirthdate")
ID_FIELDS = ("orderid", "orderdetailid", "itemid", "userid")
CODE_FIELDS = tuple(
    "itemcode branch_id username_ region city district status_ usergender".split()
)

MEASURE_FIELDS = ("amount", "unitprice", "totalprice", "totalbasket")


def get_repair_kind(field: str) -> str:
    fields_by_kind = {
        "number": NUMBER_FIELDS,
        "date": DATE_FIELDS,
        "id": ID_FIELDS,
        "code": CODE_FIELDS,
    }
    return next(
        (kind for kind, fields in fields_by_kind.items() if field in fields), "none"
    )


def recover_lines(lines: DataFrame) -> DataFrame:
    """Parse every line: ignore quotes, pad short lines and merge extra tokens into the last field.

    Returns the raw ``fields`` array and one column per field, with IDs, numbers and dates parsed.
    """
    num_fields = len(FLAT_FILE_FIELDS)
    line_text = F.col("line_text")

    def recover_field(field: str, raw: Column) -> Column:
        return (
            parsing.parse_grouped_id(raw)
            if field in ID_FIELDS
            else _parse_field(field, raw)
        )

    return lines.select(
        "line_no",
        (F.regexp_count(line_text, F.lit(";")) + 1).alias("field_count"),
        _pad_or_truncate(
            split_plain(line_text, F.lit(";"), num_fields), num_fields
        ).alias("fields"),
    ).withColumns(
        {
            field: recover_field(field, get_raw_field(field))
            for field in FLAT_FILE_FIELDS
        }
    )


def summarize_recovery(recovered_df: DataFrame) -> DataFrame:
    """Return one row with counts of lines and of missing IDs and dates before and after parsing."""
    fields = ID_FIELDS + DATE_FIELDS
    missing_before = (
        F.count_if(is_blank(get_raw_field(field))).alias(field) for field in fields
    )
    missing_after = (F.count_if(F.isnull(field)).alias(field) for field in fields)
    return recovered_df.agg(
        F.count("*").alias("lines_read"),
        F.struct(*missing_before).alias("missing_before"),
        F.struct(*missing_after).alias("missing_after"),
    )


def enforce_field_count(
    lines: DataFrame, field_names: Sequence[str] = FLAT_FILE_FIELDS
) -> DataFrame:
    """Split each non-blank line into exactly one field per name, recording the ``method`` used.

    Tries a plain split, then a quote-aware split, and falls back to padding or truncating the plain
    split. Any measures in ``field_names`` are also parsed as numbers.
    """
    num_fields = len(field_names)
    line_text = F.col("line_text")
    token_count = F.array_size("plain")
    quoted_count_matches = F.array_size("quoted") == num_fields
    method = (
        F.when(token_count == num_fields, "plain")
        .when(quoted_count_matches, "quoted")
        .when(token_count < num_fields, "padded")
        .otherwise("truncated")
    )
    fields = F.when(quoted_count_matches, F.col("quoted")).otherwise(
        _pad_or_truncate(F.col("plain"), num_fields)
    )
    measures = [name for name in MEASURE_FIELDS if name in field_names]
    return (
        lines.where(~is_blank(line_text))
        .withColumn("plain", split_plain(line_text, F.lit(";")))
        .withColumn(
            "quoted",
            F.when(token_count > num_fields, split_quoted(line_text, F.lit(";"))),
        )
        .select("line_no", method.alias("method"), fields.alias("fields"))
        .withColumns(
            {
                name: _parse_field(name, get_raw_field(name, field_names))
                for name in measures
            }
        )
    )


def repair_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are blank or have too many fields, and repair each field of the rest.

    Returns the raw ``fields`` array and one column per field. See ``get_repair_kind`` for the
    repair applied to each field.
    """

    def repair_field(field: str, raw: Column) -> Column:
        if field in ID_FIELDS:
            return parsing.parse_fractional_id(raw)
        return (
            trim_whitespace(raw) if field in CODE_FIELDS else _parse_field(field, raw)
        )

    return (
        lines.where(~is_blank(F.col("line_text")))
        .select(split_quoted(F.col("line_text"), F.lit(";")).alias("fields"))
        .where(F.array_size("fields") <= len(FLAT_FILE_FIELDS))
        .withColumns(
            {
                field: repair_field(field, null_if_empty(get_raw_field(field)))
                for field in FLAT_FILE_FIELDS
            }
        )
    )


def audit_repairs(repaired_df: DataFrame) -> DataFrame:
    """Count missing values per field before and after ``repair_lines``, and distinct values after."""
    field_structs = (
        F.struct(
            F.lit(field).alias("column_name"),
            F.coalesce(get_raw_field(field) == "", F.lit(True)).alias("was_missing"),
            F.col(field).cast("string").alias("value"),
        )
        for field in FLAT_FILE_FIELDS
    )
    value_counts = (
        repaired_df.select(F.inline(F.array(*field_structs)))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"), F.count_if("was_missing").alias("missing"))
    )
    repair_kinds_df = create_summary_df(
        repaired_df.sparkSession,
        [(field, get_repair_kind(field)) for field in FLAT_FILE_FIELDS],
        "column_name string, repair string",
    )
    return (
        value_counts.unionByName(repair_kinds_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.max("repair").alias("repair"),
            total("rows").alias("row_count"),
            total("missing").alias("nulls_before"),
            total(F.when(F.isnull("value"), F.col("rows"))).alias("nulls_after"),
            F.count("value").alias("distinct_after"),
        )
    )


def get_raw_field(name: str, field_names: Sequence[str] = FLAT_FILE_FIELDS) -> Column:
    """Return the unparsed text of a field from the ``fields`` array."""
    return F.get("fields", field_names.index(name))


def _pad_or_truncate(tokens: Column, num_fields: int) -> Column:
    return F.slice(
        F.concat(tokens, F.array_repeat(F.lit(""), num_fields)), 1, num_fields
    )


def _parse_field(field: str, raw: Column) -> Column:
    if field in NUMBER_FIELDS:
        return parsing.parse_number(raw, NUMBER_FIELDS[field])
    return parsing.parse_date(raw) if field in DATE_FIELDS else raw
