"""Parsers for numbers, dates and ids stored as text. Invalid input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType

from tillworks.functions.text import null_if_empty, replace_literals, trim_whitespace

MONEY_TYPE = DecimalType(18, 4)
QUANTITY_TYPE = DecimalType(12, 2)

FIRST_YEAR, LAST_YEAR = 1678, 2261
CENTURY_PIVOT = 26

_DIGITS_PATTERN = r"(?:\d++(?:\.\d*+)?|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"\A-?{_DIGITS_PATTERN}\z"
_NUMBER_PATTERN = rf"^[+-]?{_DIGITS_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?\z"
# Zero with any exponent, or any number with a huge negative one. Spark's cast would expand these.
_ROUNDS_TO_ZERO_PATTERN = rf"^[+-]?(?:(?:0++(?:\.0*+)?|\.0++)[eE][+-]?\d++|{_DIGITS_PATTERN}[eE]-0*+\d{{5,}})\z"

_DATE_PATTERN = r"^(\d{4}-\d\d-\d\d|\d\d?([/.])\d\d?\2(?:\d{4}|\d\d))(?:[ T]|\z)"
_DAY_FIRST_PATTERN = r"^(\d+)[/.](\d+)[/.](\d+)"

_ID_PATTERN = r"-?\d{1,18}"


def parse_number(text: Column, decimal: DecimalType = MONEY_TYPE) -> Column:
    """Parse a number with a decimal comma or point, thousands separators and stray whitespace.

    Dots are thousands separators only if the text also has a comma: ``1.234,5`` is 1234.5 but
    ``1.000`` is 1. The value is rounded half away from zero and is null if it overflows ``decimal``.
    """
    normalized = F.when(
        text.contains(","), replace_literals(text, {".": "", ",": "."})
    ).otherwise(text)
    stripped = F.regexp_replace(normalized, r"\p{IsWhite_Space}", "")
    number = F.regexp_extract(
        F.regexp_replace(stripped, _ROUNDS_TO_ZERO_PATTERN, "0"), _NUMBER_PATTERN, 0
    )
    # Fast path: most normalized values are plain numbers and can skip the three regexes above.
    number = F.when(normalized.rlike(_PLAIN_NUMBER_PATTERN), normalized).otherwise(
        number
    )
    return null_if_empty(number).try_cast(decimal)


def parse_date(text: Column, century_pivot: int = CENTURY_PIVOT) -> Column:
    """Parse an ISO date, or a day-first date with slashes or dots, ignoring any trailing time.

    Two-digit years up to ``century_pivot`` map to 20xx and the rest to 19xx.
    """
    years_2000s_pattern = "|".join(f"{year:02d}" for year in range(century_pivot + 1))
    iso_text = F.regexp_replace(
        F.regexp_extract(trim_whitespace(text), _DATE_PATTERN, 1),
        _DAY_FIRST_PATTERN,
        "$3-$2-$1",
    )
    iso_text = F.regexp_replace(iso_text, f"^({years_2000s_pattern})-", "20$1-")
    parsed_date = F.regexp_replace(iso_text, r"^(\d\d)-", "19$1-").try_cast("date")
    # Clamp to exclusive bounds, then null them out. A year check would evaluate the regexes twice.
    lower_bound = F.lit(f"{FIRST_YEAR - 1}-12-31").cast("date")
    upper_bound = F.lit(f"{LAST_YEAR + 1}-01-01").cast("date")
    return F.nullif(
        F.nullif(
            F.least(F.greatest(parsed_date, lower_bound), upper_bound), lower_bound
        ),
        upper_bound,
    )


def parse_id(text: Column) -> Column:
    """Parse an id of up to 18 digits with an optional minus sign."""
    return F.regexp_extract(trim_whitespace(text), rf"^{_ID_PATTERN}\z", 0).try_cast(
        "bigint"
    )


def parse_grouped_id(text: Column) -> Column:
    """Parse an id that a spreadsheet formatted with thousands separators, such as ``4.711``."""
    return parse_id(replace_literals(text, {".": "", ",": ""}))


def parse_fractional_id(text: Column) -> Column:
    """Parse an id that was stored as a float, such as ``4711.0``, rounding half to even."""
    number = F.regexp_extract(trim_whitespace(text), rf"^{_ID_PATTERN}(?:\.\d+)?\z", 0)
    # Past the first decimal place, rounding depends only on whether any digit is non-zero.
    shortened = F.regexp_replace(number, r"(?<=\.\d)0*+[1-9]\d*", "1")
    return F.bround(null_if_empty(shortened).try_cast("decimal(20,2)")).cast("bigint")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text with the parser for ``data_type``, falling back to ``try_cast``."""
    if isinstance(data_type, DecimalType):
        return parse_number(text, data_type)
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, LongType):
        return parse_id(text)
    return text.try_cast(data_type)
