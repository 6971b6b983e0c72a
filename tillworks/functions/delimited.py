"""Encoding, delimiter, header and field parsing for delimited text whose dialect varies by row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.text import replace_literals, trim_whitespace, to_upper_case

LEGACY_ENCODING = "windows-1254"

# Maps alternative header names in source files to the sales table's column names.
HEADER_ALIASES = {
    "GENDER": "USERGENDER",
    "BRANCH": "BRANCH_ID",
    "CUSTOMERID": "USERID",
    "USER_ID": "USERID",
}

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def transcode_from_latin1(text: Column, encoding: str = LEGACY_ENCODING) -> Column:
    """Reinterpret text that was decoded as Latin-1 using the single-byte ``encoding``.

    Spark supports only a few charsets unless a session-wide legacy flag is set.
    """
    decoding_table = bytes(range(256)).decode(encoding, errors="replace")
    translations = {
        chr(byte): char for byte, char in enumerate(decoding_table) if chr(byte) != char
    }
    return F.translate(text, "".join(translations), "".join(translations.values()))


def decoded(content: Column, fallback: str = LEGACY_ENCODING) -> Column:
    """Decode bytes as UTF-8, stripping any BOM, or as ``fallback`` if they are not valid UTF-8."""
    utf8_text = F.regexp_replace(content.cast("string"), "^\ufeff", "")
    legacy_text = transcode_from_latin1(F.decode(content, "ISO-8859-1"), fallback)
    return F.when(is_utf8(content), utf8_text).otherwise(legacy_text)


def detect_delimiter(header: Column) -> Column:
    """Detect the delimiter from a header line.

    A semicolon takes precedence if present. Otherwise the most frequent of comma, tab and pipe is
    used, with ties broken in that order.
    """
    comma_count, tab_count, pipe_count = (
        F.regexp_count(header, F.lit(f"[{char}]")) for char in ",\t|"
    )
    return (
        F.when(header.contains(";"), ";")
        .when(pipe_count > F.greatest(comma_count, tab_count), "|")
        .when(tab_count > comma_count, "\t")
        .otherwise(",")
    )


def parse_header(header: Column, delimiter: Column) -> Column:
    """Parse a header into unquoted, trimmed, upper-case column names with aliases resolved."""
    aliases = F.create_map(
        *(F.lit(name) for pair in HEADER_ALIASES.items() for name in pair)
    )
    names = F.transform(
        split_plain(header, delimiter),
        lambda raw: to_upper_case(trim_whitespace(raw, '"')),
    )
    return F.transform(
        names, lambda name: F.coalesce(F.try_element_at(aliases, name), name)
    )


def split_plain(line: Column, delimiter: Column, limit: int = -1) -> Column:
    """Split on every delimiter, ignoring quotes. With a ``limit``, the last field holds the rest."""
    return F.split(line, F.concat(F.lit("\\"), delimiter), limit)


def split_quoted(line: Column, delimiter: Column) -> Column:
    """Split a line into fields, honouring quotes.

    A field that starts with a quote is quoted up to the next unescaped quote or the end of the
    line, then continues to the next delimiter. Any other quote is literal. Unlike ``from_csv``,
    this takes the delimiter from a column and keeps every field, so ragged rows can be detected.
    """
    pattern = F.concat(
        F.lit("\\"),
        delimiter,
        F.lit(f"((?:{_QUOTED_FIELD_PATTERN})?[^"),
        delimiter,
        F.lit("]*+)"),
    )
    fields = F.regexp_extract_all(F.concat(delimiter, line), pattern, 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        split_plain(line, delimiter)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace_literals(
        F.regexp_extract(field, f"^{_QUOTED_FIELD_PATTERN}", 1), {'""': '"'}
    )
    suffix = F.regexp_replace(field, f"^{_QUOTED_FIELD_PATTERN}", "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
