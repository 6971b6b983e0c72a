"""Trimming, sanitising and case conversion of free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def replace_literals(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def trim_whitespace(text: Column, extra_chars: str = "") -> Column:
    """Strip Unicode whitespace and any ``extra_chars`` from both ends of the text."""
    return F.btrim(text, F.lit(WHITE_SPACE + extra_chars))


def is_blank(text: Column) -> Column:
    return trim_whitespace(text) == ""


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def sanitized(text: Column) -> Column:
    """Clean text so that it fits on a single CSV line.

    Line breaks and tabs become spaces, NULs are removed, repeated quotes are collapsed and the
    result is trimmed. An empty result becomes null.
    """
    single_line = replace_literals(text, {"\r": " ", "\n": " ", "\t": " ", "\0": ""})
    quotes_collapsed = F.when(
        text.contains('"'), F.regexp_replace(single_line, '""+', '"')
    )
    return null_if_empty(trim_whitespace(quotes_collapsed.otherwise(single_line)))


def to_upper_case(text: Column) -> Column:
    """Convert to upper case consistently, even under a Turkish JVM locale, where i would become İ."""
    return F.upper(replace_literals(text, {"i": "I"}))
