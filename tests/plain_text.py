"""Pure-Python reference implementations of the text parsing rules, used to verify the Spark expressions."""

import re
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import regex

WHITESPACE = "".join(
    char for char in map(chr, range(0x3001)) if regex.match(r"\p{White_Space}", char)
)
HEADER_ALIASES = {
    "GENDER": "USERGENDER",
    "BRANCH": "BRANCH_ID",
    "CUSTOMERID": "USERID",
    "USER_ID": "USERID",
}


def number(text: str | None, precision: int = 18, scale: int = 4) -> Decimal | None:
    text = text or ""
    if "." in text and "," in text:
        text = text.replace(".", "")
    text = "".join(char for char in text if char not in WHITESPACE).replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    step = Decimal(1).scaleb(-scale)
    if Decimal(text).copy_abs() >= 10 ** (precision - scale) - step / 2:
        return None
    return Decimal(text).quantize(step, ROUND_HALF_UP)


def quantity(text: str | None) -> Decimal | None:
    return number(text, 12, 2)


def day(text: str | None) -> date | None:
    text = re.split("[ T]", (text or "").strip(WHITESPACE))[0]
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        year, month, day_of_month = text.split("-")
    elif re.fullmatch(r"[0-9]{1,2}([/.])[0-9]{1,2}\1([0-9]{2}|[0-9]{4})", text):
        day_of_month, month, year = re.split("[/.]", text)
    else:
        return None
    full_year = int(year) + (0 if len(year) == 4 else 2000 if int(year) <= 26 else 1900)
    try:
        return (
            date(full_year, int(month), int(day_of_month))
            if 1678 <= full_year <= 2261
            else None
        )
    except ValueError:
        return None


def identifier(text: str | None) -> int | None:
    text = (text or "").strip(WHITESPACE)
    return int(text) if re.fullmatch(r"-?[0-9]{1,18}", text) else None


def rounded_identifier(text: str | None) -> int | None:
    text = (text or "").strip(WHITESPACE)
    if not re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]+)?", text):
        return None
    return int(Decimal(text).to_integral_value(ROUND_HALF_EVEN))


def sanitized(text: str | None) -> str | None:
    text = re.sub("[\r\n\t]", " ", text or "").replace("\0", "")
    return re.sub('"+', '"', text).strip(WHITESPACE) or None


def fields(line: str, delimiter: str) -> list[str]:
    values = [""]
    at_field_start = True
    in_quotes = False
    index = 0
    while index < len(line):
        char, index = line[index], index + 1
        if in_quotes and char == '"' and line[index : index + 1] == '"':
            values[-1] += '"'
            index += 1
        elif char == '"' and (in_quotes or at_field_start):
            in_quotes = not in_quotes
        elif char == delimiter and not in_quotes:
            values.append("")
        else:
            values[-1] += char
        at_field_start = char == delimiter and not in_quotes
    return values


def parse_upload(content: bytes) -> tuple[str, str, list[str], list[list[str]]]:
    """Parse a delimited file and return its encoding, delimiter, column names and records."""
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "windows-1254", content.decode("cp1254", errors="replace")
    lines = [line for line in re.split("\r\n|\r|\n", text) if line.strip(WHITESPACE)]
    if not lines:
        return encoding, ",", [], []
    delimiter = ";" if ";" in lines[0] else max(",\t|", key=lines[0].count)
    column_names = [
        name.strip(WHITESPACE + '"').upper() for name in lines[0].split(delimiter)
    ]
    records = [fields(line, delimiter) for line in lines[1:]]
    return (
        encoding,
        delimiter,
        [HEADER_ALIASES.get(name, name) for name in column_names],
        records,
    )
