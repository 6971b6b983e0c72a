"""Tests for parsing numbers, dates, IDs and delimited fields. All malformed input is synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import plain_text
from tillworks.functions import dates, delimited, parsing, text
from tillworks.functions.bands import Bins
from tillworks.runtime import create_summary_df


@pytest.fixture
def apply(spark):
    def apply_to_values(function, values, data_type="string"):
        df = create_summary_df(spark, zip(values), f"value {data_type}").repartition(1)
        return dict(df.select("value", function(F.col("value"))).collect())

    return apply_to_values


def generate_random_strings(tokens, count=3000, longest=7):
    rng = random.Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    }


def test_parse_number_handles_decimal_and_thousands_separators(apply):
    expected = {
        "1.234,56": Decimal("1234.56"),
        "1 234,5": Decimal("1234.5"),
        "78,9": Decimal("78.9"),
        "1.000": Decimal(1),
        "1,234.56": Decimal("1.2346"),
        "-0,00005": Decimal("-0.0001"),
        "5,383E+03": Decimal(5383),
        "99999999999999,99994": Decimal("99999999999999.9999"),
        "0e99999999999": Decimal(0),
        "7e-2147483648": Decimal(0),
        **dict.fromkeys(
            ["99999999999999,99995", "1e2147483647", "1.2.3", "nan", "inf", "7d"]
        ),
        **dict.fromkeys(["", ".", "-", "١٢", None]),
    }
    assert apply(parsing.parse_number, expected) == expected


def test_parse_date_accepts_iso_and_day_first_formats(apply):
    expected = {
        "17/5/23": date(2023, 5, 17),
        "05/01/2020": date(2020, 1, 5),
        "1.1.26": date(2026, 1, 1),
        "1.1.27": date(1927, 1, 1),
        "29.02.2024 9:57": date(2024, 2, 29),
        "\t2025-01-06T12:18:00 ": date(2025, 1, 6),
        "1678-01-01": date(1678, 1, 1),
        **dict.fromkeys(
            ["29.02.2023", "1677-12-31", "2262-01-01", "2020-1-1", "1/1.2020"]
        ),
        **dict.fromkeys(["1/1/0020", "1/1/202", "2020-01-01\t1", "45871", "", None]),
    }
    assert apply(parsing.parse_date, expected) == expected


def test_malformed_ids_are_rounded_or_stripped_of_separators(apply):
    raw_ids = ["2.5", "3.5", "1.234", "-2.5", "2.50000000000000000000001"]
    assert list(map(apply(parsing.parse_fractional_id, raw_ids).get, raw_ids)) == [
        2,
        4,
        1,
        -2,
        3,
    ]
    parsed_ids = apply(parsing.parse_grouped_id, raw_ids)
    assert list(map(parsed_ids.get, raw_ids)) == [25, 35, 1234, -25, None]


@pytest.mark.parametrize(
    ("function", "plain", "pieces"),
    [
        (
            parsing.parse_number,
            plain_text.number,
            [*"0159.,-+eE \xa0\n", "000", "99999"],
        ),
        (parsing.parse_id, plain_text.identifier, [*"019-+. \n", "123456789"]),
        (
            parsing.parse_fractional_id,
            plain_text.rounded_identifier,
            [*"012559-. ", ".5", "000"],
        ),
        (
            parsing.parse_date,
            plain_text.day,
            [*"/.- T1", "1/", "2.", "31/", "02-", "2024-", "29"],
        ),
        (text.sanitized, plain_text.sanitized, list('a"" \r\n\t\0\\\xa0\x85\x1fİ')),
    ],
)
def test_expressions_match_python_reference(apply, function, plain, pieces):
    values = generate_random_strings(pieces)
    assert apply(function, values) == {value: plain(value) for value in values}


@pytest.mark.parametrize("delimiter", ";,\t|")
def test_split_quoted_matches_python_reference(apply, delimiter):
    lines = generate_random_strings(
        [*'ab "\\\x85', '""', delimiter, delimiter + '"'], longest=10
    )
    lines.add('"' + 'x""' * 20_000)
    actual = apply(lambda line: delimited.split_quoted(line, F.lit(delimiter)), lines)
    assert actual == {line: plain_text.fields(line, delimiter) for line in lines}


def test_whitespace_matches_unicode_property():
    assert text.WHITE_SPACE == plain_text.WHITESPACE


def test_utf8_and_cp1254_decode_to_same_text(apply):
    contents = ["İşğ".encode(), "İşğ".encode("utf-8-sig"), "İşğ".encode("cp1254")]
    assert set(apply(delimited.decoded, contents, "binary").values()) == {"İşğ"}
    all_bytes = bytes(range(256))
    decoded = apply(delimited.decoded, [all_bytes], "binary")
    assert decoded == {all_bytes: all_bytes.decode("cp1254", errors="replace")}


def test_calendar_labels_are_null_for_null_date(apply):
    days = [date(2024, 12, 1), None]
    assert apply(dates.day_name, days, "date") == {days[0]: "Sunday", None: None}
    labels = apply(
        lambda day: dates.month_index_to_label(dates.month_index(day)), days, "date"
    )
    assert labels == {days[0]: "2024-12", None: None}


@pytest.mark.parametrize(
    ("closed", "labels"),
    [("lower", ["low", "high", None]), ("upper", [None, "low", "high"])],
)
def test_bins_include_only_closed_edge(apply, closed, labels):
    bins = Bins((0, 10, 20), ("low", "high"), closed)
    expected = {
        -1: None,
        **dict(zip(bins.edges, labels, strict=True)),
        21: None,
        None: None,
    }
    assert apply(bins.label, expected, "int") == expected
