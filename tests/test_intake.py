"""Tests for uploads, malformed files and metric reports. All malformed inputs are synthetic."""

import json
import re
from decimal import Decimal

import pytest

from tests import plain_text
from tests.support import (
    assert_same_rows,
    read_json,
    read_rows,
    sql_to_pandas,
    write_table,
)
from tillworks.errors import InputError
from tillworks.plans import intake
from tillworks.sources.schemas import (
    DAMAGED_LINES,
    FLAT_FILE_FIELDS,
    METRIC_REPORTS,
    UPLOADS,
)
from tillworks.streaming.jobs import stream_uploaded_files

HEADER = "ORDERID;USERID;DATE_;AMOUNT;UNITPRICE;TOTALPRICE"
EDGE_CASE_FILES = [
    b"",
    b" \r\n\t\n",
    b"\xef\xbb\xbf",
    HEADER.encode(),
    b"\xef\xbb\xbf" + HEADER.encode() + b"\n1;2;3;4;5;\xfd",
    b"ORDERID;AMOUNT\n1;2\n",
    b"a|b\tc,d|e\tf\n1\n",
    f'\n\n{HEADER};itemid;City;CITY\r1;2;1.1.20;1;2;3;007;"a;""b"x; y\r\r4;5\r1;;;;;;;;;'.encode(),
    (HEADER.replace("USERID", ' "customerid" ') + "\n1;2;3;4;5;6,5" * 4500).encode(),
]
EDGE_CASE_LINES = [
    "",
    " \xa0",
    ";" * 23,
    ";" * 30,
    '2.5;3.5;"1,5";' + ";" * 17 + '"a;b";2020;1; 33 ',
    '4.711; 12 ;"unclosed;' + ";" * 25,
    ";".join(FLAT_FILE_FIELDS),
]
LOADED_COLUMN_PARSERS = {
    **dict.fromkeys(("ORDERDETAILID", "ORDERID", "USERID"), plain_text.identifier),
    "DATE_": plain_text.day,
    "AMOUNT": plain_text.quantity,
    **dict.fromkeys(("UNITPRICE", "TOTALPRICE"), plain_text.number),
    **dict.fromkeys(
        ("ITEMCODE", "BRANCH_ID", "USERGENDER", "CITY", "ADDRESSTEXT"),
        lambda text: text or None,
    ),
}
NUMERIC_COLUMN_PARSERS = {
    "amount": plain_text.quantity,
    **dict.fromkeys(("unitprice", "totalprice", "totalbasket"), plain_text.number),
    "age": plain_text.quantity,
}
IDS = ("orderid", "orderdetailid", "itemid", "userid")
DATES = ("date_", "userbirthdate")


@pytest.fixture(scope="module")
def contents(medium) -> dict[int, bytes]:
    base_files = {row["file_id"]: row["content"] for row in read_rows(medium, UPLOADS)}
    return base_files | dict(enumerate(EDGE_CASE_FILES, start=max(base_files) + 1))


@pytest.fixture(params=["table", "folder"])
def uploaded(request, contents, tmp_path) -> str:
    data_dir = tmp_path / "in"
    if request.param == "table":
        rows = (
            {"file_id": n, "file_name": "a.csv", "content": contents[n]}
            for n in contents
        )
        return write_table(data_dir, UPLOADS, rows)
    (data_dir / "upload_files").mkdir(parents=True)
    for file_id, content in contents.items():
        (data_dir / "upload_files" / f"{file_id}_sales 100%+.csv").write_bytes(content)
    return str(data_dir)


@pytest.fixture(scope="module")
def lines(medium) -> list[str]:
    return [
        row["line_text"] for row in read_rows(medium, DAMAGED_LINES)
    ] + EDGE_CASE_LINES


@pytest.fixture
def damaged(lines, tmp_path) -> str:
    rows = ({"line_no": n, "line_text": text} for n, text in enumerate(lines))
    return write_table(tmp_path / "in", DAMAGED_LINES, rows)


def load(content: bytes) -> tuple[list[dict], int] | None:
    """Return a file's typed records and skipped count, or None if it lacks required columns."""
    _, _, columns, records = plain_text.parse_upload(content)
    if not set(HEADER.split(";")) <= set(columns):
        return None
    rows = []
    for record in (record for record in records if len(record) <= len(columns)):
        fields = dict(
            reversed(list(zip(columns, record + [""] * len(columns), strict=False)))
        )
        fields.setdefault("ITEMCODE", fields.get("ITEMID"))
        rows.append(
            {
                name: parse(fields.get(name))
                for name, parse in LOADED_COLUMN_PARSERS.items()
            }
        )
    return rows, len(records) - len(rows)


def fields_to_record(values: list[str]) -> dict[str, str]:
    return dict(zip(FLAT_FILE_FIELDS, values + [""] * 24, strict=False))


def test_profiles_csv_dialects(spark, uploaded, contents):
    expected = []
    for file_id, content in contents.items():
        encoding, delimiter, columns, records = plain_text.parse_upload(content)
        short_count = sum(len(record) < len(columns) for record in records)
        long_count = sum(len(record) > len(columns) for record in records)
        expected.append(
            (
                file_id,
                encoding,
                delimiter,
                columns,
                len(records),
                short_count,
                long_count,
            )
        )
    assert_same_rows(
        intake.profile_csv_dialects(spark, uploaded, numbered=True).collect(), expected
    )


def test_loads_uploaded_files(spark, uploaded, contents, tmp_path):
    results = {file_id: load(content) for file_id, content in contents.items()}
    accepted = {file_id: result for file_id, result in results.items() if result}
    expected = [
        (file_id, *row.values())
        for file_id, (rows, _) in accepted.items()
        for row in rows
    ]
    loaded_df = intake.load_uploaded_files(
        spark, uploaded, str(tmp_path / "out"), numbered=True
    )
    assert_same_rows(loaded_df.collect(), expected)
    assert read_json(tmp_path / "out" / "upload_summary.json") == {
        "loaded_files": len(accepted),
        "refused_files": len(results) - len(accepted),
        "loaded_records": len(expected),
        "skipped_records": sum(skipped for _, skipped in accepted.values()),
    }


def test_streaming_ledger_records_each_file_exactly_once(spark, uploaded, contents):
    expected = []
    for file_id, content in contents.items():
        rows, skipped = load(content) or ([], 0)
        revenue = sum((row["TOTALPRICE"] or 0 for row in rows), Decimal(0))
        status = "loaded" if load(content) else "refused"
        expected.append((file_id, status, len(rows), skipped, revenue))
    assert_same_rows(
        stream_uploaded_files(spark, uploaded, numbered=True).collect(), expected
    )


def test_file_ids_are_unique_regardless_of_file_name(spark, tmp_path):
    data_dir = tmp_path / "my data"
    output_dir = tmp_path / "out"
    (data_dir / "upload_files" / "archive").mkdir(parents=True)
    for name in ("2024_jan.csv", "2024_feb.csv", "_march.csv", ".april.csv.part"):
        (data_dir / "upload_files" / name).write_text(f"{HEADER}\n1;2;1.1.24;1;5;5\n")
    assert (
        intake.load_uploaded_files(spark, str(data_dir), str(output_dir)).count() == 3
    )
    ledger_pdf = sql_to_pandas("FROM upload_ledger", str(output_dir))
    assert dict(zip(ledger_pdf.file_name, ledger_pdf.status, strict=True)) == {
        **dict.fromkeys(["2024_jan.csv", "2024_feb.csv", "_march.csv"], "loaded"),
        **dict.fromkeys([".april.csv.part", "archive"], "ignored"),
    }
    expected = ledger_pdf[["file_id", "loaded_records"]].to_numpy().tolist()
    profile_df = intake.profile_csv_dialects(spark, str(data_dir))
    assert_same_rows(profile_df.select("file_id", "record_count").collect(), expected)
    streamed_df = stream_uploaded_files(spark, str(data_dir))
    assert_same_rows(
        streamed_df.select("file_id", "loaded_records").collect(), expected
    )
    with pytest.raises(InputError, match="receipt number 2024"):
        intake.load_uploaded_files(spark, str(data_dir), numbered=True)


def test_load_fails_if_all_files_are_rejected(spark, tmp_path):
    data_dir = write_table(
        tmp_path, UPLOADS, [{"file_id": 1, "file_name": "a", "content": b"a;b\n1"}]
    )
    with pytest.raises(InputError, match="no uploaded file"):
        intake.load_uploaded_files(spark, data_dir)


def test_recovery_keeps_every_line(spark, damaged, lines, tmp_path):
    expected = []
    for line_no, text in enumerate(lines):
        fields = fields_to_record(text.split(";", 23))
        ids = [plain_text.identifier(re.sub("[.,]", "", fields[name])) for name in IDS]
        numbers = [
            parse(fields[name]) for name, parse in NUMERIC_COLUMN_PARSERS.items()
        ]
        dates = [plain_text.day(fields[name]) for name in DATES]
        raw_values = fields["addresstext"], fields["age"]
        expected.append(
            (line_no, text.count(";") + 1, *ids, *numbers, *dates, *raw_values)
        )
    recovered_df = intake.recover_ragged_rows(spark, damaged, str(tmp_path / "out"))
    assert_same_rows(recovered_df.collect(), expected)
    report = read_json(tmp_path / "out" / "recovery_report.json")
    assert report["lines_read"] == len(lines)
    assert report["missing_after"]["orderid"] == sum(row[2] is None for row in expected)


def test_recovery_fails_on_empty_input(spark, empty):
    with pytest.raises(InputError, match="no lines"):
        intake.recover_ragged_rows(spark, empty)


def test_repair_conforms_rows_to_schema(spark, damaged, lines):
    expected = []
    for line_no, text in enumerate(lines):
        plain = text.split(";")
        quoted = plain_text.fields(text, ";")
        method = "padded" if len(plain) < 24 else "truncated"
        values = plain
        if 24 in (len(plain), len(quoted)):
            method, values = (
                ("plain", plain) if len(plain) == 24 else ("quoted", quoted)
            )
        fields = fields_to_record(values)
        measures = [
            parse(fields[name])
            for name, parse in NUMERIC_COLUMN_PARSERS.items()
            if name != "age"
        ]
        if text.strip(plain_text.WHITESPACE):
            expected.append((line_no, method, list(fields.values()), *measures))
    assert_same_rows(intake.repair_rows_to_schema(spark, damaged).collect(), expected)


def test_repairs_text_file_using_backup_header_as_schema(spark, tmp_path):
    data_dir = tmp_path / "in"
    backup_path = tmp_path / "backup.csv"
    data_dir.mkdir()
    (data_dir / "damaged_lines.txt").write_bytes(
        b'garbled\n4;5,5\n\n6;7;\xfe;9\n"a;b";1;c\n'
    )
    with pytest.raises(InputError, match="header"):
        intake.repair_rows_to_schema(spark, str(data_dir), header_path=str(backup_path))
    backup_path.write_text("ORDERID;AMOUNT;CITY\n1;2;3\n")
    assert_same_rows(
        intake.repair_rows_to_schema(
            spark, str(data_dir), header_path=str(backup_path)
        ).collect(),
        [
            (1, "padded", ["4", "5,5", ""], Decimal("5.5")),
            (3, "truncated", ["6", "7", "ş"], Decimal(7)),
            (4, "quoted", ["a;b", "1", "c"], Decimal(1)),
        ],
    )


def test_audit_profiles_each_column_before_and_after_repair(
    spark, damaged, lines, tmp_path
):
    code_columns = (
        "itemcode branch_id username_ region city district status_ usergender".split()
    )
    repairs = {
        **dict.fromkeys(FLAT_FILE_FIELDS, ("none", str)),
        **{name: ("number", parse) for name, parse in NUMERIC_COLUMN_PARSERS.items()},
        **dict.fromkeys(DATES, ("date", plain_text.day)),
        **dict.fromkeys(IDS, ("id", plain_text.rounded_identifier)),
        **dict.fromkeys(
            code_columns, ("code", lambda text: text.strip(plain_text.WHITESPACE))
        ),
    }
    records = [
        plain_text.fields(text, ";")
        for text in lines
        if text.strip(plain_text.WHITESPACE)
    ]
    valid_rows = [fields_to_record(record) for record in records if len(record) <= 24]
    expected = []
    for name, (repair_type, repair) in repairs.items():
        before = [row[name] for row in valid_rows]
        after = [repair(text) if text else None for text in before]
        counts = before.count(""), after.count(None), len(set(after) - {None})
        expected.append((name, repair_type, len(valid_rows), *counts))
    assert_same_rows(
        intake.repair_audit(spark, damaged, str(tmp_path / "out")).collect(), expected
    )
    report = {
        row["column_name"]: row
        for row in read_json(tmp_path / "out" / "repair_audit.json")
    }
    assert (report["date_"]["type_before"], report["date_"]["type_after"]) == (
        "string",
        "date",
    )


def test_normalizes_object_and_array_metric_reports(spark, tmp_path):
    valid_reports = {
        ' {"lineär": {"Accuracy": 1, "precision": 0.5, "auc": null, "ROC-AUC": 0.9}}\n': [
            ("LINEÄR", 1.0, 0.5, None)
        ],
        '{"a": {"f1": "0.5"}, "a": {"test": {"f1": 0.5}, "accuracy": 7.5e-1}}': [
            ("A", 0.0, None, 0.0),
            ("A", 0.75, 0.0, 0.0),
        ],
        '[{"Model": "b", "accuracy": 0.1, "Accuracy": 0.2, "precision": 0.3, "auc": true}]': [
            ("b", 0.2, 0.0, None)
        ],
        '[{"Model": null, "f1": [1]}, {}]': [
            ("Unknown", 0.0, None, 0.0),
            ("Unknown", 0.0, 0.0, 0.0),
        ],
        "[]": [],
        "{}": [],
    }
    invalid_reports = [
        None,
        "",
        "3",
        "null",
        '{"a": 1}',
        '{"a": {}, "b": null}',
        "[{}, null]",
        "[[]]",
    ]
    invalid_reports += [
        '{"a": {}',
        "[{}] x",
        "[{}], [{}]",
        "{'a': {}}",
        '[{"f1": NaN}]',
        '{"a": "{}"}',
    ]
    bodies = [*valid_reports, *invalid_reports]
    rows = ({"report_id": n, "body": body} for n, body in enumerate(bodies))
    data_dir = write_table(tmp_path / "in", METRIC_REPORTS, rows)
    assert_same_rows(
        intake.normalize_metric_reports(
            spark, data_dir, str(tmp_path / "out")
        ).collect(),
        [
            (n, *model)
            for n, models in enumerate(valid_reports.values())
            for model in models
        ],
    )
    part_files = (tmp_path / "out" / "unreadable_reports.jsonl").glob("part-*")
    records = "".join(part_file.read_text() for part_file in part_files).splitlines()
    rejected_bodies = [json.loads(record)["body"] for record in records]
    assert sorted(rejected_bodies, key=str) == sorted(invalid_reports, key=str)


def test_reads_metric_reports_from_run_subdirectories(spark, tmp_path):
    run_dir = tmp_path / "metric_reports" / "monday"
    run_dir.mkdir(parents=True)
    (run_dir / "comparison.json").write_text('{"tree": {\n"accuracy": 0.5}}')
    assert intake.normalize_metric_reports(spark, str(tmp_path)).first()[1:] == (
        "TREE",
        0.5,
        0,
        0,
    )
