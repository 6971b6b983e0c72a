"""Tests for building, exporting, sampling and upserting the sales table."""

import shutil
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import plain_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_json,
    read_rows,
    sql_to_pandas,
    to_pandas,
    write_sales,
    write_table,
)
from tillworks.errors import InputError, OutputError
from tillworks.operators import joins
from tillworks.plans import dashboard, dashboard_sql, ingest, ingest_sql
from tillworks.sources.csv import read_tolerant_csv
from tillworks.sources.schemas import RAW_CUSTOMERS, RAW_DETAILS, RAW_ORDERS
from tillworks.sources.tables import open_table, read_keyed_sales


@pytest.fixture
def csv_exports(tmp_path):
    """Synthetic exports in three dialects, with column aliases, ragged rows and a quoted newline."""
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "raw_order_details.csv").write_text(
        '"ORDERID";OrderDetailId;AMOUNT;UNITPRICE;TOTALPRICE;ITEMID\n'
        "1;10;2;10,5;1.234,56;7\n"
        "9;11;3\n"
        "1;12;1;1;1;7;surplus\n"
        "1;13;1;1;1;7;;surplus\n"
    )
    (export_dir / "raw_orders.csv").write_text(
        'ORDERID,Branch,DATE_,CUSTOMERID,TOTALBASKET\r\n1,S1,17/5/23,5,"21,0"\r\n2,S2,,5,1\r\n',
        encoding="utf-8-sig",
    )
    (export_dir / "raw_customers.csv").write_text(
        'USER_ID|GENDER|USERBIRTHDATE|ADDRESSTEXT\n5|K|1.1.85|"Işık ""B""\nBlok"\n',
        encoding="cp1254",
    )
    return export_dir


def test_builds_sales_table_from_csv_and_overwrites_on_rerun(
    spark, csv_exports, tmp_path
):
    output_dir = tmp_path / "out"
    ingest.build_sales_table(spark, str(csv_exports), str(output_dir), multiline=True)
    sales_df = ingest.build_sales_table(
        spark, str(csv_exports), str(output_dir), multiline=True
    )
    columns = (
        "orderdetailid totalprice itemcode branch_id date_ addresstext age".split()
    )
    assert_same_rows(
        sales_df.select(*columns).collect(),
        [
            (10, Decimal("1234.56"), "7", "S1", date(2023, 5, 17), 'Işık "B" Blok', 41),
            (11, None, None, None, None, None, None),
        ],
    )
    assert read_json(output_dir / "row_counts.json") == {
        "raw_order_details": 4,
        "raw_orders": 2,
        "raw_customers": 1,
        "sales_history": 2,
    }
    assert (
        read_json(output_dir / "input_faults.json")["raw_order_details"]["skipped_rows"]
        == 2
    )
    assert dashboard.overall_stats(
        spark, str(output_dir)
    ).first().total_revenue == Decimal("1234.56")


def make_order_lines(count: int) -> list[str]:
    return [
        "ORDERID;USERID;NAMESURNAME",
        *(f"{n};{n % 7};Name {n}" for n in range(count)),
    ]


def test_unclosed_quote_affects_at_most_one_row(spark, tmp_path):
    # Synthetic export with one deliberately malformed row.
    lines = make_order_lines(1000)
    lines[11] = '10;3;"Ali'
    (tmp_path / "raw_orders.csv").write_text("\n".join(lines))
    orders_df, skipped_count, unclosed_quote_count = open_table(
        spark, str(tmp_path), RAW_ORDERS
    )
    assert (orders_df.count(), skipped_count, unclosed_quote_count) == (1000, 0, 1)
    assert orders_df.where("orderid = 10").first().namesurname == "Ali"
    with pytest.raises(InputError, match="never closed"):
        open_table(spark, str(tmp_path), RAW_ORDERS, multiline=True)


def test_detects_header_and_dialect_per_part_file(spark, tmp_path):
    table_dir = tmp_path / "raw_order_details.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_text("ORDERID;AMOUNT;TOTALPRICE\n1;2;500\n")
    (table_dir / "b.csv").write_text(
        "\nOrderId,TOTALPRICE,AMOUNT,ITEMCODE\n2,700,3,ş\n", "cp1254"
    )
    (table_dir / "c.csv").write_text("")
    columns = ("orderid", "amount", "totalprice", "itemcode")
    details_df = open_table(spark, str(tmp_path), RAW_DETAILS, *columns).rows
    assert_same_rows(
        details_df.collect(), [(1, "2", "500", None), (2, "3", "700", "ş")]
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_large_export_is_split_across_partitions(spark, tmp_path, multiline):
    (tmp_path / "raw_orders.csv").write_text("\n".join(make_order_lines(20_000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    orders_df = read_tolerant_csv(session, str(tmp_path / "raw_orders.csv"), multiline)
    orders_pdf = to_pandas(
        orders_df.selectExpr("int(orderid)", "spark_partition_id() AS task")
    )
    assert (
        sorted(orders_pdf.orderid) == list(range(20_000))
        and orders_pdf.task.nunique() > 3
    )


def test_writes_nothing_if_export_or_join_key_is_missing(spark, csv_exports, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(InputError, match="raw_order_details"):
        ingest.build_sales_table(spark, str(tmp_path / "nowhere"), str(output_dir))
    (csv_exports / "raw_orders.csv").write_text("ORDERID;DATE_\n1;2020-01-01\n")
    with pytest.raises(
        InputError, match="raw_orders lacks the required columns: userid"
    ):
        ingest.build_sales_table(spark, str(csv_exports), str(output_dir))
    assert not output_dir.exists()


def test_rejects_output_dir_containing_input_or_unmanaged_files(
    spark, small, csv_exports
):
    with pytest.raises(OutputError, match="must not hold the input"):
        ingest.export_clean_csv(spark, str(csv_exports), str(csv_exports))
    with pytest.raises(OutputError, match="files that no job wrote"):
        ingest.export_clean_csv(spark, small, str(csv_exports))


def test_sales_table_round_trips_through_csv(spark, awkward, tmp_path):
    sales_df = ingest.build_sales_table(spark, awkward, str(tmp_path / "out"))
    shutil.copytree(
        tmp_path / "out" / "sales_history.csv", tmp_path / "in" / "sales_history.csv"
    )
    reloaded = read_keyed_sales(spark, str(tmp_path / "in")).collect()
    assert_same_rows(
        [row[:-1] for row in reloaded], sales_df.drop("year", "month", "age").collect()
    )
    assert len({row.row_key for row in reloaded}) == len(reloaded)


def test_customer_export_round_trips_special_characters(spark, tmp_path):
    # Synthetic values covering the characters that CSV writers commonly mishandle.
    texts = [
        '"',
        'a"b',
        '"x"',
        'a""\0"b',
        "a;b",
        "\\",
        'x\\";',
        "#1",
        "a\r\nb",
        " ",
        "null",
        "😀",
    ]
    rows = [
        {"userid": n, "username_": text, "addresstext": text}
        for n, text in enumerate(texts)
    ]
    data_dir = write_table(tmp_path / "in", RAW_CUSTOMERS, rows)
    exported_df = ingest.export_clean_csv(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        exported_df.select("userid", "username_", "addresstext").collect(),
        [(n, *[plain_text.sanitized(text)] * 2) for n, text in enumerate(texts)],
    )
    (part_file,) = (tmp_path / "out" / "raw_customers.csv").glob("part-*")
    lines = part_file.read_bytes().decode().split("\n")
    assert len(lines) == len(texts) + 2 and lines[0].startswith("userid;username_;")
    assert lines[2] == '1;"a""b";;;;;;;;;"a""b"' and lines[9] == "8;a  b;;;;;;;;;a  b"


def test_sampled_orders_keep_all_their_lines_and_customers(spark, awkward, tmp_path):
    order_counts_df = ingest.sample_whole_orders(spark, awkward, str(tmp_path), size=40)
    counts_sql = """
        SELECT orderid, count(*) AS order_rows,
            (SELECT count(*) FROM raw_order_details d WHERE d.orderid = o.orderid) AS detail_rows,
            (SELECT count(*) FROM raw_customers WHERE userid IN
                (SELECT userid FROM raw_orders r WHERE r.orderid = o.orderid)) AS customer_rows
        FROM raw_orders o GROUP BY orderid
    """
    assert_matches_sql(order_counts_df.drop("chosen"), counts_sql, awkward)
    order_ids = {row.orderid for row in order_counts_df.where("chosen").collect()}
    assert len(order_ids) == 40
    user_ids = {
        row["userid"]
        for row in read_rows(awkward, RAW_ORDERS)
        if row["orderid"] in order_ids
    }
    for table, key, sampled_ids in (
        (RAW_ORDERS, "orderid", order_ids),
        (RAW_DETAILS, "orderid", order_ids),
        (RAW_CUSTOMERS, "userid", user_ids),
    ):
        expected = [
            row.values() for row in read_rows(awkward, table) if row[key] in sampled_ids
        ]
        assert_same_rows(
            [row.values() for row in read_rows(str(tmp_path), table)], expected
        )


@pytest.mark.parametrize("rows", [300, 30_000])
def test_bootstrap_samples_uniformly_with_replacement_and_adds_jitter(
    spark, tmp_path, rows
):
    lines = [
        dict(
            amount=2,
            unitprice=n % 100,
            totalprice=n % 500 - 250,
            totalbasket=n % 2 or None,
        )
        for n in range(rows)
    ]
    data_dir = write_sales(tmp_path / "in", lines)
    size = 20_000
    sample_pdf = to_pandas(ingest.bootstrap_sales_table(spark, data_dir, size=size))
    assert sorted(sample_pdf.draw_no) == list(range(1, size + 1))
    expected_distinct = rows * (1 - (1 - 1 / rows) ** size)
    assert sample_pdf.orderdetailid.nunique() == pytest.approx(
        expected_distinct, rel=0.02
    )
    assert sample_pdf.orderdetailid.mean() == pytest.approx(rows / 2, rel=0.02)

    source_prices = sample_pdf.orderdetailid % 500 - 250
    noise = sample_pdf.totalprice - source_prices
    expected_std = 0.01 * source_prices.std()
    assert (
        noise.std() == pytest.approx(expected_std, rel=0.03)
        and abs(noise.mean()) < expected_std / 30
    )
    assert (sample_pdf.amount == 2).all() and sample_pdf.unitprice.min() == 0
    assert np.array_equal(
        sample_pdf.totalbasket.isna(), sample_pdf.orderdetailid % 2 == 0
    )


def test_bootstrap_is_deterministic_and_requires_force_to_overwrite(
    spark, small, tmp_path
):
    first_rows = ingest.bootstrap_sales_table(
        spark, small, str(tmp_path), size=50
    ).collect()
    with pytest.raises(OutputError):
        ingest.bootstrap_sales_table(spark, small, str(tmp_path), size=50)
    rerun_df = ingest.bootstrap_sales_table(
        spark, small, str(tmp_path), size=50, force=True
    )
    assert_same_rows(rerun_df.collect(), first_rows)
    assert (
        "addresstext" in pq.read_table(tmp_path / "sales_history.parquet").column_names
    )


def test_merge_is_idempotent_after_interrupted_run(spark, awkward, tmp_path):
    ingest.merge_export_into_history(spark, awkward, str(tmp_path))
    # Simulate the partial output of a run that was interrupted mid-write.
    uncommitted_dir = tmp_path / "merged_sales" / "000000000002-changes"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    merged_df = ingest.merge_export_into_history(spark, awkward, str(tmp_path))
    assert_matches_sql(merged_df, ingest_sql.MERGED_HISTORY, awkward)
    change_types = set(sql_to_pandas(ingest_sql.MERGED_HISTORY, awkward).change)
    assert change_types == {"kept", "replaced", "inserted"}


def test_dashboard_reads_merged_table(spark, small, tmp_path):
    merged_df = ingest.merge_export_into_history(spark, small, str(tmp_path / "merged"))
    merged_df.drop("change").write.parquet(
        str(tmp_path / "plain" / "sales_history.parquet")
    )
    dashboard_df = dashboard.dashboard_refresh(spark, str(tmp_path / "merged"))
    assert_matches_sql(dashboard_df, dashboard_sql.DASHBOARD, str(tmp_path / "plain"))


def write_exports(data_dir, lines) -> str:
    """Write the raw exports for a single order from (orderdetailid, itemcode) pairs."""
    write_table(data_dir, RAW_ORDERS, [{"orderid": 1, "userid": 1}])
    write_table(data_dir, RAW_CUSTOMERS, [{"userid": 1}])
    details = [
        {"orderdetailid": line_id, "orderid": 1, "itemcode": code}
        for line_id, code in lines
    ]
    return write_table(data_dir, RAW_DETAILS, details)


def collect_merged_lines(spark, data_dir, output_dir) -> list:
    merged_df = ingest.merge_export_into_history(spark, data_dir, str(output_dir))
    return merged_df.select("orderdetailid", "itemcode", "change").collect()


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_initial_merge_writes_each_row_once(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    history = [
        {"orderdetailid": line_id, "itemcode": "old"} for line_id in (1, 1, 2, 2, None)
    ]
    write_sales(tmp_path / "in", history)
    data_dir = write_exports(tmp_path / "in", [(2, None), (3, "new"), (3, "new")])
    expected = [(1, "old", "kept"), (3, "new", "inserted")] * 2
    expected += [(None, "old", "kept"), (2, None, "replaced")]
    for rows_per_commit in ([6], [6, 3]):
        assert_same_rows(
            collect_merged_lines(spark, data_dir, tmp_path / "out"), expected
        )
        commits = sorted(tmp_path.glob("out/merged_sales/*/_committed.json"))
        assert [read_json(commit)["rows"] for commit in commits] == rows_per_commit


def test_uncommitted_initial_merge_is_redone(spark, tmp_path):
    write_sales(tmp_path / "in", [{"itemcode": "old"}] * 2)
    collect_merged_lines(
        spark, write_exports(tmp_path / "in", [(0, "new")]), tmp_path / "out"
    )
    max(tmp_path.glob("out/merged_sales/*/_committed.json")).unlink()
    rerun_rows = collect_merged_lines(
        spark, write_exports(tmp_path / "in", [(1, "new")]), tmp_path / "out"
    )
    assert_same_rows(rerun_rows, [(0, "old", "kept"), (1, "new", "replaced")])


def test_merge_inserts_null_key_row_without_duplicating_on_rerun(spark, tmp_path):
    write_sales(tmp_path / "in", [{"orderdetailid": None, "itemcode": "old"}])
    data_dir = write_exports(tmp_path / "in", [(None, "new")])
    first_rows, rerun_rows = (
        collect_merged_lines(spark, data_dir, tmp_path / "out") for _ in range(2)
    )
    assert_same_rows(first_rows, [(None, "old", "kept"), (None, "new", "inserted")])
    assert len(rerun_rows) == len(set(rerun_rows))


def test_merge_accepts_merged_table_as_history(spark, tmp_path, monkeypatch):
    write_sales(tmp_path / "in", [{"itemcode": "old"}] * 2)
    for lines in ([], [(2, "newer")]):
        collect_merged_lines(
            spark, write_exports(tmp_path / "in", lines), tmp_path / "first"
        )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    data_dir = write_exports(tmp_path / "first", [(1, "newest")])
    expected = [(0, "old", "kept"), (1, "newest", "replaced"), (2, "newer", "kept")]
    assert_same_rows(
        collect_merged_lines(spark, data_dir, tmp_path / "second"), expected
    )
