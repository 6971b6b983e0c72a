"""Check that streams pick up new files and recover from restarts without losing or duplicating rows."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    sql_to_pandas,
    write_sales,
)
from tillworks.errors import InputError
from tillworks.plans import ingest_sql, profitability
from tillworks.runtime import create_summary_df
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.schemas import RAW_DETAILS, SALES, SCORING_REQUESTS, TableSpec
from tillworks.streaming import jobs, jobs_sql
from tillworks.streaming.feed import running_streams


def write_stream_batches(
    source_dir: str,
    table: TableSpec,
    data_dir: Path,
    static_tables: tuple[str, ...] = (),
):
    """Write a table's rows in random order to two files, yielding the data directory after each."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True)
    for name in static_tables:
        shutil.copyfile(f"{source_dir}/{name}.parquet", data_dir / f"{name}.parquet")
    rows = read_rows(source_dir, table)
    random.Random(3).shuffle(rows)
    for part in range(2):
        pq.write_table(
            to_arrow_table(table, rows[part::2]), table_dir / f"part-{part}.parquet"
        )
        yield str(data_dir)


def wait_until(condition, timeout_seconds: int = 180) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.stream_monthly_revenue, jobs_sql.MONTHLY_REVENUE),
        (jobs.stream_customer_rfm, jobs_sql.CUSTOMER_RFM),
    ],
    ids=["revenue", "rfm"],
)
def test_aggregates_recover_from_failure_between_upsert_and_commit(
    spark, awkward, tmp_path, monkeypatch, job, sql
):
    batches = write_stream_batches(awkward, SALES, tmp_path / "in")
    output_dir = str(tmp_path / "out")
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, changes, version):
        original_upsert(table, changes, version)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        job(spark, next(batches), output_dir)
    data_dir = next(batches)
    assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)


def test_ingest_appends_only_new_lines(spark, awkward, tmp_path):
    for data_dir in write_stream_batches(
        awkward, RAW_DETAILS, tmp_path / "in", ("raw_orders", "raw_customers")
    ):
        sales_df = jobs.stream_sales_ingest(spark, data_dir, str(tmp_path / "out"))
        assert_matches_sql(sales_df, ingest_sql.SALES_TABLE, data_dir)


def test_replaying_uncommitted_batch_is_idempotent(spark, small, tmp_path):
    jobs.stream_sales_ingest(spark, small, str(tmp_path), batches=2)
    for commit_file in (tmp_path / "progress" / SALES.name / "commits").glob("*1*"):
        commit_file.unlink()
    sales_df = jobs.stream_sales_ingest(spark, small, str(tmp_path), batches=2)
    assert_matches_sql(sales_df, ingest_sql.SALES_TABLE, small)
    assert len(list((tmp_path / "sales_history.parquet").glob("batch=*"))) == 2


def test_resuming_replay_raises_if_source_table_changed(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    jobs.stream_monthly_revenue(
        spark, write_sales(tmp_path / "my data", [{}]), output_dir
    )
    with pytest.raises(InputError, match="has changed"):
        jobs.stream_monthly_revenue(
            spark, write_sales(tmp_path / "my data", [{}, {}]), output_dir
        )


def test_streaming_predictions_match_batch_job(spark, awkward, tmp_path):
    output_dir = tmp_path / "out"
    for data_dir in write_stream_batches(
        awkward, SCORING_REQUESTS, tmp_path / "in", (SALES.name,)
    ):
        streamed_df = jobs.stream_score_requests(spark, data_dir, str(output_dir))
    label_by_prediction = {1: "Profitable", 0: "Non-Profitable", None: "Invalid"}
    batch_df = profitability.batch_score_requests(
        spark, awkward, model_dir=str(output_dir / "models")
    )
    expected = [
        (*row[:2], label_by_prediction[row.prediction]) for row in batch_df.collect()
    ]
    assert_same_rows(streamed_df.collect(), expected)
    assert {row[2] for row in expected} == set(label_by_prediction.values())
    assert (
        len(list((output_dir / "models" / profitability.LOGISTIC_MODEL).iterdir())) == 1
    )


def test_follow_mode_picks_up_file_added_after_start(spark, small, tmp_path):
    table_dir = tmp_path / "in" / "sales_history.parquet"
    output_dir = tmp_path / "out"
    table_dir.mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        job = partial(
            jobs.stream_monthly_revenue, spark, str(table_dir.parent), str(output_dir)
        )
        future = pool.submit(job, follow=True)
        try:
            wait_until(running_streams)
            assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
            (table_dir / "late.parquet").symlink_to(f"{small}/sales_history.parquet")
            wait_until(
                (output_dir / "progress" / "monthly_revenue" / "commits" / "0").exists
            )
        finally:
            for query in running_streams():
                query.stop()
        assert_matches_sql(future.result(), jobs_sql.MONTHLY_REVENUE, small)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_each_uploaded_file_is_loaded_once(spark, tmp_path):
    upload_dir = tmp_path / "in" / "upload_files"
    output_dir = str(tmp_path / "out")
    upload_dir.mkdir(parents=True)
    content = "ORDERID;USERID;DATE_;AMOUNT;UNITPRICE;TOTALPRICE\n1;2;1.1.24;1;5;5\n"
    for file_id in (1, 2):
        (upload_dir / f"{file_id}_same.csv").write_text(content)
        load_log_df = jobs.stream_uploaded_files(
            spark, str(upload_dir.parent), output_dir, numbered=True
        )
    assert_same_rows(
        load_log_df.collect(), [(1, "loaded", 1, 0, 5), (2, "loaded", 1, 0, 5)]
    )
    assert sorted(
        sql_to_pandas("SELECT file_id FROM uploaded_sales", output_dir).file_id
    ) == [1, 2]


def test_keyed_table_keeps_latest_rows_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=3)
    expected_by_key = {}
    for step, keys in enumerate(["abb", "bc", "c", "aad", "d"]):
        table.upsert(
            create_summary_df(
                spark, [(key, step) for key in keys], "key string, step int"
            )
        )
        expected_by_key |= {key: [(key, step)] * keys.count(key) for key in keys}
        assert_same_rows(
            table.read().collect(),
            [row for rows in expected_by_key.values() for row in rows],
        )
    assert len(list(tmp_path.glob("*-snapshot"))) == 1


def test_keyed_table_deletes_own_expired_dirs_and_only_lists_others(spark, tmp_path):
    def upsert(table: KeyedTable, step: int) -> None:
        table.upsert(
            create_summary_df(spark, [(step % 2, step), (9, step)], "key int, step int")
        )

    upsert(KeyedTable(spark, str(tmp_path), ["key"]), 0)
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changed_rows=1)
    for step in (1, 2, 3):
        upsert(table, step)
    remaining_dirs = [
        path.name.removeprefix("0" * 11) for path in sorted(tmp_path.iterdir())
    ]
    assert remaining_dirs == ["0-changes", "2-snapshot", "3-changes", "3-snapshot"]
    assert [path[-9:] for path in table.expired_folders()] == ["0-changes"]
    assert_same_rows(table.read().collect(), [(0, 2), (1, 3), (9, 3)])
