"""Tests for the CLI, shared scratch directories and limits on collected results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tillworks import cli, runtime
from tillworks.errors import OutputError, SummaryTooLargeError


def test_cli_runs_job_with_options(spark, small, tmp_path, capsys):
    result_path = tmp_path / "result"
    assert (
        cli.main(["item_frequency", small, "--top", "3", "--result", str(result_path)])
        == 0
    )
    assert (
        "order_count" in capsys.readouterr().out
        and pq.read_table(result_path).num_rows == 3
    )


def test_cli_reports_missing_input_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["regional_trend_forecast", str(tmp_path)]) == 1
    assert "sales_history" in capsys.readouterr().err


def test_every_job_requires_only_data_dir():
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        assert parser.parse_args([name, "data"]).job == name
    assert "dashboard_refresh" in parser.format_help()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(OutputError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_summary_raises_instead_of_truncating(spark):
    with pytest.raises(SummaryTooLargeError):
        runtime.collect_summary(spark.range(11), limit=10)


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(runtime.materialize(spark.range(1)))
    with runtime.scratch_scope(spark):
        inner_dir = get_table_dir(runtime.materialize(spark.range(1)))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_working_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), runtime.working_tables(spark) as materialize:
        table_dir = Path(
            urlparse(materialize(spark.range(1)).inputFiles()[0]).path
        ).parent
        assert table_dir.exists()
        raise ZeroDivisionError
    assert not table_dir.exists()
