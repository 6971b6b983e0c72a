"""Test that each pipeline stage removes the data injected for it and that the rest is packed."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tillworks.runtime import create_summary_df


def write_data_dir(spark, data_dir, rows) -> str:
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text"),
    }
    create_documents_df(spark, rows).withColumns(metadata_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_summary_df(
        spark, [(1, generate_text("item", 25))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def inputs(monkeypatch) -> dict[str, list]:
    """Capture the input rows of each stage, keyed by stage name."""
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs[name] = docs.collect()
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_applies_every_stage(spark, tmp_path, inputs):
    rows = [
        (n, f"{generate_text(n, 120)}\nPrinted on day {n} by the house press")
        for n in range(5)
    ]
    rows += [
        (10, "too short"),
        (11, generate_text(0, 120).upper()),
        (12, f"so {replace_random_words(generate_text(1, 120), 0, 1)}"),
        (
            13,
            f"{generate_text(13, 60)} {generate_text('item', 25)} {generate_text(-13, 60)}",
        ),
        *make_edge_case_rows(),
    ]
    packed = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows)).collect()
    ids_by_stage = [
        {row.doc_id for row in stage_rows} for stage_rows in inputs.values()
    ]
    assert [
        before - after
        for before, after in zip(ids_by_stage, ids_by_stage[1:], strict=False)
    ] == [
        {10, 900, 901, 902, 904, 905},
        set(),
        {11, 12},
        {13},
    ]
    packing_input = inputs["packing"]
    assert (
        packing_input[0].asDict().keys() == inputs["quality_rules"][0].asDict().keys()
    )
    assert [row.doc_id for row in packing_input if "Printed" in row.text] == [0]
    assert (
        all(row.n_chars == len(row.text) for row in packing_input)
        and len(packing_input) == 9
    )
    assert {piece.doc_id for piece in packed} == ids_by_stage[-1]


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
