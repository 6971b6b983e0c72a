"""Test counts and fertility metrics against reference values, and filtering of synthetic junk."""

import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.support import (
    collect_id_text_pairs,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_matches_sql, assert_same_rows, sql_to_pandas, to_pandas
from tillworks.errors import InputError
from tillworks.llm import queries, queries_sql, vocabularies
from tillworks.llm.batches import TokenizedTexts
from tillworks.llm.fertility import COUNT_COLUMNS, drop_rejected, evaluate_documents
from tillworks.runtime import create_summary_df

LATIN_TO_GREEK = str.maketrans("abdefghiklmnoprstu", "αβδεφγηικλμνοπρστυ")


@pytest.fixture(scope="module")
def pieces() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def test_computes_counts_and_metrics_for_short_texts(spark, pieces):
    text = "a b c\n \na b c\n \n#<é> 𓀀 x"
    actual = (
        evaluate_documents(create_documents_df(spark, [(1, text), (2, None)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [[row[name] for name in COUNT_COLUMNS] for row in actual] == [
        [8, 13, 3, 1, 6],
        [0] * 5,
    ]
    ids = [token for word in words_of(text) for token in pieces.encode(word)]
    entropy = -sum(
        n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
    )
    expected = (
        13 / len(ids),
        sum(map(pieces.is_byte, ids)) / len(ids),
        entropy / math.log2(len(ids)),
    )
    metrics = (
        actual[0].chars_per_token[0],
        actual[0].fallback_share[0],
        actual[0].token_entropy[0],
    )
    assert metrics == pytest.approx(expected) and expected[1] > 0


def test_applies_separate_bounds_per_script(spark):
    rng = random.Random(0)
    junk_by_metric = {
        "chars_per_token": " ".join(rng.randbytes(6).hex() for _ in range(100)),
        "fallback_share": " ".join(
            word + chr(0x13000 + n)
            for n, word in enumerate(generate_text(0, 99).split())
        ),
        "token_entropy": " ".join(
            f"{word} the the" for word in generate_text(0, 99).split() if len(word) > 3
        ),
    }
    clean_rows = [("en", generate_text(n, 120)) for n in range(60)] + [
        (None, generate_text("a", 120)),
        ("rare", generate_text("b", 120)),
    ]
    clean_rows += [
        ("el", generate_text(n, 120).translate(LATIN_TO_GREEK)) for n in range(40)
    ]
    rows = [(None, *row) for row in clean_rows] + [
        (n, "rare", text) for n, text in enumerate(junk_by_metric.values())
    ]
    evaluated_df = evaluate_documents(
        create_summary_df(spark, rows, "doc_id bigint, lang string, text string")
    )
    rejected = dict(
        evaluated_df.where("NOT kept").select("doc_id", "outside").collect()
    )
    assert rejected.keys() == {0, 1, 2} and all(
        name in rejected[n] for n, name in enumerate(junk_by_metric)
    )
    assert dict(evaluated_df.groupBy("script").count().collect()) == {
        "Latin": 65,
        "Greek": 40,
    }


def test_duplicates_do_not_skew_bounds(spark):
    junk = " ".join(f"{word}###" for word in generate_text("junk", 100).split())
    rows = [(n, generate_text(n, 120)) for n in range(40)] + [
        (n, junk) for n in range(40, 200)
    ]
    valid_df = evaluate_documents(create_documents_df(spark, rows)).where("kept")
    assert sorted(row.doc_id for row in valid_df.collect()) == list(range(40))


def test_base_rule_thresholds_and_edge_case_rows(spark):
    half_repeated = (
        f"{generate_text('a', 25)} {generate_text('b', 50)} {generate_text('a', 25)}"
    )
    valid_rows = [(1, generate_text(1, 50)), (2, half_repeated)]
    invalid_rows = [
        (3, generate_text(3, 49)),
        (
            4,
            f"{generate_text('a', 25)} {generate_text('b', 49)} {generate_text('a', 25)}",
        ),
    ]
    valid_df = drop_rejected(
        create_documents_df(spark, valid_rows + invalid_rows + make_edge_case_rows())
    )
    assert_same_rows(
        collect_id_text_pairs(valid_df),
        valid_rows
        + [row for row in make_edge_case_rows() if len(words_of(row[1])) >= 50],
    )


def test_empty_input(spark):
    assert evaluate_documents(create_documents_df(spark, [])).collect() == []


def test_full_word_cache_does_not_change_token_ids(spark, pieces):
    vocabulary = vocabularies.broadcast_vocabulary(
        spark, "piece_bpe_32k.model", None, 3000
    ).value
    for text in (generate_text(n % 3, 200) for n in range(7)):
        assert vocabulary.encode_words(TokenizedTexts.split(pa.array([text])))[
            0
        ].tolist() == pieces.encode(text)
    with pytest.raises(InputError, match="missing.json"):
        vocabularies.broadcast_vocabulary(spark, "missing.json")


def test_full_table_retains_high_quality_documents(spark, medium):
    evaluated_df = queries.quality_verdicts(spark, medium)
    assert_matches_sql(
        evaluated_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        queries_sql.TEXT_COUNTS,
        medium,
    )
    labelled_pdf = to_pandas(evaluated_df.where("NOT base_failed")).merge(
        sql_to_pandas("FROM labels", medium)
    )
    retention_rate = labelled_pdf.groupby("quality").kept.mean()
    assert retention_rate[1] > 0.99 and retention_rate[0] < 0.3
