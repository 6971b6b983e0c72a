"""Test SimHash and its index against their definitions, and detection of injected leaks."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_id_text_pairs,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, sql_to_pandas, to_pandas
from tillworks.llm import queries, simhash
from tillworks.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    flag_documents,
)
from tillworks.runtime import create_summary_df


def create_benchmark_df(spark, rows):
    return create_summary_df(spark, rows, "item_id bigint, text string")


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_simhash_bits_are_majority_votes(spark):
    rng = random.Random(0)
    hash_lists = [
        [rng.getrandbits(64) for _ in range(size)] for size in range(1, 64, 2)
    ]
    rows = [(len(hashes), list(map(signed, hashes))) for hashes in hash_lists]
    df = create_summary_df(spark, rows, "size int, hashes array<bigint>")

    def bitwise_majority(hashes: list[int]) -> int:
        return sum(
            (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
            for bit in range(64)
        )

    actual = simhash.with_simhash(df, "hashes", 63, ["size"]).collect()
    assert_same_rows(
        actual,
        [(len(hashes), signed(bitwise_majority(hashes))) for hashes in hash_lists],
    )


@pytest.mark.parametrize("radius", [0, 3, 8, 9, 15])
def test_fingerprints_within_hamming_radius_share_an_index_key(spark, radius):
    rng = random.Random(radius)
    evenly_spaced = [
        [(shift + 64 * n // radius) % 64 for n in range(radius)] for shift in range(64)
    ]
    bit_flips = evenly_spaced + [rng.sample(range(64), radius) for _ in range(500)]
    rows = [
        (
            signed(bits := rng.getrandbits(64)),
            signed(bits ^ sum(1 << n for n in positions)),
        )
        for positions in bit_flips
    ]
    pairs_df = create_summary_df(spark, rows, "one bigint, other bigint")
    probes = simhash.probe_keys("one", "7", radius)
    for table, expected in (("7", len(rows)), ("5", 0)):
        shares_key = F.arrays_overlap(
            probes, simhash.index_keys("other", table, radius)
        )
        assert pairs_df.where(shares_key).count() == expected


def test_sharded_index_finds_items_of_any_length_at_any_offset(spark):
    items = {
        length: generate_text(f"item {length}", length)
        for length in [*range(5, 75), 300]
    }
    rows = [
        (
            length * 100 + offset,
            f"{generate_text(offset, offset)} {item} {generate_text(length, offset % 2 * 9)}",
        )
        for length, item in items.items()
        for offset in range(9)
    ]
    docs = create_documents_df(spark, rows)
    config = DecontaminationConfig(index_rows=40_000)
    flagged_df = flag_documents(docs, create_benchmark_df(spark, items.items()), config)
    assert_same_rows(
        flagged_df.collect(),
        [(doc_id, True, 1, doc_id // 100, 1.0) for doc_id, _ in rows],
    )


def test_similarity_is_weighted_containment_of_item_shingles(spark):
    preamble = generate_text("preamble", 24)
    first = generate_text("first", 30)
    second = generate_text("second", 30)
    item = f"{preamble} {first}"
    rows = [
        (0, item.upper().replace(" ", ",\n")),
        (1, f"{generate_text('lead', 9)} {item.split(' ', 3)[3]}"),
        (2, f"{preamble} {generate_text('other', 30)}"),
        (3, " ".join(reversed(item.split()))),
        *(
            (
                n,
                f"{generate_text(n, n)} {replace_random_words(item, n, 1)} {generate_text(-n, 20)}",
            )
            for n in range(10, 50)
        ),
    ]
    benchmark_df = create_benchmark_df(spark, [(1, item), (2, f"{preamble} {second}")])
    actual = to_pandas(
        flag_documents(create_documents_df(spark, rows), benchmark_df)
    ).set_index("doc_id")
    truncated_similarity = 1 - 3 * math.log(2) / (20 * math.log(2) + 30 * math.log(3))
    assert list(actual.similarity[[0, 1, 2, 3]]) == pytest.approx(
        [1, truncated_similarity, 0, 0]
    )
    assert actual.contaminated[range(10, 50)].mean() >= 0.95


def test_edited_copy_detection_matches_brute_force(spark):
    # Synthetic items, and copies of them with a phrase inserted, replaced or deleted.
    items = {
        length: generate_text(f"item {length}", length) for length in range(15, 90, 3)
    }
    edits = [(0, 3), (3, 3), (0, 5), (5, 5), (0, 8), (4, 0), (0, 200)]
    rows = []
    for length, item in items.items():
        for position in (2, length // 3, length // 2):
            for num_removed, num_added in edits:
                n, words = len(rows), item.split()
                words[position : position + num_removed] = generate_text(
                    f"phrase {n}", num_added
                ).split()
                rows.append(
                    (
                        n,
                        " ".join(
                            [generate_text(n, n % 9), *words, generate_text(-n, n % 4)]
                        ),
                    )
                )

    def get_shingles(text: str) -> set[tuple]:
        return set(zip(*(text.split()[start:] for start in range(5)), strict=False))

    item_shingles = [get_shingles(item) for item in items.values()]
    item_frequency = Counter(shingle for item in item_shingles for shingle in item)

    def sum_idf(shingles: set[tuple]) -> float:
        return sum(
            math.log1p(len(items) / item_frequency[shingle]) for shingle in shingles
        )

    def max_containment(doc_shingles: set[tuple]) -> float:
        return round(
            max(sum_idf(item & doc_shingles) / sum_idf(item) for item in item_shingles),
            12,
        )

    expected = {
        n: score
        for n, text in rows
        if (score := max_containment(get_shingles(text))) >= 0.8
    }
    assert len(rows) / 2 < len(expected) < len(rows)
    flagged_df = flag_documents(
        create_documents_df(spark, rows), create_benchmark_df(spark, items.items())
    )
    actual = {
        row.doc_id: row.similarity for row in flagged_df.where("contaminated").collect()
    }
    assert actual == pytest.approx(expected)


def test_handles_edge_case_documents_and_items(spark):
    leaked_text = generate_text("leak", 20)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (None, leaked_text),
            (4, None),
            (5, ""),
            (6, "the of"),
            (7, "x" * 9),
            (None, leaked_text),
        ],
    )
    contaminated_rows = [
        (1, f"{generate_text('long', 30_000)} {leaked_text}"),
        (None, leaked_text),
        (906, leaked_text),
        (906, leaked_text),
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, contaminated_rows + make_edge_case_rows()),
        benchmark_df,
    )
    assert_same_rows(collect_id_text_pairs(clean_df), make_edge_case_rows())


def test_empty_documents_or_empty_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        flag_documents(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert flag_documents(
        create_documents_df(spark, rows), create_benchmark_df(spark, [])
    ).collect() == [(1, False, 0, None, 0.0)]


def test_full_table_matches_sql_substring_search(spark, medium):
    normalized_expr = "' ' || array_to_string(regexp_extract_all(lower(text), '[\\pL\\pN]+'), ' ') || ' '"
    expected_sql = f"""
        SELECT DISTINCT doc_id FROM (SELECT doc_id, {normalized_expr} AS whole FROM documents)
        JOIN (SELECT {normalized_expr} AS item FROM benchmark) ON contains(whole, item)
    """
    flagged_pdf = to_pandas(
        queries.benchmark_leaks(spark, medium).where("contaminated")
    )
    assert (
        sorted(flagged_pdf.doc_id)
        == sorted(sql_to_pandas(expected_sql, medium).doc_id)
        != []
    )
