"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from tests.llm.support import (
    collect_id_text_pairs,
    create_documents_df,
    replace_random_words,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows
from tillworks.llm import jaccard_join, queries, queries_sql
from tillworks.llm.components import connected_components
from tillworks.llm.shingle_sets import SimilarityConfig
from tillworks.runtime import materialize, create_summary_df


def get_shingles(text: str | None, n: int) -> frozenset:
    words = tokenize_lowercase(text)
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    )


def brute_force_similar_pairs(
    rows: list[tuple], config: SimilarityConfig
) -> dict[tuple, float]:
    shingles = {
        doc_id: get_shingles(text, config.shingle_words) for doc_id, text in rows
    }
    pairs = itertools.combinations(sorted(filter(shingles.get, shingles)), 2)
    scores = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(config.threshold))
    }


def reference_connected_components(ids: list[int], edges) -> dict[int, int]:
    components = {n: {n} for n in ids}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {n: min(component) for n, component in components.items()}


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Return near-duplicate documents with similarities around the thresholds.

    Includes star- and chain-shaped clusters of edits, increasingly long prefixes of one text, and
    texts drawn from a two-word vocabulary.
    """
    rng, texts = random.Random(1), []
    for cluster in range(4):
        texts.append(base := generate_text(cluster, 60 + 30 * cluster))
        texts += [
            replace_random_words(base, (cluster, n), rng.randrange(4))
            for n in range(30)
        ]
        texts += itertools.accumulate(
            range(15),
            lambda text, n: replace_random_words(text, (n, text), 1),
            initial=base,
        )
    texts += [generate_text("growing", num_words) for num_words in range(1, 40)]
    texts += [" ".join(rng.choices("aB", k=rng.randrange(30))) for _ in range(60)]
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9), SimilarityConfig(5, 0.8)], ids=str
)
def test_components_are_exact_when_clusters_span_many_blocks(
    spark, families, similarity
):
    expected = reference_connected_components(
        [n for n, _ in families], brute_force_similar_pairs(families, similarity)
    )
    actual_df = jaccard_join.find_similarity_components(
        create_documents_df(spark, families), similarity, block_shingles=1500
    )
    assert_same_rows(
        actual_df.select("doc_id", "n_shingles", "component_id").collect(),
        [
            (n, len(get_shingles(text, similarity.shingle_words)), expected[n])
            for n, text in families
        ],
    )


def test_finds_each_similar_pair_of_distinct_shingle_sets_once(spark, families):
    config = SimilarityConfig(2, 0.75)
    distinct_docs = {
        get_shingles(text, 2): (n, text) for n, text in sorted(families, reverse=True)
    }
    expected = brute_force_similar_pairs(list(distinct_docs.values()), config)
    assert 0.75 in expected.values()
    actual_df = jaccard_join.find_similar_pairs(
        create_documents_df(spark, families), config, block_shingles=3000
    )
    assert_same_rows(
        actual_df.collect(), [(*pair, score) for pair, score in expected.items()]
    )


def test_tile_count_scales_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch
):
    original_by_tile = jaccard_join._JaccardJoin.by_tile
    tile_counts = []

    def by_tile_spy(join, block_pairs, members):
        tile_counts.append(block_pairs.count())
        return original_by_tile(join, block_pairs, members)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "by_tile", by_tile_spy)
    docs = create_documents_df(
        spark,
        [
            (n, replace_random_words(generate_text("hot", 144), n, 1))
            for n in range(1000)
        ],
    )
    actual_df = jaccard_join.find_similarity_components(docs, block_shingles=4000)
    assert actual_df.select("component_id", "component_size").distinct().collect() == [
        (0, 1000)
    ]
    # There are about 100 blocks, so comparing all pairs would take about 5,000 tiles.
    assert 100 < sum(tile_counts) < 700


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    text = generate_text("kept", 200)
    rows = make_edge_case_rows()
    duplicates = [
        (8, replace_random_words(text, 0, 1)),
        (9, text.upper()),
        (None, text),
        (950, replace_random_words(rows[3][1], 0, 50)),
    ]
    deduplicated_df = jaccard_join.drop_near_duplicates(
        create_documents_df(spark, [(7, text), *duplicates, *rows])
    )
    assert_same_rows(collect_id_text_pairs(deduplicated_df), {(7, text), *rows})


def test_empty_input(spark):
    assert (
        jaccard_join.find_similarity_components(
            create_documents_df(spark, [])
        ).collect()
        == []
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((500, n) for n in range(100, 400)),
        (700, 700),
    ]
    actual_df = connected_components(
        create_summary_df(spark, edges, "left bigint, right bigint"), materialize
    )
    assert dict(actual_df.collect()) == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )


def test_full_table_matches_sql(spark, small):
    assert_matches_sql(
        queries.similar_document_groups(spark, small), queries_sql.SIMILAR_GROUPS, small
    )
