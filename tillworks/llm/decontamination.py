"""Benchmark contamination detection using SimHash over sliding windows of roughly item length.

Each item is assigned the largest predefined window size that fits inside it at every alignment.
Documents are scanned with those window sizes at a stride of a few words, and items at every offset,
so an exact copy of an item always yields a pair of identical windows, regardless of its position.
Multi-index hashing finds every pair of windows within the Hamming radius.

An edit can push all such pairs outside the radius, so the index also holds anchor shingles: enough
of an item's shingles that the rest cannot reach the similarity threshold (prefix filtering).
Anchors are probed at every word, so candidate generation has no false negatives.

Candidates are verified by the exact weighted containment of the item's shingles in the document,
no matter how far insertions have moved them apart. Only built-in Spark functions are used.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numeric import zero_if_null
from tillworks.llm import simhash
from tillworks.llm.corpus import DOC_KEY_COLUMNS, document_key, exclude_documents
from tillworks.operators.joins import filter_by_keys, look_up
from tillworks.runtime import Materializer, collect_summary, materialize, working_tables

# Maps window size to stride, both in words. Sizes are odd so that SimHash bit votes cannot tie.
STRIDE_BY_SIZE = {
    1: 1,
    3: 1,
    5: 1,
    7: 2,
    11: 4,
    15: 4,
    21: 4,
    27: 6,
    35: 6,
    43: 8,
    53: 8,
    63: 8,
}

# Each Chinese or Japanese character is one word; otherwise a word is a run of letters and digits.
_WORD_PATTERN = r"[\x{3040}-\x{9FFF}]|[\p{L}\p{N}\p{M}&&[^\x{3040}-\x{9FFF}]]+"
_SHORT_WORD_BYTES = 3
# Sentinel window size that marks anchor rows. An anchor's fingerprint is its shingle hash.
_ANCHOR_TABLE_ID = 0


@dataclass(frozen=True)
class DecontaminationConfig:
    """Parameters for leak detection. Matching ignores case and punctuation.

    Shingles are IDF-weighted, so boilerplate repeated in every benchmark item does not count as a
    leak by itself. ``index_rows`` limits the size of the broadcast index; a larger benchmark is
    split into shards, each requiring a scan of the documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 9
    index_rows: int = 4_000_000

    def __post_init__(self):
        if self.shingle_words < 2:
            raise ValueError("a shingle needs two words at least")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the document key, ``item_id`` and ``similarity`` for each benchmark item in a document.

    Null texts and items shorter than one shingle never match. Items with identical words are
    deduplicated, keeping the smallest id.
    """
    with working_tables(docs.sparkSession) as materializer:
        items = materializer(
            _with_idf_weights(
                materializer(_deduplicate_items(benchmark, config)), config
            )
        )
        windows = materializer(
            _fingerprint_item_windows(items).unionByName(
                _select_anchor_shingles(items, config)
            )
        )
        counts_by_size = dict(collect_summary(windows.groupBy("size").count()))
        index_rows = counts_by_size.pop(_ANCHOR_TABLE_ID, 0)
        index_rows += sum(counts_by_size.values()) * simhash.keys_per_fingerprint(
            config.radius
        )
        num_shards = max(math.ceil(index_rows / config.index_rows), 1)
        window_sizes = sorted(counts_by_size) or [1]
        window_shard = F.pmod(F.hash("item", "fingerprint"), num_shards)
        candidates_per_shard = [
            materializer(
                _find_candidates(
                    docs, windows.where(window_shard == shard), window_sizes, config
                )
            )
            for shard in range(num_shards)
        ]
        candidates = reduce(DataFrame.union, candidates_per_shard).distinct()
        shared_shingles = materializer(
            _find_shared_shingles(docs, candidates, items, config, materializer)
        )
        return materialize(
            _verify_candidates(candidates, shared_shingles, items, config)
        )


def flag_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Flag each ``doc_id`` with ``contaminated``, ``n_items`` and its best ``item_id`` and ``similarity``.

    Ties are broken by the smallest item id. Clean documents get a null item and a similarity of 0.
    """
    best_item_id = F.min(F.struct((-F.col("similarity")).alias("distance"), "item_id"))[
        "item_id"
    ]
    leak_summary = (
        find_leaks(docs, benchmark, config)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    return look_up(
        docs.select("doc_id", *document_key()), leak_summary, DOC_KEY_COLUMNS
    ).select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        zero_if_null("n_items").alias("n_items"),
        "item_id",
        zero_if_null("similarity").alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that contain any benchmark item, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias("words")


def _word_hashes() -> Column:
    """Hash each word. Short words are very common, so they are hashed together with the next word."""

    def hash_word(word: Column, position: Column) -> Column:
        is_short = F.octet_length(word) <= _SHORT_WORD_BYTES
        return F.xxhash64(word, F.when(is_short, F.get("words", position + 1)))

    return F.transform("words", hash_word)


def _shingle_hashes(words_col: str, n: int) -> Column:
    """Return the distinct hashes of the ``n``-word shingles. The array must have at least ``n`` words."""
    starts = F.sequence(F.lit(1), F.size(words_col) - n + 1)
    return F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(F.slice(words_col, start, n)))
    )


def _deduplicate_items(
    benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    return (
        benchmark.select("item_id", _words())
        .where(F.size("words") >= config.shingle_words)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("words"))
    )


def _with_idf_weights(items: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Add each item's ``shingles``, weighted by inverse document frequency across all items."""
    shingles = items.select(
        "item", F.explode(_shingle_hashes("words", config.shingle_words)).alias("hash")
    )
    idf_weights = shingles.groupBy("hash").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    weighted_shingles = F.sort_array(F.collect_list(F.struct("hash", "weight"))).alias(
        "shingles"
    )
    return items.join(
        look_up(shingles, idf_weights, ["hash"]).groupBy("item").agg(weighted_shingles),
        "item",
    )


def _fingerprint_item_windows(items: DataFrame) -> DataFrame:
    """Compute the SimHash fingerprint of each item window.

    An item's last word is excluded because its hash can depend on the next word, which is unknown.
    """
    usable_length = F.col("length") - 1
    eligible_sizes = (
        F.when(usable_length >= size + stride - 1, size)
        for size, stride in STRIDE_BY_SIZE.items()
    )
    windows = (
        items.withColumns({"length": F.size("words"), "features": _word_hashes()})
        .withColumn("size", F.greatest(*eligible_sizes))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), usable_length - F.col("size")))
        )
        .withColumn("window", F.slice("features", F.col("offset") + 1, F.col("size")))
    )
    return simhash.with_simhash(
        windows, "window", max(STRIDE_BY_SIZE), ["item", "size"]
    )


def _select_anchor_shingles(
    items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Select enough of each item's rarest shingles that any leak must contain at least one."""
    by_item = Window.partitionBy("item")
    cumulative_share = F.sum("weight").over(by_item.orderBy("weight", "hash")) / F.sum(
        "weight"
    ).over(by_item)
    return (
        items.select("item", F.inline("shingles"))
        .withColumn("share", cumulative_share)
        .where(F.col("share") >= config.min_similarity - 1e-9)
        .select(
            "item",
            F.lit(_ANCHOR_TABLE_ID).alias("size"),
            F.col("hash").alias("fingerprint"),
        )
    )


def _find_candidates(
    docs: DataFrame,
    item_windows: DataFrame,
    window_sizes: list[int],
    config: DecontaminationConfig,
) -> DataFrame:
    """Return document key and ``item`` pairs that share an anchor or have windows within the radius."""
    radius = config.radius
    is_anchor = F.col("size") == _ANCHOR_TABLE_ID

    def explode_blocking_keys(keys: Column) -> Column:
        return F.explode(F.when(is_anchor, F.array("fingerprint")).otherwise(keys))

    index = item_windows.select(
        explode_blocking_keys(simhash.index_keys("fingerprint", "size", radius)).alias(
            "block"
        ),
        F.col("fingerprint").alias("item_fingerprint"),
        "item",
    )
    strides = {_ANCHOR_TABLE_ID: 1} | {
        size: STRIDE_BY_SIZE[size] for size in window_sizes
    }
    size_stride_structs = (
        F.struct(F.lit(size).alias("size"), F.lit(stride).alias("stride"))
        for size, stride in strides.items()
    )
    window_width = F.when(is_anchor, config.shingle_words).otherwise(F.col("size"))
    last_start = F.size("words") - window_width
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.col("stride")))
    doc_windows = (
        docs.select(*document_key(), _words())
        .withColumn("features", _word_hashes())
        .select("*", F.inline(F.array(*size_stride_structs)))
        .withColumn("start", F.explode(starts))
        .withColumn("window", F.slice("features", F.col("start") + 1, F.col("size")))
    )
    shingle_hash = F.xxhash64(
        F.slice("words", F.col("start") + 1, config.shingle_words)
    )
    return (
        simhash.with_simhash(
            doc_windows,
            "window",
            max(window_sizes),
            [*DOC_KEY_COLUMNS, "words", "size", "start"],
        )
        .withColumn(
            "fingerprint",
            F.when(is_anchor, shingle_hash).otherwise(F.col("fingerprint")),
        )
        .withColumn(
            "block",
            explode_blocking_keys(simhash.probe_keys("fingerprint", "size", radius)),
        )
        .join(F.broadcast(index), "block")
        .where(simhash.hamming_distance("fingerprint", "item_fingerprint") <= radius)
        .select(*DOC_KEY_COLUMNS, "item")
        .distinct()
    )


def _find_shared_shingles(
    docs: DataFrame,
    candidates: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig,
    materializer: Materializer,
) -> DataFrame:
    """Return each candidate document's key and the benchmark shingle hashes it contains, as ``held``."""
    candidate_keys = materializer(candidates.select(*DOC_KEY_COLUMNS).distinct())
    benchmark_hashes = materializer(
        items.select(F.explode("shingles.hash").alias("hash")).distinct()
    )
    n = config.shingle_words
    doc_shingles = (
        filter_by_keys(docs.select(*document_key(), "text"), candidate_keys)
        .select(*DOC_KEY_COLUMNS, _words())
        .select(
            *DOC_KEY_COLUMNS,
            F.explode(F.when(F.size("words") >= n, _shingle_hashes("words", n))).alias(
                "hash"
            ),
        )
    )
    return (
        filter_by_keys(doc_shingles, benchmark_hashes)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set("hash").alias("held"))
    )


def _verify_candidates(
    candidates: DataFrame,
    shared_shingles: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig,
) -> DataFrame:
    def sum_weights(shingles: Column) -> Column:
        return F.aggregate(
            shingles, F.lit(0.0), lambda acc, shingle: acc + shingle["weight"]
        )

    matched_shingles = F.filter(
        "shingles", lambda shingle: F.array_contains("held", shingle["hash"])
    )
    similarity = F.round(
        sum_weights(matched_shingles) / sum_weights(F.col("shingles")), 12
    )
    candidate_pairs = look_up(
        candidates, items.select("item", "item_id", "shingles"), ["item"], "inner"
    )
    return (
        look_up(candidate_pairs, shared_shingles, DOC_KEY_COLUMNS, "inner")
        .select(*DOC_KEY_COLUMNS, "item_id", similarity.alias("similarity"))
        .where(F.col("similarity") >= config.min_similarity)
    )
