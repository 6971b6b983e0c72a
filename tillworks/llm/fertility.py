"""Document quality filters based on tokenizer fertility.

Tokenizers trained on ordinary prose produce a stable number of characters per token on such prose.
Low-quality text shows up as too many or too few tokens for its length, frequent byte fallback, or
low token diversity. Typical values vary by language, so the acceptable range (band) of each metric
is set by outlier fences per language and script, fitted on the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    TokenizedTexts,
    character_classes,
    to_code_points,
    entropy_per_list,
    map_text_batches,
    sums,
    value_counts_per_list,
)
from tillworks.llm.corpus import document_key, sanitize_text, exclude_documents
from tillworks.llm.repetition import count_lines_and_duplicates, repeated_words
from tillworks.llm.vocabularies import (
    MAX_TEXT_BYTES_PER_BATCH,
    CachedTokenizer,
    broadcast_vocabulary,
)
from tillworks.operators.joins import join_lookup_table
from tillworks.runtime import materialize

SCRIPTS = (
    *(
        "Latin",
        "Cyrillic",
        "Greek",
        "Arabic",
        "Hebrew",
        "Devanagari",
        "Bengali",
        "Tamil",
        "Thai",
    ),
    *("Hangul", "Han", "Hiragana", "Katakana"),
)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MEMORY_BYTES = 12 << 20
_BINS_PER_UNIT = 1000
# The entropy of a text grows with its length up to about this many tokens, and then levels off.
_TOKENS_AT_FULL_ENTROPY = 256
_GROUP_COLUMNS = ("lang", "script")


@dataclass(frozen=True)
class MetricTolerance:
    """Deviation from the group median that is always allowed. None leaves that side unbounded."""

    name: str
    below: float | None
    above: float | None


FERTILITY_METRICS = (
    MetricTolerance("chars_per_token", below=0.4, above=0.6),
    MetricTolerance("fallback_share", below=None, above=0.05),
    MetricTolerance("token_entropy", below=0.2, above=None),
)


@dataclass(frozen=True)
class FertilityRules:
    """Thresholds for the fertility filter.

    A band extends ``fence`` interquartile ranges beyond the quartiles of a language and script.
    A text is rejected if one metric falls outside its band, or if two exceed ``joint_share`` of the
    distance from the median to the band limit. Groups with fewer than ``min_group`` distinct texts
    fall back to the script-level bands.
    """

    vocabularies: Sequence[str] = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
    vocabulary_folder: str | None = None
    min_words: int = 50
    max_repeated_percent: int = 50
    fence: float = 4.0
    joint_share: float = 1 / 3
    min_group: int = 30


def evaluate_documents(
    docs: DataFrame, rules: FertilityRules = FertilityRules()
) -> DataFrame:
    """Return counts, metrics and the filter result for each document.

    The input needs ``doc_id`` and ``text`` columns; ``lang`` is optional. ``base_failed`` flags
    texts that are too short (including null and empty ones) or too repetitive; these are excluded
    when fitting the bands. Each metric has one value per vocabulary, and ``outside`` lists the
    metrics that caused a rejection. Band limits are inclusive. If the script also has too few
    documents to fit a band, ``kept`` depends only on the base rules.
    """
    metric_names = (metric.name for metric in FERTILITY_METRICS)
    return _apply_rules(docs, rules).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *metric_names,
        "outside",
    )


def drop_rejected(
    docs: DataFrame, rules: FertilityRules = FertilityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all their original columns."""
    return exclude_documents(docs, _apply_rules(docs, rules).where(~F.col("kept")))


def _apply_rules(docs: DataFrame, rules: FertilityRules) -> DataFrame:
    metrics_df = materialize(_compute_metrics(docs, rules))
    bands_df = materialize(_fit_bands(metrics_df.where(~F.col("base_failed")), rules))
    script_bands_df = bands_df.where(F.isnull("lang")).select(
        "script", F.col("bands").alias("script_bands")
    )
    joined_df = join_lookup_table(
        join_lookup_table(metrics_df, bands_df, _GROUP_COLUMNS),
        script_bands_df,
        ["script"],
    )
    effective_bands = F.coalesce("bands", "script_bands")
    deviations = F.col("strays")
    deviation_entries = (
        col
        for metric in FERTILITY_METRICS
        for col in (
            F.lit(metric.name),
            _normalized_deviation(effective_bands, metric.name),
        )
    )

    def metrics_exceeding(threshold: float) -> Column:
        return F.map_keys(
            F.map_filter(deviations, lambda _, deviation: deviation > threshold)
        )

    flagged_metrics = metrics_exceeding(rules.joint_share)
    return (
        joined_df.withColumn("strays", F.create_map(*deviation_entries))
        .withColumn(
            "outside",
            F.when(F.size(flagged_metrics) > 1, flagged_metrics).otherwise(
                metrics_exceeding(1)
            ),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outside") == 0))
    )


def _normalized_deviation(bands: Column, metric_name: str) -> Column:
    """Return the maximum deviation from the median across vocabularies; 1 is the band limit."""

    def band_deviation(band: Column) -> Column:
        offset = F.col(metric_name)[band["vocabulary"]] - band["median"]
        return F.greatest(
            *(offset / (band[limit] - band["median"]) for limit in ("low", "high"))
        )

    return F.array_max(
        F.transform(
            F.filter(bands, lambda band: band["measure"] == metric_name), band_deviation
        )
    )


def _compute_metrics(docs: DataFrame, rules: FertilityRules) -> DataFrame:
    spark = docs.sparkSession
    folder = rules.vocabulary_folder
    broadcasts = [
        broadcast_vocabulary(spark, name, folder, _MEMORY_BYTES)
        for name in rules.vocabularies
    ]
    lang = (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")
    schema_fields = [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        "script string",
        *(f"{metric.name} array<double>" for metric in FERTILITY_METRICS),
    ]
    metrics_df = map_text_batches(
        docs.select("doc_id", *document_key(), lang.alias("lang"), sanitize_text()),
        lambda texts: _compute_text_stats(
            texts, [vocabulary.value for vocabulary in broadcasts]
        ),
        ", ".join(schema_fields),
        max_bytes=MAX_TEXT_BYTES_PER_BATCH,
    )
    word_count = F.col("n_words")
    repeated_count = F.col("n_repeat_words")
    is_repetitive = 100 * repeated_count > rules.max_repeated_percent * word_count
    return metrics_df.withColumn(
        "base_failed", (word_count < rules.min_words) | is_repetitive
    )


def _fit_bands(metrics_df: DataFrame, rules: FertilityRules) -> DataFrame:
    """Fit ``bands`` for each large enough group. Script-level rows have a null ``lang``.

    Quartiles are computed from histograms, so a group's rows are never collected, whatever its
    size. Rows are deduplicated first so that many copies of one low-quality document cannot skew
    the baseline for its language.
    """
    band_keys = [*_GROUP_COLUMNS, "measure", "vocabulary"]
    lang_and_null = F.array_distinct(F.array("lang", F.lit(None)))
    metric_names = [metric.name for metric in FERTILITY_METRICS]
    histogram_df = (
        metrics_df.select(*_GROUP_COLUMNS, *metric_names)
        .distinct()
        .unpivot(list(_GROUP_COLUMNS), metric_names, "measure", "values")
        .select(
            *_GROUP_COLUMNS,
            "measure",
            F.posexplode("values").alias("vocabulary", "value"),
        )
        .withColumn("lang", F.explode(lang_and_null))
        .groupBy(
            *band_keys,
            (F.rint(F.col("value") * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias("value"),
        )
        .count()
    )
    window = Window.partitionBy(*band_keys)
    cumulative_share = F.sum("count").over(window.orderBy("value")) / F.sum(
        "count"
    ).over(window)
    q1, median, q3 = (
        F.min(F.when(F.col("rank") >= quantile, F.col("value")))
        for quantile in (0.25, 0.5, 0.75)
    )
    fence_margin = rules.fence * (q3 - q1)
    low = high = F.when(F.lit(False), None)
    for metric in FERTILITY_METRICS:
        is_metric = F.col("measure") == metric.name
        if metric.below is not None:
            low = low.when(is_metric, F.least(q1 - fence_margin, median - metric.below))
        if metric.above is not None:
            high = high.when(
                is_metric, F.greatest(q3 + fence_margin, median + metric.above)
            )
    limits = low.alias("low"), median.alias("median"), high.alias("high")
    return (
        histogram_df.withColumn("rank", cumulative_share)
        .groupBy(*band_keys)
        .agg(
            F.struct(*band_keys[-2:], *limits).alias("band"),
            F.sum("count").alias("documents"),
        )
        .where(F.col("documents") >= rules.min_group)
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.collect_list("band").alias("bands"))
    )


def _compute_text_stats(texts: pa.Array, tokenizers: Sequence[CachedTokenizer]) -> dict:
    words = TokenizedTexts.split(texts)
    code_points, offsets = to_code_points(words.distinct)
    char_counts = words.total(words.lengths)
    fertility = np.stack(
        [_compute_fertility(words, char_counts, tokenizer) for tokenizer in tokenizers],
        axis=-1,
    )
    return {
        "n_words": words.counts,
        "word_chars": char_counts,
        "n_symbols": words.total(
            sums(character_classes((_SYMBOL_PATTERN,))[code_points], offsets)
        ),
        "n_dup_lines": count_lines_and_duplicates(texts)[1],
        "n_repeat_words": repeated_words(words),
        "script": _detect_dominant_scripts(words, code_points, offsets),
        **{
            metric.name: rows.tolist()
            for metric, rows in zip(FERTILITY_METRICS, fertility, strict=True)
        },
    }


def _compute_fertility(
    words: TokenizedTexts, char_counts: np.ndarray, tokenizer: CachedTokenizer
) -> np.ndarray:
    """Return one row per metric in ``FERTILITY_METRICS``. Entropy is normalized for text length."""
    ids, offsets = tokenizer.encode_words(words)
    token_counts = np.maximum(np.diff(offsets), 1)
    max_entropy = np.log2(np.clip(token_counts, 2, _TOKENS_AT_FULL_ENTROPY))
    entropy = (
        entropy_per_list(*value_counts_per_list(ids, offsets), token_counts)
        / max_entropy
    )
    fallback_counts = sums(tokenizer.is_fallback[ids], offsets)
    return np.stack(
        [char_counts / token_counts, fallback_counts / token_counts, entropy]
    )


def _detect_dominant_scripts(
    words: TokenizedTexts, code_points: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's most frequent script, or ``Other`` if unlisted or there are no letters."""
    patterns = (*(rf"[\p{{{script}}}&&\p{{L}}]" for script in SCRIPTS), r"\p{L}")
    script_names = np.array(["Other", *SCRIPTS, "Other"], object)
    script_ids = character_classes(patterns)[code_points]
    letter_counts = np.zeros((len(script_names), len(words.counts)), np.int64)
    for script_id in np.flatnonzero(np.bincount(script_ids)[1:]) + 1:
        letter_counts[script_id] = words.total(sums(script_ids == script_id, offsets))
    return script_names[letter_counts.argmax(axis=0)]
