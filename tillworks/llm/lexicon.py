"""Exact corpus token counts, and a size-bounded lexicon that fits in each task's memory."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    split_batches,
    to_code_points,
    offsets_to_parent_indices,
    pack_binary,
)
from tillworks.llm.gru import END
from tillworks.runtime import collect_summary, distribute_library

NUM_WORD_SHAPES = 512
MAX_COMMON_WORDS = 1 << 19
MAX_COMMON_WORD_BYTES = 48
ENCODED_SCHEMA = """
    ids binary, n_tokens bigint, n_known bigint,
    own_log double, shaped_log double, rare array<string>
"""

# Words are never empty, so the empty string is a safe end-of-document sentinel.
_EOS_TOKEN = ""
_LEVELS_PER_DOUBLING = 16


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word``, including the EOS token, with its ``shape`` and ``count``."""
    distribute_library(texts.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = TokenizedTexts.split(pc.ascii_lower(chunk["text"]))
            yield pa.record_batch(
                {
                    "word": pa.concat_arrays(
                        [words.distinct, pa.array([_EOS_TOKEN], words.distinct.type)]
                    ),
                    "shape": np.append(_shapes(words.distinct), 0),
                    "count": np.append(np.bincount(words.codes), len(chunk)),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, shape bigint, count bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.min("shape").alias("shape"), F.sum("count").alias("count")
    )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` by descending count; the first ``own`` have dedicated ids.

    All other words share the id of their shape bucket. ``masses`` holds the sum of add-one smoothed
    word counts for each id; each shape bucket gets one extra count for unseen words.
    """

    words: pa.Array
    counts: np.ndarray
    own: int
    masses: np.ndarray
    tokens: int
    distinct: int

    def encode(self, texts: pa.Array) -> dict:
        """Encode texts as ``ENCODED_SCHEMA`` columns: ids, log10 sums and rare words to look up.

        ``own_log`` sums log10(count + 1) over all tokens except the ``rare`` ones. ``shaped_log``
        sums, over words that share an id, the log10 of their fraction of that id's mass, treating
        rare words as unseen.
        """
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        # Arrow rebuilds a hash table of the value set on every call, so pass the smaller side.
        batch_indices = (
            pc.index_in(self.words, value_set=words.distinct).fill_null(-1).to_numpy()
        )
        lexicon_indices = np.full(len(words.distinct), len(self.words))
        matched = np.flatnonzero(batch_indices >= 0)
        lexicon_indices[batch_indices[matched]] = matched
        counts = np.append(self.counts, 0)[lexicon_indices]
        is_rare = lexicon_indices == len(self.words)
        ids = 1 + np.where(
            lexicon_indices < self.own,
            lexicon_indices,
            self.own + _shapes(words.distinct),
        )
        text_indices = offsets_to_parent_indices(words.bounds)
        log_counts = np.log10(counts + 1)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values[words.codes], len(texts))

        ids_with_eos = np.insert(ids.astype("<u2")[words.codes], words.bounds[1:], END)
        rare_words = words.distinct.take(words.codes[is_rare[words.codes]])
        rare_counts = words.total(is_rare)
        return {
            "ids": pack_binary(ids_with_eos, lengths_to_offsets(words.counts + 1)),
            "n_tokens": words.counts + 1,
            "n_known": words.counts - rare_counts + (self.tokens > 0),
            "own_log": sum_per_text(log_counts) + np.log10(self.masses[END]),
            "shaped_log": sum_per_text(log_counts - np.log10(self.masses[ids])),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(rare_counts).astype(np.int32), rare_words
            ),
        }


def build_lexicon(
    counts: DataFrame, vocab_size: int, max_words: int = MAX_COMMON_WORDS
) -> Lexicon:
    """Select up to ``max_words`` short words from ``count_tokens`` output by a count threshold."""
    if vocab_size + NUM_WORD_SHAPES >= 1 << 16:
        raise ValueError("the vocabulary must leave ids of 16 bits")
    is_eos = F.col("word") == _EOS_TOKEN
    is_short = ~is_eos & (F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    frequency_level = F.when(
        is_short, F.floor(_LEVELS_PER_DOUBLING * F.log2("count"))
    ).otherwise(-1)
    histogram = counts.groupBy(
        F.when(is_eos, -1).otherwise(F.col("shape")), frequency_level
    )
    histogram = collect_summary(
        histogram.agg(F.count("*"), F.sum("count")),
        64 * _LEVELS_PER_DOUBLING * NUM_WORD_SHAPES,
    )
    shapes, levels, word_counts, token_counts = (
        np.array(histogram, np.int64).reshape(-1, 4).T
    )
    cumulative_words = np.bincount(levels + 1, word_counts)[:0:-1].cumsum()
    common_words = counts.where(
        frequency_level >= int((cumulative_words > max_words).sum())
    ).toArrow()
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    vocab = common_words.slice(0, vocab_size)
    vocab_masses = vocab["count"].to_numpy() + 1
    shape_masses = (
        np.bincount(shapes + 1, token_counts + word_counts, NUM_WORD_SHAPES + 1)[1:] + 1
    )
    shape_masses = shape_masses - np.bincount(
        vocab["shape"].to_numpy(), vocab_masses, NUM_WORD_SHAPES
    )
    return Lexicon(
        words=common_words["word"].combine_chunks(),
        counts=common_words["count"].to_numpy(),
        own=len(vocab),
        masses=np.concatenate(
            [[token_counts[shapes < 0].sum() + 1], vocab_masses, shape_masses]
        ),
        tokens=int(token_counts.sum()),
        distinct=int(word_counts.sum()),
    )


def _shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's first and last characters, a proxy for its language and part of speech."""
    code_points, offsets = to_code_points(words)
    hashes = (
        code_points[offsets[:-1]] * np.uint32(65_599) + code_points[offsets[1:] - 1]
    )
    return ((hashes * np.uint32(0x9E3779B1)).astype(np.int64) * NUM_WORD_SHAPES) >> 32
