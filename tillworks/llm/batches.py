"""Executor-side text processing: size-bounded Arrow batches, and words and n-grams as NumPy arrays.

Nested lists are stored as a flat array plus ``offsets``: list ``i`` spans ``offsets[i]`` to
``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.runtime import distribute_library

CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 50_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so ``column`` holds at most ``max_bytes``. An oversized value gets its own batch.

    Python workers outlive their tasks and would retain their peak heap, so unused memory is released.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = min(max(int(rows_within_limit), 1), CHUNK_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows
            pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_batches(
    df: DataFrame,
    compute_columns: Callable[[pa.Array], dict],
    schema: str,
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``column`` with the columns that ``compute_columns`` returns for each chunk of it.

    The input column must not contain nulls.
    """
    distribute_library(df.sparkSession)
    passthrough_schema = df.drop(column).schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, column, max_bytes):
            columns = {
                name: chunk[name] for name in passthrough_schema.names
            } | compute_columns(chunk[column])
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.int64)
    return totals


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def value_counts_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and count of each distinct 32-bit value within each list."""
    packed_keys = offsets_to_parent_indices(offsets) << 32
    packed_keys |= values
    packed_keys.sort()
    run_starts = np.flatnonzero(run_start_mask(packed_keys))
    return packed_keys[run_starts] >> 32, np.diff(run_starts, append=len(packed_keys))


def entropy_per_list(
    parent_indices: np.ndarray, counts: np.ndarray, list_lengths: np.ndarray
) -> np.ndarray:
    """Compute each list's entropy in bits from its length and the output of ``value_counts_per_list``."""
    probabilities = counts / list_lengths[parent_indices]
    return np.bincount(
        parent_indices, -probabilities * np.log2(probabilities), len(list_lengths)
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of numbers into one binary value, which Spark transfers faster than an array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_binary`` into values and offsets."""
    offsets = (
        lengths_to_offsets(pc.binary_length(column).to_numpy())
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(to_python_list(column)), dtype), offsets


def to_python_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of Unicode code points and the offsets of each text."""
    code_points = np.frombuffer(
        "".join(to_python_list(texts)).encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


@cache
def character_classes(patterns: tuple[str, ...]) -> np.ndarray:
    """Map each code point to the 1-based index of its first matching character class, or 0 if none."""
    code_points = np.arange(0x110000, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    class_ids = np.zeros(len(code_points), np.uint8)
    for class_id, pattern in reversed(list(enumerate(patterns, 1))):
        for match in regex.finditer(f"{pattern}+", all_chars, regex.V1):
            class_ids[match.start() : match.end()] = class_id
    return class_ids


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix one more value into each 64-bit sequence hash."""
    combined = hashes * _HASH_MULTIPLIER
    combined ^= combined >> 29
    combined += values
    return combined


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into dictionary-encoded words.

    ``codes`` are indices into the ``distinct`` vocabulary, and ``bounds`` are the offsets of each
    text. A word is a maximal run of characters other than space and U+0009 to U+000D.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded_words = word_lists.flatten().dictionary_encode()
        word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded_words.dictionary,
            encoded_words.indices.to_numpy(),
            lengths_to_offsets(word_counts),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each distinct word, in code points."""
        return pc.utf8_length(self.distinct).to_numpy()

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, one integer or boolean per distinct word, over each text's words."""
        return sums(vocab_values[self.codes], self.bounds)

    def ngram_hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word, truncated at the end of its text."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, to_python_list(self.distinct.cast(pa.binary()))
        )
        word_hashes = np.fromiter(vocab_hashes, np.uint64, len(self.distinct))[
            self.codes
        ]
        hashes = word_hashes
        last_word_indices = self.bounds[1:][self.counts > 0] - 1
        for _ in range(n - 1):
            suffix_hashes = np.roll(hashes, -1)
            suffix_hashes[last_word_indices] = 0
            hashes = combine_hashes(suffix_hashes, word_hashes)
        return hashes

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the start index of every n-gram that lies entirely within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))
