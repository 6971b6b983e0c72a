"""Represent documents as sets of hashed word n-grams, and count the n-grams that occur only once."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tillworks.llm.batches import (
    CHUNK_ROWS,
    TokenizedTexts,
    lengths_to_offsets,
    split_batches,
    unpack_binary,
    map_text_batches,
    offsets_to_parent_indices,
    run_start_mask,
    sums,
    pack_binary,
)
from tillworks.runtime import distribute_library

_FINGERPRINT_BYTES = 16
_SHINGLES_PER_BUCKET = 2_000_000
_MAX_TASKS = 100_000
# A chunk has fewer texts than this, so the sentinel never collides with a text index.
_MULTIPLE_TEXTS_MARKER = CHUNK_ROWS
_BUCKET_REQUEST_SCHEMA = (
    "bucket int, chunk bigint, keys binary, holders binary, roster binary"
)
_MANIFEST_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "u1", _FINGERPRINT_BYTES), ("prefix", "<i8")]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A set holds 64-bit hashes of the distinct ASCII-lowercased n-grams of ``shingle_words`` words.
    A shorter text is a single shingle, and a text with no words has none.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.shingle_words >= 1):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, to avoid rounding in comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def prefix_length(self, size):
        """Return the prefix length within which matching sets share a shingle, in any fixed order."""
        numerator, denominator = self.ratio
        return size * (denominator - numerator) // denominator + 1

    def least_overlap(self, size, other_size):
        numerator, denominator = self.ratio
        return -(-(size + other_size) * numerator // (numerator + denominator))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted shingle set of each text."""
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        hashes = words.ngram_hashes(self.shingle_words)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        spans = zip(words.bounds[:-1].tolist(), counts.tolist(), strict=True)
        sorted_shingles = (
            np.sort(hashes[start : start + count]) for start, count in spans
        )
        return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def with_fingerprints(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with its set's ``size``, ``prefix`` length and 128-bit ``fingerprint``."""

    def compute_fingerprints(chunk: pa.Array) -> dict:
        sets = config.sets(chunk)
        sizes = np.array(list(map(len, sets)))
        digests = list(map(xxhash.xxh3_128_digest, sets))
        return {
            "size": sizes,
            "prefix": config.prefix_length(sizes),
            "fingerprint": digests,
        }

    return map_text_batches(
        texts, compute_fingerprints, "size bigint, prefix bigint, fingerprint binary"
    )


def with_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with its shingle set, as the array column ``shingles``."""

    def compute_shingles(chunk: pa.Array) -> dict:
        sets = config.sets(chunk)
        offsets = lengths_to_offsets(list(map(len, sets))).astype(np.int32)
        return {
            "shingles": pa.ListArray.from_arrays(
                offsets, np.concatenate(sets).view(np.int64)
            )
        }

    return map_text_batches(texts, compute_shingles, "shingles array<bigint>")


def find_sets_with_unique_prefix(
    texts: DataFrame, config: SimilarityConfig, num_shingles: int
) -> DataFrame:
    """Return the ``fingerprint`` of sets whose rarest-first prefix contains only unique n-grams.

    Most sets qualify, and none of them can match another set. Finding them means counting all of
    the corpus's roughly ``num_shingles`` n-grams, at six bytes each: every chunk of texts sends its
    deduplicated n-grams to their hash buckets, and each bucket returns the texts that own the unique
    ones. A truncated-key collision or a lost response can only omit a set from the result, in which
    case it goes through the join.
    """
    distribute_library(texts.sparkSession)
    num_buckets = max(math.ceil(num_shingles / _SHINGLES_PER_BUCKET), 1)

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield _build_bucket_requests(
                config.sets(chunk["text"]), config, num_buckets
            )

    return (
        texts.select("text")
        .mapInArrow(generate_requests, _BUCKET_REQUEST_SCHEMA)
        .repartitionById(min(num_buckets, _MAX_TASKS), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _find_unique_key_owners, "chunk bigint, holders binary, roster binary"
        )
        .groupBy("chunk")
        .applyInArrow(_select_unique_prefix_sets, "fingerprint binary")
    )


def _build_bucket_requests(
    sets: list[np.ndarray], config: SimilarityConfig, num_buckets: int
) -> pa.RecordBatch:
    """Build a row for each bucket the chunk has n-grams in. One row also carries its manifest."""
    sizes = np.array(list(map(len, sets)))
    manifest = np.zeros(len(sets), _MANIFEST_ENTRY_DTYPE)
    fingerprints = b"".join(map(xxhash.xxh3_128_digest, sets))
    manifest["fingerprint"] = np.frombuffer(fingerprints, "u1").reshape(len(sets), -1)
    manifest["prefix"] = config.prefix_length(sizes)
    chunk_id = xxhash.xxh3_64_intdigest(fingerprints) >> 1

    entries = (np.concatenate(sets) >> 16 << 16) | offsets_to_parent_indices(
        lengths_to_offsets(sizes)
    ).astype(np.uint64)
    entries.sort()
    run_starts = np.flatnonzero(run_start_mask(entries >> 16))
    is_shared = np.diff(run_starts, append=len(entries)) > 1
    entries = entries[run_starts]
    owners = np.where(is_shared, _MULTIPLE_TEXTS_MARKER, entries.astype("<u2"))
    entry_buckets = ((entries >> 32) * num_buckets >> 32).astype(np.int64)
    target_buckets = np.union1d(
        entry_buckets[run_start_mask(entry_buckets)], [chunk_id % num_buckets]
    )
    offsets = np.append(np.searchsorted(entry_buckets, target_buckets), len(entries))
    # The bucket encodes the high bits of the n-gram hash, and the key holds the next 32 bits.
    keys = (entries >> max(33 - num_buckets.bit_length(), 16)).astype("<u4")
    return pa.record_batch(
        {
            "bucket": target_buckets.astype(np.int32),
            "chunk": np.full(len(target_buckets), chunk_id),
            "keys": pack_binary(keys, offsets),
            "holders": pack_binary(owners, offsets),
            "roster": pack_binary(
                manifest.view("u1"),
                lengths_to_offsets(
                    (target_buckets == chunk_id % num_buckets) * manifest.nbytes
                ),
            ),
        }
    )


def _find_unique_key_owners(questions: pa.Table) -> pa.Table:
    """For each chunk, return the indices of the texts that own a key unique in this bucket."""
    keys, offsets = unpack_binary(questions["keys"], "<u4")
    owners, _ = unpack_binary(questions["holders"], "<u2")
    entries = (keys.astype(np.uint64) << 32) | np.arange(len(keys), dtype=np.uint64)
    entries.sort()
    is_run_start = run_start_mask(entries >> 32)
    is_unique = np.zeros(len(keys), bool)
    is_unique[entries[is_run_start & np.roll(is_run_start, -1)].astype(np.uint32)] = (
        True
    )
    is_unique &= owners != _MULTIPLE_TEXTS_MARKER
    unique_key_owners = pack_binary(
        owners[is_unique], lengths_to_offsets(sums(is_unique, offsets))
    )
    return pa.table(
        {
            "chunk": questions["chunk"],
            "holders": unique_key_owners,
            "roster": questions["roster"],
        }
    )


def _select_unique_prefix_sets(answers: pa.Table) -> pa.Table:
    manifest = unpack_binary(answers["roster"], "u1")[0].view(_MANIFEST_ENTRY_DTYPE)
    unique_counts = np.bincount(
        unpack_binary(answers["holders"], "<u2")[0], minlength=len(manifest)
    )
    fingerprints = manifest["fingerprint"][
        unique_counts[: len(manifest)] >= manifest["prefix"]
    ]
    offsets = np.arange(len(fingerprints) + 1) * _FINGERPRINT_BYTES
    return pa.table({"fingerprint": pack_binary(fingerprints.ravel(), offsets)})
