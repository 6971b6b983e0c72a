"""Pack tokenised documents into training sequences with little padding.

The planner only receives a histogram of piece lengths. Its plan maps the n-th piece of each length
to a global offset in the concatenation of all sequences, so a piece's sequence can be computed
from its rank alone.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.errors import InputError
from tillworks.llm.batches import split_batches, concat_ranges, pack_binary
from tillworks.llm.corpus import DOC_KEY_COLUMNS, document_key, sanitize_text
from tillworks.llm.packing_plan import PackingPattern, plan_patterns
from tillworks.llm.vocabularies import (
    MAX_TEXT_BYTES_PER_BATCH,
    HuggingFaceTokenizer,
    broadcast_vocabulary,
)
from tillworks.operators.joins import join_lookup_table
from tillworks.operators.ranking import with_running_totals
from tillworks.runtime import collect_summary, materialize, create_summary_df

_BYTES_PER_ID = 4
_PIECES_SCHEMA = """
    doc_id bigint, doc_order bigint, doc_digest bigint,
    start bigint, length bigint, doc_tokens bigint, token_ids binary
"""
_SLOTS_SCHEMA = "length bigint, first_rank bigint, pieces bigint, per_sequence bigint, first_place bigint"


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing documents into sequences of ``window`` tokens.

    The planner combines ``depth`` lengths at a resolution of ``bins`` steps. If a planned
    sequence's padding fraction exceeds ``max_padding``, its pieces are instead concatenated and
    split at sequence boundaries. With ``max_padding=1``, only documents longer than the window
    are split.
    """

    tokenizer: str = "word_bpe_49k.json"
    tokenizer_folder: str | None = None
    end_id: int = 2
    window: int = 4096
    depth: int = 4
    bins: int = 256
    max_padding: float = 0.02


def pack_documents(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    ``start`` and ``length`` locate the piece within the ``doc_tokens`` tokens of its ``doc_id``,
    and ``token_ids`` holds it as little-endian 32-bit integers. Every document ends with
    ``end_id``, which is the only token of a null or empty text. Duplicate rows are each packed.
    Sequences are numbered from 0 and filled contiguously from offset 0; pieces of equal length are
    assigned in id order.
    """
    spark = docs.sparkSession
    pieces = materialize(
        _tokenize_and_split(docs, config).withColumn(
            "piece", F.monotonically_increasing_id()
        )
    )
    histogram = dict(collect_summary(pieces.groupBy("length").count(), config.window))
    patterns = plan_patterns(histogram, config.window, config.depth, config.bins)
    slots = create_summary_df(spark, _slots(patterns, config), _SLOTS_SCHEMA)
    sort_columns = [*DOC_KEY_COLUMNS, "start", "piece"]
    ranked = with_running_totals(
        pieces.select("length", *sort_columns),
        list(map(F.asc, sort_columns)),
        by=["length"],
    )
    rank_in_slot = F.col("position") - 1 - F.col("first_rank")
    global_offset = (
        F.col("first_place")
        + F.call_function("div", rank_in_slot, F.col("per_sequence")) * config.window
        + rank_in_slot % F.col("per_sequence") * F.col("length")
    )
    assignments = ranked.join(F.broadcast(slots), "length").where(
        (rank_in_slot >= 0) & (rank_in_slot < F.col("pieces"))
    )
    assignments = materialize(assignments.select("piece", global_offset.alias("place")))
    return _split_at_sequence_boundaries(
        join_lookup_table(pieces, assignments, ["piece"], "inner"), config.window
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``token_ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _tokenize_and_split(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Tokenise each document and split it into full windows plus a remainder."""
    broadcast_tokenizer = broadcast_vocabulary(
        docs.sparkSession, config.tokenizer, config.tokenizer_folder
    )
    if not isinstance(broadcast_tokenizer.value, HuggingFaceTokenizer):
        raise InputError(f"packing needs a .json tokenizer, not {config.tokenizer}")

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, max_bytes=MAX_TEXT_BYTES_PER_BATCH):
            ids, doc_offsets = broadcast_tokenizer.value.encode_texts(chunk["text"])
            ids = np.insert(ids, doc_offsets[1:], config.end_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // config.window)
            doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            starts = (
                concat_ranges(np.zeros_like(piece_counts), piece_counts) * config.window
            )
            piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    name: chunk[name].take(doc_indices)
                    for name in ("doc_id", *DOC_KEY_COLUMNS)
                }
                | {
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_lengths[doc_indices],
                }
                | {"token_ids": pack_binary(ids, piece_offsets)}
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), *document_key(), sanitize_text()
    )
    return texts.mapInArrow(split_into_pieces, _PIECES_SCHEMA)


def _slots(patterns: list[PackingPattern], config: PackingConfig) -> Iterator[tuple]:
    """Yield ``_SLOTS_SCHEMA`` rows mapping each length's rank ranges to global start offsets."""
    assigned_counts = Counter()
    leftover_counts = Counter()
    next_offset = 0
    for pattern in patterns:
        if pattern.tokens < (1 - config.max_padding) * config.window:
            for length, num_pieces in pattern.runs:
                leftover_counts[length] += num_pieces * pattern.repeats
            continue
        run_offset = next_offset
        for length, num_pieces in pattern.runs:
            yield length, assigned_counts[
                length
            ], num_pieces * pattern.repeats, num_pieces, run_offset
            assigned_counts[length] += num_pieces * pattern.repeats
            run_offset += length * num_pieces
        next_offset += pattern.repeats * config.window
    for length, num_pieces in leftover_counts.items():
        yield length, assigned_counts[length], num_pieces, num_pieces, next_offset
        next_offset += length * num_pieces


def _split_at_sequence_boundaries(pieces: DataFrame, window: int) -> DataFrame:
    piece_start = F.col("place")
    piece_end = F.col("place") + F.col("length")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", offset, F.lit(window))
            for offset in (piece_start, piece_end - 1)
        )
    )
    sequence_start = F.col("sequence_id") * window
    slice_start = F.greatest(piece_start, sequence_start)
    offset_in_piece = slice_start - piece_start
    length = F.least(piece_end, sequence_start + window) - slice_start
    ids = F.col("token_ids").substr(
        offset_in_piece * _BYTES_PER_ID + 1, length * _BYTES_PER_ID
    )
    return pieces.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        (F.col("start") + offset_in_piece).alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (slice_start - sequence_start).alias("offset"),
        ids.alias("token_ids"),
    )
