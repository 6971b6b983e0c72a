"""64-bit SimHash and its multi-index search (Norouzi et al., 2012) as Spark expressions."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
MAX_RADIUS = 15


def with_simhash(
    df: DataFrame, hashes_col: str, max_hashes: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and the ``fingerprint`` of an odd number of hashes, up to ``max_hashes``.

    Each fingerprint bit is the majority vote of that bit across the hashes. All 64 votes are
    computed at once with carry-save adders on 64-bit words: three words of one weight reduce to a
    sum of the same weight and a carry of the next. For 2^k - 1 words, the final carry is the
    majority. Shorter arrays are padded with alternating all-zero and all-one words, which cancel.
    """
    num_weights = max_hashes.bit_length()
    words = [
        f"coalesce(get({hashes_col}, {n}), {-(n % 2)}L)"
        for n in range(2**num_weights - 1)
    ]
    words_by_weight = [words, *([] for _ in range(num_weights - 1))]
    alias_ids = itertools.count()
    while not words_by_weight[-1]:
        # Alias intermediate results every few levels so the expressions don't grow exponentially.
        reduced = _carry_save_add(_carry_save_add(words_by_weight))
        aliased = [
            {f"bits_{next(alias_ids)}": word for word in words} for words in reduced
        ]
        columns = (
            f"{word} AS {name}" for words in aliased for name, word in words.items()
        )
        df = df.selectExpr(*keep_cols, *columns)
        words_by_weight = list(map(list, aliased))
    return df.selectExpr(*keep_cols, f"{words_by_weight[-1][0]} AS fingerprint")


def _carry_save_add(words_by_weight: list[list[str]]) -> list[list[str]]:
    reduced = [[] for _ in words_by_weight]
    for weight, words in enumerate(words_by_weight):
        for triple in itertools.batched(words, 3):
            if len(triple) < 3:
                reduced[weight].extend(triple)
            else:
                a, b, c = triple
                reduced[weight].append(f"({a} ^ {b} ^ {c})")
                reduced[weight + 1].append(f"(({a} & {b}) | ({c} & ({a} | {b})))")
    return reduced


def hamming_distance(left_col: str, right_col: str) -> Column:
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))


def probe_keys(fingerprint_col: str, table_id: str, radius: int) -> Column:
    """Return one lookup key per fingerprint block for the index table ``table_id``."""
    return F.expr(
        f"array({', '.join(key for key, _ in _block_keys(fingerprint_col, table_id, radius))})"
    )


def index_keys(fingerprint_col: str, table_id: str, radius: int) -> Column:
    """Return the key of each fingerprint block, plus every variant with one bit flipped.

    There are more than ``radius / 2`` blocks, so two fingerprints within ``radius`` differ by at
    most one bit in some block. A probe key of one is therefore an index key of the other.
    """
    keys = (
        f"{key} ^ {flip_mask}L"
        for key, width in _block_keys(fingerprint_col, table_id, radius)
        for flip_mask in (0, *(1 << bit for bit in range(width)))
    )
    return F.expr(f"array({', '.join(keys)})")


def keys_per_fingerprint(radius: int) -> int:
    return FINGERPRINT_BITS + _block_count(radius)


def _block_count(radius: int) -> int:
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    return max(radius // 2 + 1, 2)


def _block_keys(
    fingerprint_col: str, table_id: str, radius: int
) -> list[tuple[str, int]]:
    """Return each block's key (its bits, prefixed with the table and block ids) and bit width."""
    num_blocks = _block_count(radius)
    max_width = -(-FINGERPRINT_BITS // num_blocks)
    bit_offsets = [
        FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    return [
        (
            f"(shiftleft({table_id} * {num_blocks}L + {block}, {max_width})"
            f" | (shiftright({fingerprint_col}, {low}) & {2 ** (high - low) - 1}L))",
            high - low,
        )
        for block, (low, high) in enumerate(itertools.pairwise(bit_offsets))
    ]
