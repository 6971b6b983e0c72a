"""Within-document repetition metrics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    combine_hashes,
    offsets_to_parent_indices,
    sums,
    value_counts_per_list,
)


def repeated_words(words: TokenizedTexts, n: int = 3) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = words.ngram_starts(n)
    ngram_keys = combine_hashes(
        words.ngram_hashes(n), offsets_to_parent_indices(words.bounds).astype(np.uint64)
    )[starts]
    order = np.argsort(ngram_keys)
    duplicate_indices = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(n):
        is_covered[repeated_starts + offset] = True
    return sums(is_covered, words.bounds)


def count_lines_and_duplicates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy()[codes]
        > 0
    )
    line_counts = sums(has_word, line_lists.offsets.to_numpy())
    text_indices, _ = value_counts_per_list(
        codes[has_word], lengths_to_offsets(line_counts)
    )
    return line_counts, line_counts - np.bincount(text_indices, minlength=len(texts))
