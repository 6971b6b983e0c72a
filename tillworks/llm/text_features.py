"""Surface text features that are independent of language and topic."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.batches import (
    TokenizedTexts,
    character_classes,
    to_code_points,
    entropy_per_list,
    sums,
    value_counts_per_list,
)
from tillworks.llm.repetition import count_lines_and_duplicates, repeated_words

FEATURE_COLUMNS = (
    *("log_words", "mean_word_length", "word_length_spread", "space_share"),
    *("capital_share", "other_letter_share", "digit_share", "stop_share", "mark_share"),
    *("symbol_share", "unprintable_share"),
    *(
        "short_words",
        "long_words",
        "letterless_words",
        "capitalised_words",
        "sentence_ends",
    ),
    *("distinct_words", "commonest_word", "word_entropy", "repeated_words"),
    *("log_words_per_line", "repeated_lines"),
)

# Uppercase letters, other letters, digits, sentence terminators, prose punctuation, other symbols.
_CHAR_CLASS_PATTERNS = (
    r"\p{Lu}",
    r"[\p{L}\p{M}]",
    r"\p{N}",
    r"\p{Sentence_Terminal}",
    r"""[,;:'"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}]""",
    r"[[\p{P}\p{S}]--\N{REPLACEMENT CHARACTER}]",
)
_UNPRINTABLE, _CAPITAL, _LETTER, _DIGIT, _STOP, _MARK, _SYMBOL = range(
    len(_CHAR_CLASS_PATTERNS) + 1
)


def describe_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``FEATURE_COLUMNS`` for each text. All values are finite, and 0 for an empty text."""
    words = TokenizedTexts.split(texts)
    code_points, offsets = to_code_points(words.distinct)
    char_classes = character_classes(_CHAR_CLASS_PATTERNS)[code_points]
    class_counts = [
        sums(char_classes == class_id, offsets)
        for class_id in range(len(_CHAR_CLASS_PATTERNS) + 1)
    ]
    num_words = np.maximum(words.counts, 1)
    num_word_chars = words.total(words.lengths)
    mean_length = num_word_chars / num_words
    mean_squared_length = words.total(words.lengths.astype(np.int64) ** 2) / num_words
    text_length = pc.utf8_length(texts).to_numpy()
    text_indices, word_freqs = value_counts_per_list(words.codes, words.bounds)
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, text_indices, word_freqs)
    num_lines, num_duplicate_lines = count_lines_and_duplicates(texts)

    def char_fraction(class_id: int) -> np.ndarray:
        return words.total(class_counts[class_id]) / np.maximum(num_word_chars, 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return words.total(mask) / num_words

    return {
        "log_words": np.log1p(words.counts),
        "mean_word_length": mean_length,
        "word_length_spread": np.sqrt(
            np.maximum(mean_squared_length - mean_length**2, 0)
        ),
        "space_share": (text_length - num_word_chars) / np.maximum(text_length, 1),
        "capital_share": char_fraction(_CAPITAL),
        "other_letter_share": char_fraction(_LETTER),
        "digit_share": char_fraction(_DIGIT),
        "stop_share": char_fraction(_STOP),
        "mark_share": char_fraction(_MARK),
        "symbol_share": char_fraction(_SYMBOL),
        "unprintable_share": char_fraction(_UNPRINTABLE),
        "short_words": word_fraction(
            (words.lengths <= 3) & (class_counts[_LETTER] > 0)
        ),
        "long_words": word_fraction(words.lengths > 15),
        "letterless_words": word_fraction(
            class_counts[_CAPITAL] + class_counts[_LETTER] == 0
        ),
        "capitalised_words": word_fraction(char_classes[offsets[:-1]] == _CAPITAL),
        "sentence_ends": word_fraction(char_classes[offsets[1:] - 1] == _STOP),
        "distinct_words": np.bincount(text_indices, minlength=len(texts)) / num_words,
        "commonest_word": max_word_freq / num_words,
        "word_entropy": entropy_per_list(text_indices, word_freqs, num_words)
        / np.log2(num_words + 1),
        "repeated_words": repeated_words(words) / num_words,
        "log_words_per_line": np.log1p(words.counts / np.maximum(num_lines, 1)),
        "repeated_lines": num_duplicate_lines / np.maximum(num_lines, 1),
    }
