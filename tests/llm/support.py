"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.runtime import create_summary_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row doc_order doc_digest score size words line line_numbers remaining template kept count start
    length fingerprint held_out payload shard label item_id
""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def generate_text(seed: object, num_words: int) -> str:
    """Generate random pseudo-words mixed with stop words. Different seeds give unrelated text."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def make_edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, generate_text("long", 30_000)),
        (904, "x" * 50_000),
        (905, "İSTANBUL Straße ΣΑΣ é 😀 中文 \x00 <|endoftext|> it's"),
        (906, generate_text("twice", 80)),
        (906, generate_text("twice", 80)),
        (906, generate_text("same id", 80)),
        (None, generate_text("no id", 80)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(
        create_summary_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def collect_id_text_pairs(docs: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text)`` pairs, asserting the ``create_documents_df`` columns are intact."""
    rows = docs.collect()
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert all(set(row[2:]) == {"other"} for row in rows)
    return [row[:2] for row in rows]
