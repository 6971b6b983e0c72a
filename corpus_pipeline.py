"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the columns of
``docs``. An empty input produces an empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.corpus import read_corpus_table
from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.fertility import drop_rejected
from tillworks.llm.jaccard_join import drop_near_duplicates
from tillworks.llm.line_templates import clean_documents
from tillworks.llm.packing import pack_documents
from tillworks.runtime import materialize, working_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outside their language's fertility bounds."""
    return drop_rejected(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines, drop documents left empty, and recompute ``n_chars``."""
    cleaned_df = clean_documents(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by five-word shingle Jaccard similarity >= 0.8."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece of token ids a sequence and an offset within it."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each intermediate result is persisted as Parquet until the next one has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_stack = ExitStack()
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        with previous_stack, ExitStack() as current_stack:
            persist = current_stack.enter_context(working_tables(spark))
            docs = persist(stage(spark, docs, sf_dir))
            previous_stack = current_stack.pop_all()
    with previous_stack:
        return materialize(final_stage(spark, docs, sf_dir))
