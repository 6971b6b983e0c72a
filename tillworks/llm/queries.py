"""Jobs that take ``(spark, data_dir)`` and apply the corpus operators to that directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import quality_classifier, warc
from tillworks.llm.corpus import in_fold, read_corpus_table
from tillworks.llm.decontamination import flag_documents
from tillworks.llm.fertility import evaluate_documents
from tillworks.llm.html_extraction import extract_pages
from tillworks.llm.jaccard_join import find_similarity_components
from tillworks.llm.language_id import fit_language_model, identify_languages
from tillworks.llm.line_templates import remove_template_lines
from tillworks.llm.packing import pack_documents
from tillworks.llm.recurrent_lm import score_documents
from tillworks.llm.shingle_sets import SimilarityConfig
from tillworks.runtime import materialize, new_scratch_path


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out the labels of a third of them."""
    held_out = in_fold(1, 3)
    features = quality_classifier.extract_document_features(
        read_corpus_table(spark, data_dir, "documents")
    )
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    model = quality_classifier.fit_quality_model(features, labels)
    scored = quality_classifier.score_quality(features, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to a new directory, then read back and list the records."""
    archive_dir = output_dir or new_scratch_path(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(
        materialize(warc.read_archive(spark, archive_dir, payloads=False))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model trained on six of seven folds."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), in_fold(2, 7)
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return remove_template_lines(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    return flag_documents(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.9)
    return find_similarity_components(
        read_corpus_table(spark, data_dir, "documents"), config
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every page."""
    return extract_pages(read_corpus_table(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and list the pieces with a checksum."""
    pieces = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on length, repetition and tokenizer fertility."""
    return evaluate_documents(read_corpus_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
