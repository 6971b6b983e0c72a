"""Language identification with a string kernel.

The kernel between two texts is the cosine similarity of their character n-gram sets, averaged over
orders 1 to n: a blended spectrum kernel on binary features. One-vs-rest ridge regression is solved
in the span of a few landmark texts (the Nystroem method). Because the kernel is linear in the
feature vectors, the landmark coefficients reduce to one weight per n-gram and language, and a batch
of texts is scored with a single matrix multiplication.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    to_python_list,
    unpack_binary,
    map_text_batches,
    pack_binary,
)
from tillworks.llm.corpus import hash_fraction, sanitize_text
from tillworks.runtime import collect_summary, create_summary_df, working_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_TEXTS_PER_MATMUL = 32
_EXAMPLES_PER_PARTITION = 2000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SpectrumKernel:
    """Kernel on n-grams of 1 to ``orders`` characters, with ``2 ** cell_bits`` buckets per order.

    Texts are lowercased and padded with a space at both ends, and every non-letter ASCII character
    is replaced with a space.
    """

    orders: int = 4
    cell_bits: int = 15

    @property
    def width(self) -> int:
        return self.orders << self.cell_bits

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return a packed bitmap per text, marking the buckets that its n-grams hash to."""
        signatures = np.empty((len(texts), self.width // 8), np.uint8)
        for row, text in enumerate(to_python_list(pc.utf8_lower(texts))):
            code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
            is_separator = (code_points < ord("a")) | (
                (code_points > ord("z")) & (code_points < 128)
            )
            code_points = np.where(is_separator, np.uint32(ord(" ")), code_points)
            bitmap = np.zeros((self.orders, 1 << self.cell_bits), bool)
            hashes = np.zeros(len(code_points) + 1, np.uint32)
            for order in range(self.orders):
                hashes = (hashes[:-1] + code_points[order:]) * _HASH_MULTIPLIER
                bitmap[order][(hashes >> (32 - self.cell_bits)).astype(np.intp)] = True
            signatures[row] = np.packbits(bitmap)
        return signatures

    def vectors(self, signatures: np.ndarray) -> np.ndarray:
        """Expand signatures into normalized feature vectors whose dot products equal the kernel."""
        by_order = signatures.reshape(len(signatures), self.orders, -1)
        bit_counts = np.bitwise_count(by_order.view(np.uint64)).sum(
            axis=2, keepdims=True
        )
        scales = (1 / np.sqrt(self.orders * np.maximum(bit_counts, 1))).astype(
            np.float32
        )
        return (np.unpackbits(by_order, axis=2) * scales).reshape(len(signatures), -1)

    def times(self, signatures: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' feature vectors by ``matrix`` in small batches."""
        product = np.empty((len(signatures), matrix.shape[1]))
        for start in range(0, len(signatures), _TEXTS_PER_MATMUL):
            batch = slice(start, start + _TEXTS_PER_MATMUL)
            product[batch] = self.vectors(signatures[batch]) @ matrix
        return product

    def between(self, signatures: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between texts and landmarks."""
        chunks = np.array_split(
            landmarks, math.ceil(len(landmarks) / (4 * _TEXTS_PER_MATMUL))
        )
        return np.hstack(
            [self.times(signatures, self.vectors(chunk).T) for chunk in chunks]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier whose ``weights`` have a row per hash bucket and a column per language."""

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        if not self.languages:
            return {
                "lang_pred": np.full(len(texts), UNDETERMINED),
                "score": np.zeros(len(texts)),
            }
        scores = self.kernel.times(self.kernel.signatures(texts), self.weights)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, scores.max(axis=1).clip(0, 1).round(4), 0.0),
        }


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 2500,
    landmarks: int = 256,
    ridge: float = 0.01,
    kernel: SpectrumKernel = SpectrumKernel(),
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Up to ``rows_per_language`` distinct texts per language are sampled by hash. Rows with a null
    language or no letters are ignored. Raises an error for more than ``MAX_LANGUAGES`` languages.
    ``landmarks`` is divided evenly among the languages, with a minimum of four each.
    """
    spark = docs.sparkSession
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text())
    labelled = labelled.where(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("lot", hash_fraction("text"))
    with working_tables(spark) as store:
        hashes_by_lang = _collect_smallest_hashes(
            store(labelled.select("lang", "lot").distinct()), rows_per_language
        )
        if not (languages := tuple(hashes_by_lang)):
            return LanguageModel(kernel, (), np.zeros((kernel.width, 0), np.float32))
        landmarks_per_lang = max(landmarks // len(languages), 4)
        thresholds = [
            (lang, label, hashes[-1], hashes[:landmarks_per_lang][-1])
            for label, (lang, hashes) in enumerate(hashes_by_lang.items())
        ]
        thresholds = create_summary_df(
            spark, thresholds, "lang string, label int, last double, landmark double"
        )
        texts = (
            labelled.join(F.broadcast(thresholds), "lang")
            .where(F.col("lot") <= F.col("last"))
            .select("label", "lot", "landmark", "text")
            .distinct()
        )
        examples = store(_with_signatures(texts, kernel))
        landmark_rows = examples.where(F.col("lot") <= F.col("landmark"))
        landmark_rows = landmark_rows.toArrow().sort_by(
            [("label", "ascending"), ("lot", "ascending")]
        )
        basis = spark.sparkContext.broadcast(_signature_matrix(landmark_rows))
        gram, rhs = _compute_normal_equations(examples, basis, kernel, len(languages))
    regularized_gram = gram + ridge * kernel.between(basis.value, basis.value)
    coefficients = np.linalg.lstsq(regularized_gram, rhs, rcond=1e-12)[0]
    weights = np.zeros((kernel.width, len(languages)))
    for start in range(0, len(coefficients), _TEXTS_PER_MATMUL):
        batch = slice(start, start + _TEXTS_PER_MATMUL)
        weights += kernel.vectors(basis.value[batch]).T @ coefficients[batch]
    return LanguageModel(kernel, languages, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the predicted language's regression output, clipped to [0, 1]. A null text, a text
    with no letters or a model with no languages yields ``und`` and 0. Ties go to the language that
    sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_batches(
        docs.select("doc_id", sanitize_text()),
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def _collect_smallest_hashes(
    hashes: DataFrame, per_language: int
) -> dict[str, np.ndarray]:
    """Return the smallest hashes for each language, with languages in sorted order.

    Rows are pre-filtered so that few extra hashes are collected to the driver.
    """
    counts = sorted(collect_summary(hashes.groupBy("lang").count(), MAX_LANGUAGES))
    lang_sizes = [(lang, label, count) for label, (lang, count) in enumerate(counts)]
    lang_sizes = create_summary_df(
        hashes.sparkSession, lang_sizes, "lang string, label int, texts bigint"
    )
    is_candidate = F.col("lot") * F.col("texts") < 1.25 * per_language + 32
    candidates = (
        hashes.join(F.broadcast(lang_sizes), "lang")
        .where(is_candidate)
        .select("label", "lot")
        .toArrow()
    )
    labels, values = (column.to_numpy() for column in candidates.sort_by("lot").columns)
    return {
        lang: values[labels == label][:per_language]
        for label, (lang, _) in enumerate(counts)
    }


def _with_signatures(texts: DataFrame, kernel: SpectrumKernel) -> DataFrame:
    def compute_signatures(chunk: pa.Array) -> dict:
        offsets = np.arange(len(chunk) + 1) * (kernel.width // 8)
        return {"signature": pack_binary(kernel.signatures(chunk).ravel(), offsets)}

    return map_text_batches(texts, compute_signatures, "signature binary")


def _signature_matrix(rows: pa.Table) -> np.ndarray:
    return unpack_binary(rows["signature"], "u1")[0].reshape(len(rows), -1)


def _compute_normal_equations(
    examples: DataFrame, basis: Broadcast, kernel: SpectrumKernel, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y for the example-by-landmark kernel matrix K and one-hot labels Y."""

    def compute_partial_sums(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lot", "ascending"), ("label", "ascending")])
        similarities = kernel.between(_signature_matrix(rows), basis.value)
        targets = np.eye(num_languages)[rows["label"].to_numpy()]
        products = (similarities.T @ np.hstack([similarities, targets])).ravel()
        return pa.table({"cell": np.arange(len(products)), "product": products})

    num_partitions = math.ceil(examples.count() / _EXAMPLES_PER_PARTITION)
    totals = (
        examples.withColumn("part", F.pmod(F.hash("lot"), num_partitions))
        .repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(compute_partial_sums, "cell bigint, product double")
        .groupBy("cell")
        .agg(F.sum("product").alias("product"))
    )
    num_landmarks = len(basis.value)
    sums = (
        totals.toArrow()
        .sort_by("cell")["product"]
        .to_numpy()
        .reshape(num_landmarks, -1)
    )
    return sums[:, :num_landmarks], sums[:, num_landmarks:]
