"""Score full documents with a GRU language model trained on the corpus.

The most frequent words have their own token ids, and all others map to a word-shape id. A word's
probability given its shape comes from exact corpus counts, so every token has a proper probability.
Training makes a single pass over the training documents, in rounds: model replicas train on
different documents in parallel, then their parameters are averaged. The averages are the only
state, so losing an executor costs one task of one round.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numeric import zero_if_null
from tillworks.llm.batches import (
    split_batches,
    unpack_binary,
    map_text_batches,
    pack_binary,
)
from tillworks.llm.corpus import sanitize_text
from tillworks.llm.gru import Network, Trainer
from tillworks.llm.lexicon import (
    ENCODED_SCHEMA,
    MAX_COMMON_WORDS,
    Lexicon,
    build_lexicon,
    count_tokens,
)
from tillworks.operators.joins import look_up
from tillworks.runtime import materialize, working_tables

_TOKENS_PER_REPLICA = 1_000_000
_MAX_REPLICAS = 4096
_SCORING_BATCH_BYTES = 32 << 20
_NUM_PARAM_SLICES = 64


@dataclass(frozen=True)
class RecurrentModelConfig:
    """Network dimensions and training hyperparameters.

    ``common_words`` caps how many word counts are broadcast. Counts for rarer words are joined
    instead, so it does not affect results as long as it is well above ``vocabulary``.
    """

    vocabulary: int = 4096
    classes: int = 48
    embedding: int = 15
    hidden: int = 23
    truncation: int = 24
    lanes: int = 512
    learning_rate: float = 0.15
    turns: int = 6
    common_words: int = MAX_COMMON_WORDS


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: RecurrentModelConfig = RecurrentModelConfig(),
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Tokens are the ASCII-lowercased words plus an end-of-text token; a null or empty text has only
    the latter. ``score`` is the log10 probability of a text, and ``base_score`` is the same under a
    unigram model with add-one smoothing. ``n_known`` counts the tokens seen in the training data,
    whose size is ``train_tokens``. Duplicate rows are trained on once per occurrence. With no
    training data, all token ids are equally likely.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), sanitize_text()
    )
    with working_tables(spark) as store:
        token_counts = store(count_tokens(texts.where(~F.col("held_out"))))
        lexicon = build_lexicon(token_counts, config.vocabulary, config.common_words)
        lexicon_bc = spark.sparkContext.broadcast(lexicon)
        encoded = map_text_batches(
            texts, lambda chunk: lexicon_bc.value.encode(chunk), ENCODED_SCHEMA
        )
        encoded = store(encoded.withColumn("row", F.monotonically_increasing_id()))
        network = Network.for_counts(
            lexicon.masses, config.classes, config.embedding, config.hidden
        )
        params = _train(encoded.where(~F.col("held_out")), network, lexicon, config)
        scored = map_text_batches(
            encoded.drop("rare"),
            lambda ids: {
                "nats": network.log_likelihoods(params, *unpack_binary(ids, "<u2"))
            },
            "nats double",
            column="ids",
            max_bytes=_SCORING_BATCH_BYTES,
        )
        rare_log = zero_if_null("rare_log")
        log_denominator = math.log10(lexicon.tokens + lexicon.distinct + 1)
        return materialize(
            scored.join(
                _aggregate_rare_words(encoded, token_counts), "row", "left"
            ).select(
                "doc_id",
                "held_out",
                "n_tokens",
                (F.col("n_known") + zero_if_null("rare_known")).alias("n_known"),
                F.lit(lexicon.tokens).cast("bigint").alias("train_tokens"),
                (
                    F.col("own_log") + rare_log - F.col("n_tokens") * log_denominator
                ).alias("base_score"),
                (F.col("nats") / math.log(10) + F.col("shaped_log") + rare_log).alias(
                    "score"
                ),
            )
        )


def _aggregate_rare_words(encoded: DataFrame, token_counts: DataFrame) -> DataFrame:
    rare_words = encoded.select("row", F.explode("rare").alias("word"))
    return (
        look_up(rare_words, token_counts.select("word", "count"), ["word"], "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log"),
        )
    )


def _train(
    encoded: DataFrame, network: Network, lexicon: Lexicon, config: RecurrentModelConfig
) -> np.ndarray:
    """Return the trained parameters. Adagrad's accumulators are carried with them across rounds."""
    num_replicas = min(
        lexicon.tokens // (config.turns * _TOKENS_PER_REPLICA) + 1, _MAX_REPLICAS
    )
    params = network.initial_vector(lexicon.masses)
    state = np.concatenate([params, np.ones_like(params)])
    assigned_round = F.pmod(F.xxhash64("doc_id", "n_tokens"), config.turns)
    for round_index in range(config.turns):
        ids_df = (
            encoded.where(assigned_round == round_index)
            .select("ids")
            .coalesce(num_replicas)
        )
        state = _run_training_round(ids_df, network, state, config)
    return state[: len(params)]


def _run_training_round(
    ids_df: DataFrame, network: Network, state: np.ndarray, config: RecurrentModelConfig
) -> np.ndarray:
    """Train one replica per partition, then average each state slice, weighted by token count."""
    state_bc = ids_df.sparkSession.sparkContext.broadcast(state)
    slice_offsets = np.linspace(0, len(state), _NUM_PARAM_SLICES + 1).astype(np.int64)

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state, num_tokens = state_bc.value.copy(), 0
        trainer = Trainer(
            network,
            *np.split(local_state, 2),
            config.truncation,
            config.lanes,
            config.learning_rate,
        )
        for chunk in split_batches(batches, "ids"):
            token_ids, _ = unpack_binary(chunk["ids"], "<u2")
            trainer.learn(token_ids)
            num_tokens += len(token_ids)
        if num_tokens:
            columns = (
                np.arange(_NUM_PARAM_SLICES),
                np.full(_NUM_PARAM_SLICES, num_tokens),
                pack_binary(local_state, slice_offsets),
            )
            yield pa.record_batch(list(columns), ["slice", "tokens", "state"])

    def average_replicas(replicas: pa.Table) -> pa.Table:
        states = unpack_binary(replicas["state"], "<f4")[0].reshape(len(replicas), -1)
        mean = np.average(states, axis=0, weights=replicas["tokens"].to_numpy()).astype(
            "<f4"
        )
        return pa.table({"slice": replicas["slice"][:1], "state": [mean.tobytes()]})

    averaged = (
        ids_df.mapInArrow(train_replica, "slice bigint, tokens bigint, state binary")
        .groupBy("slice")
        .applyInArrow(average_replicas, "slice bigint, state binary")
        .toArrow()
    )
    state_bc.unpersist()
    return (
        unpack_binary(averaged.sort_by("slice")["state"], "<f4")[0]
        if len(averaged)
        else state
    )
