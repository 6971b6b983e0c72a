"""Wrappers for public tokenizers that encode each distinct word once instead of every text."""

import base64
import itertools
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillworks.errors import InputError
from tillworks.llm.batches import (
    TokenizedTexts,
    to_python_list,
    lengths_to_offsets,
    concat_ranges,
)
from tillworks.runtime import distribute_library
from tillworks.sources import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20
# Tokens take far more memory than their text, so texts are encoded in smaller batches than usual.
MAX_TEXT_BYTES_PER_BATCH = 2 << 20

_ENCODE_BATCH_SIZE = 256
# The pre-tokenization pattern published with byte-level BPE rank files.
_BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def broadcast_vocabulary(
    spark: SparkSession,
    filename: str,
    directory: str | None = None,
    cache_bytes: int = 32 << 20,
) -> Broadcast:
    """Broadcast a vocabulary file as a tokenizer. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    if directory is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise InputError(
                f"name the folder of {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        directory = os.environ[TOKENIZER_DIR_ENV_VAR]
        directory = (
            f"file:{os.path.abspath(directory)}"
            if os.path.isdir(directory)
            else directory
        )
    path = f"{directory}/{filename}"
    tokenizer_cls = _TOKENIZERS_BY_SUFFIX.get(os.path.splitext(filename)[1])
    if tokenizer_cls is None or not files.exists(spark, path):
        raise InputError(
            f"{path} is not an existing {' or '.join(_TOKENIZERS_BY_SUFFIX)} file"
        )
    content = files.read_bytes(spark, path)
    if len(content) > MAX_FILE_BYTES:
        raise InputError(f"{path} is too large for a vocabulary")
    distribute_library(spark)
    return spark.sparkContext.broadcast(tokenizer_cls(content, cache_bytes))


class CachedTokenizer(ABC):
    """Base class for tokenizers with a size-limited, per-process cache of encoded words."""

    def __init__(self, content: bytes, memory_bytes: int):
        self.content = content
        self.memory_bytes = memory_bytes
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint16)
        self._bounds = np.zeros(1, np.int32)

    @abstractmethod
    def encode_each(self, texts: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each text, without adding special tokens."""

    @property
    @abstractmethod
    def is_fallback(self) -> np.ndarray:
        """Boolean mask over token ids marking fallback tokens for out-of-vocabulary input."""

    def encode_words(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Encode word by word and return the concatenated token ids and per-text offsets."""
        cache_indices = self._remember(words.distinct)
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        ids = self._ids[concat_ranges(starts[words.codes], lengths[words.codes])]
        return ids.astype("<u4"), lengths_to_offsets(words.total(lengths))

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of each word.

        A full cache evicts its newer half, since words seen earlier tend to be more frequent.
        """
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > self.memory_bytes
        ):
            half = len(self._words) // 2
            self._words, self._bounds = self._words[:half], self._bounds[: half + 1]
            self._ids = self._ids[: self._bounds[-1]]
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses).cast(pa.string())
        ids, offsets = self._encode_all(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = np.concatenate(
            [self._ids, ids.astype(np.min_scalar_type(ids.max(initial=0)))]
        )
        self._bounds = np.concatenate(
            [self._bounds, self._bounds[-1] + offsets[1:]], dtype=np.int32
        )
        return cache_indices

    def _encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for batch in itertools.batched(to_python_list(texts), _ENCODE_BATCH_SIZE):
            encoded = self.encode_each(list(batch))
            ids.extend(itertools.chain.from_iterable(encoded))
            lengths.extend(map(len, encoded))
        return np.array(ids, "<u4"), lengths_to_offsets(lengths)


class SentencePieceTokenizer(CachedTokenizer):
    """Tokenizer backed by a SentencePiece ``.model`` file."""

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def encode_each(self, texts: Sequence[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        ids = list(range(self._model.vocab_size()))
        return np.array(self._model.is_byte(ids)) | np.array(
            self._model.is_unknown(ids)
        )


class TiktokenTokenizer(CachedTokenizer):
    """Tokenizer backed by a ``.tiktoken`` rank file. Words are encoded with a leading space."""

    # BPE merging takes quadratic time, so longer words are split into chunks of this length.
    _LONGEST_RUN = 1000

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self.content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "ranks", pat_str=_BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode_each(self, texts: Sequence[str]) -> list[list[int]]:
        return [self._encode(f" {text}") for text in texts]

    def _encode(self, text: str) -> list[int]:
        if len(text) <= self._LONGEST_RUN:
            return self._encoding.encode_ordinary(text)
        chunks = (
            text[i : i + self._LONGEST_RUN]
            for i in range(0, len(text), self._LONGEST_RUN)
        )
        return list(itertools.chain.from_iterable(map(self._encode, chunks)))

    @cached_property
    def is_fallback(self) -> np.ndarray:
        mask = np.zeros(self._encoding.n_vocab, bool)
        for byte in range(128, 256):
            mask[self._encoding.encode_single_token(bytes([byte]))] = True
        return mask


class HuggingFaceTokenizer(CachedTokenizer):
    """Tokenizer backed by a Hugging Face ``tokenizers`` ``.json`` file."""

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_each(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokenizer's exact token ids for whole texts, and per-text offsets."""
        if self._ignores_white_space:
            return self.encode_words(TokenizedTexts.split(texts))
        return self._encode_all(texts)

    @cached_property
    def _ignores_white_space(self) -> bool:
        probe = " One  two's\tthree,\n4 .\r\nfive\x0b\x0csix "
        text_ids, *word_ids = self.encode_each([probe, *probe.split()])
        return text_ids == list(itertools.chain.from_iterable(word_ids))

    @cached_property
    def is_fallback(self) -> np.ndarray:
        ids = [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        return np.array(
            [
                text == "\N{REPLACEMENT CHARACTER}"
                for text in self._tokenizer.decode_batch(ids)
            ]
        )


_TOKENIZERS_BY_SUFFIX = {
    ".json": HuggingFaceTokenizer,
    ".model": SentencePieceTokenizer,
    ".tiktoken": TiktokenTokenizer,
}
