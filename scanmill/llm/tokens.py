"""Tokenization with a pretrained vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from scanmill.llm.annotation import annotate, share
from scanmill.llm.arrays import from_binary, sizes_to_offsets, to_binary

_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 64 << 20
_WORD_BATCH_SIZE = 128


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document id. Serialized to executors, so they do not need the file."""

    definition: str = field(repr=False)
    size: int
    end_id: int
    word_by_word: bool

    @classmethod
    def load(
        cls,
        name: str,
        end_id: int,
        word_by_word: bool = False,
        folder: str | None = None,
    ) -> Self:
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        Set ``word_by_word`` only if the tokenizer discards whitespace and encodes each word independently. Each
        worker then caches token ids per word, which produces the same output several times faster.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        tokenizer = _load_tokenizer(definition)
        combined, first, second = tokenizer.encode_batch(
            [" one,\n\ttwo ", "one,", "two"], add_special_tokens=False
        )
        if word_by_word and combined.ids != first.ids + second.ids:
            raise ValueError(
                f"{name} encodes white space, so it cannot be applied word by word"
            )
        return cls(
            definition,
            max(tokenizer.get_vocab_size(), end_id + 1),
            end_id,
            word_by_word,
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype, uint16 or uint32, that fits every token id."""
        return np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, including the end-of-document token. Null or empty ``text`` has a count of 1."""
    return _tokenize(
        docs, vocabulary, "n_tokens bigint", lambda ids, offsets: np.diff(offsets)
    )


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` array with the untruncated token ids of ``text``, followed by the end-of-document id."""
    return _tokenize(docs, vocabulary, "token_ids array<int>", id_lists)


def with_packed_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a binary ``packed_ids`` column with the ids of :func:`with_token_ids` packed as ``vocabulary.id_type``."""
    return _tokenize(docs, vocabulary, "packed_ids binary", to_binary)


def id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.astype(np.int32))


def _tokenize(
    docs: DataFrame, vocabulary: Vocabulary, schema: str, to_column
) -> DataFrame:
    # Python workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    encoder = share(docs.sparkSession, _Encoder(vocabulary))
    return annotate(
        docs,
        "text",
        lambda: lambda texts: [to_column(*encoder.value.encode(texts))],
        schema,
        _SLICE_BYTES,
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self._vocabulary.definition)

    @cached_property
    def _ends_word(self) -> np.ndarray | None:
        """Boolean mask of end-of-word tokens, indexed by id, or None if the model has no end-of-word suffix."""
        if not (suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None)):
            return None
        tokens = map(self._tokenizer.id_to_token, range(self._vocabulary.size))
        return np.array(
            [token is not None and token.endswith(suffix) for token in tokens]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending the end-of-document id to each text."""
        ids, offsets = (
            self._word_by_word(texts)
            if self._vocabulary.word_by_word
            else self._whole(texts)
        )
        return np.insert(
            ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        id_arrays = [
            np.array(encoding.ids, self._vocabulary.id_type)
            for (encoding,) in encodings
        ]
        return np.concatenate(id_arrays), sizes_to_offsets(
            [len(ids) for ids in id_arrays]
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = words.flatten().dictionary_encode()
        ids, word_offsets = from_binary(
            self._recall(encoded.dictionary).take(encoded.indices),
            self._vocabulary.id_type,
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _recall(self, words: pa.Array) -> pa.BinaryArray:
        """Look up the token ids of distinct words, encoding and caching any misses.

        A full cache evicts its newer half, since frequent words tend to be seen first.
        """
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        word_indices = pc.index_in(self._known_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        self._known_words, self._known_ids = (
            pa.concat_arrays([self._known_words, uncached_words]),
            pa.concat_arrays([self._known_ids, self._encode_words(uncached_words)]),
        )
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        order = pc.sort_indices(pc.utf8_is_alpha(words)).to_numpy()
        sorted_words = words.take(order).to_numpy(zero_copy_only=False).tolist()
        ids = []
        sizes = []
        for start in range(0, len(sorted_words), _WORD_BATCH_SIZE):
            batch = sorted_words[start : start + _WORD_BATCH_SIZE]
            batch_ids, batch_sizes = self._encode_together(batch) or self._encode_apart(
                batch
            )
            ids += batch_ids
            sizes += batch_sizes.tolist()
        return to_binary(
            np.array(ids, self._vocabulary.id_type), sizes_to_offsets(sizes)
        ).take(np.argsort(order))

    def _encode_together(self, words: list[str]) -> tuple[list[int], np.ndarray] | None:
        """Encode purely alphabetic words as a single string, which is faster than encoding them separately.

        Returns None if this fast path does not apply or the end-of-word token count differs from the word count.
        """
        if self._ends_word is None or not "".join(words).isalpha():
            return None
        ids = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )[0].ids
        word_ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else None
        )

    def _encode_apart(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
