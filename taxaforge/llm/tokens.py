"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from taxaforge.llm.corpus import TEXT_INDEX, Columns, select_keyed_texts, map_texts
from taxaforge.workspace import MAX_ARROW_BATCH_BYTES

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_KNOWN_WORDS = 1_200_000

# Each lookup scans the entire word cache, so avoid splitting Arrow batches into smaller chunks.
_PORTION_BYTES = 2 * MAX_ARROW_BATCH_BYTES
_WORDS_PER_CALL = 256
_ID_LISTS = pa.list_(pa.uint32())


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``max_tokens`` ids.

    Returns ``doc_id``, the ``piece`` number, its ``start`` offset in the document's tokens, its
    ``length``, and the ``ids`` as little-endian unsigned 32-bit integers. ``tokenizer_file`` is a
    ``tokenizers`` library file that must be readable by every executor. It defaults to
    ``DEFAULT_TOKENIZER`` in the directory given by the ``TOKENIZER_DIR`` environment variable.

    Texts are never truncated; a null or empty text yields only ``end_id``. Rows are processed
    independently, so document ids may be duplicated or null. Other columns are ignored.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    return map_texts(
        select_keyed_texts(docs).drop("text_hash"),
        partial(_encode_pieces, CachingEncoder(path), max_tokens, end_id),
        "piece int, start long, length long, ids binary",
        portion_bytes=_PORTION_BYTES,
    )


class WordTokenCache:
    """Cache of token ids for the first words a worker sees, which tend to include the frequent ones."""

    def __init__(self):
        self.words = pa.chunked_array([], pa.string())
        self.ids = pa.chunked_array([], _ID_LISTS)

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return the token ids of the distinct ``words``, encoding only the cache misses."""
        match_indices = pc.index_in(self.words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        encoded_batches = [
            encode(new_words.slice(start, _WORDS_PER_CALL)) for start in batch_starts
        ]
        new_ids = pa.chunked_array(encoded_batches, _ID_LISTS).combine_chunks()
        all_ids = pa.concat_arrays(
            [*self.ids.filter(match_indices.is_valid()).chunks, new_ids]
        )
        if len(new_words) and len(self.words) < MAX_KNOWN_WORDS:
            self.words = pa.chunked_array([*self.words.chunks, new_words])
            self.ids = pa.chunked_array([*self.ids.chunks, new_ids])
        return all_ids.take(np.argsort(np.append(hit_indices, miss_indices)))


@cache
def _get_word_cache(_tokenizer_file: str) -> WordTokenCache:
    return WordTokenCache()


class CachingEncoder:
    """Tokenizer wrapper that encodes and caches word by word if the tokenizer discards whitespace.

    Each task reloads the tokenizer; only the word cache persists across tasks.
    """

    def __init__(self, path: str):
        self.path = path

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already uses every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_file(self.path)

    @cached_property
    def is_wordwise(self) -> bool:
        probe = " One two,\tit's\r\n\n3  four "
        return self._ids(probe).tolist() == [
            token_id for word in probe.split() for token_id in self._ids(word)
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.is_wordwise:
            return [self._ids(text) for text in texts]
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        distinct_word_ids = _get_word_cache(self.path).look_up(
            dict_encoded.dictionary, self._ids_of_each
        )
        ids_per_word = distinct_word_ids.take(dict_encoded.indices)
        text_offsets = ids_per_word.offsets.take(word_lists.offsets).to_numpy()
        return np.split(ids_per_word.values.to_numpy(), text_offsets[1:-1])

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    def _ids_of_each(self, words: pa.Array) -> pa.ListArray:
        """Encode delimiter-joined words in one call, or individually if any contains the delimiter."""
        strings = words.to_numpy(zero_copy_only=False)
        ids = self._ids("~ " + " ~ ".join(strings) + " ~")
        is_delimiter = ids == ids[0]
        if is_delimiter.sum() != len(strings) + 1 or not is_delimiter[-1]:
            return pa.array([self._ids(word) for word in strings], _ID_LISTS)
        offsets = np.flatnonzero(is_delimiter) - np.arange(len(strings) + 1)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_delimiter])


def _encode_pieces(
    encoder: CachingEncoder, max_tokens: int, end_id: int, texts: list[bytes]
) -> Columns:
    encoded = encoder.encode([text.decode(errors="replace") for text in texts])
    rows = []
    for text_index, token_ids in enumerate(encoded):
        ids = np.append(token_ids, end_id).astype("<u4")
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            piece = ids[start : start + max_tokens]
            rows.append((text_index, piece_index, start, len(piece), piece.tobytes()))
    return dict(zip([TEXT_INDEX, "piece", "start", "length", "ids"], zip(*rows)))
