"""Batch tokenization using a Hugging Face ``tokenizer.json``."""

from __future__ import annotations

import os
import re
from array import array
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfrank.llm.arrays import lengths_to_offsets, gather
from shelfrank.llm.texts import TextBatch, binary_array, byte_class

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 << 20
ENCODE_BATCH_BYTES = 4 << 20

_REMEMBERED_BYTES = 96 << 20
_ENTRY_BYTES = 120
_PIECES_PER_CALL = 64

_SEPARATOR = byte_class(rb"[ \n]")
_VISIBLE_ASCII = byte_class(rb"[!-~]")
_TWO_BYTE_LEAD = byte_class(rb"[\xC3-\xDF]")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Send a local ``tokenizer.json`` to the executors. The default is ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace after a word always starts a new token and the tokens cover every input byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", token.content) and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
    )


def _sanitize_utf8(column: pa.Array) -> pa.Array:
    """Cast to string, substituting the Unicode replacement character for invalid UTF-8."""
    try:
        return column.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in column.to_pylist()])


class Encoder:
    """Caching encoder that produces the same ids as tokenizing whole texts, with ``end_id`` appended to each.

    Byte-level tokenizers never merge across the end of a word, so texts are split there and each distinct chunk is
    encoded once and cached, which is many times faster. Other tokenizers receive unsplit texts.

    Args:
        plain_special_tokens: Encode special token strings as ordinary text to prevent special token injection.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, plain_special_tokens: bool = False
    ) -> None:
        # Default to a single thread, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_special_tokens
        self._by_words = _splits_at_spaces(self._tokenizer)
        self._end_id = end_id
        self.dtype = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
            else "<u4"
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        texts = TextBatch.of(_sanitize_utf8(column))
        is_boundary = self._word_ends(texts)
        is_boundary[texts.bounds] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(texts.data, chunk_offsets).dictionary_encode()
        cache_indices = self._entries(chunks.dictionary)
        dict_indices = chunks.indices.to_numpy()
        cache_offsets = np.array(self._bounds)
        starts = cache_offsets[cache_indices][dict_indices]
        lengths = (cache_offsets[cache_indices + 1] - cache_offsets[cache_indices])[
            dict_indices
        ]
        ends = lengths_to_offsets(lengths)[
            np.searchsorted(chunk_offsets, texts.bounds[1:])
        ]
        token_ids = gather(np.array(self._ids, self.dtype), starts, lengths)
        return np.insert(token_ids, ends, self._end_id), ends + np.arange(
            1, len(ends) + 1
        )

    def _word_ends(self, texts: TextBatch) -> np.ndarray:
        """Return a mask of byte offsets guaranteed to be token boundaries regardless of context."""
        is_boundary = np.zeros(len(texts.raw) + 1, bool)
        if self._by_words:
            # Split only after known non-whitespace characters: visible ASCII and U+00C0 to U+07FF.
            follows_word = (
                texts.classify(_VISIBLE_ASCII)[1:-1]
                | texts.classify(_TWO_BYTE_LEAD)[:-2]
            )
            is_boundary[2:-1] = texts.classify(_SEPARATOR)[2:] & follows_word
        return is_boundary

    def _forget(self) -> None:
        self._entry_of: dict[bytes, int] = {}
        self._ids, self._bounds, self._size = array(self.dtype.char), array("q", [0]), 0

    def _entries(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, encoding and caching any misses."""
        if self._size > _REMEMBERED_BYTES:
            self._forget()
        chunks = distinct_chunks.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._entry_of.get, chunks, repeat(-1)), np.int64, len(chunks)
        )
        is_cache_miss = cache_indices < 0
        new_chunks = chunks[is_cache_miss].tolist()
        cache_indices[is_cache_miss] = np.arange(len(new_chunks)) + len(self._entry_of)
        self._entry_of.update(
            zip(new_chunks, cache_indices[is_cache_miss].tolist(), strict=True)
        )
        self._size += _ENTRY_BYTES * len(new_chunks) + 2 * sum(map(len, new_chunks))
        self._remember(TextBatch.of(distinct_chunks.filter(is_cache_miss)))
        return cache_indices

    def _remember(self, chunks: TextBatch) -> None:
        """Encode and cache new chunks.

        Chunks whose tokens cannot merge when concatenated share one tokenizer call and are then split by byte length.
        """
        joins_previous = self._word_ends(chunks)[chunks.bounds]
        joins_previous[::_PIECES_PER_CALL] = False
        for start, stop in pairwise(np.flatnonzero(~joins_previous).tolist()):
            byte_offsets = chunks.bounds[start : stop + 1]
            text = chunks.raw[byte_offsets[0] : byte_offsets[-1]].decode()
            token_ids = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
            split_offsets = np.searchsorted(
                self._token_bytes[token_ids].cumsum(),
                byte_offsets[1:-1] - byte_offsets[0],
                "right",
            )
            self._bounds.extend(
                [
                    *(len(self._ids) + split_offsets).tolist(),
                    len(self._ids) + len(token_ids),
                ]
            )
            self._ids.extend(token_ids)
