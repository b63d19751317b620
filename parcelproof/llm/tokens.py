"""Batch tokenization and sentence boundary detection, encoding each distinct word only once.

Texts are split into *chunks* at boundaries that common tokenizers never merge across: before
whitespace that follows a word, and between a letter and a comma or full stop. Token IDs are cached
per chunk and concatenated to encode each text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from parcelproof.llm.words import LETTERS, PUNCTUATION, utf8_bytes

_MAX_CACHED_CHUNKS = 1_000_000
_MAX_CACHED_CHUNK_LENGTH = 40
_CHUNKS_PER_CALL = 256

# Synthetic text that covers every kind of chunk boundary.
_PROBE_TEXT = (
    "It's 3.5 km, isn't it?\n\n  Ärger über café\xa0 prices;  New York. The end \n"
)


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_WHITESPACE = _byte_mask(b" \t\r\n")
_IS_CLAUSE_END = _byte_mask(b".,;:!?")
_IS_SENTENCE_END = _byte_mask(b".!?")
_IS_LINE_BREAK = _byte_mask(b"\r\n")
_IS_VISIBLE = _byte_mask(LETTERS + PUNCTUATION)
_IS_ALPHANUMERIC = _byte_mask(LETTERS) & (np.arange(256) < 128)

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MAY_BE_UNICODE_SPACE = _byte_mask(b"\x80\x81\x9a\xc2")


class EncodedText(NamedTuple):
    """A text's token IDs and the token offset of each sentence after the first."""

    ids: np.ndarray
    sentence_starts: np.ndarray


class ChunkEncoder:
    """Caching encoder whose IDs match ``tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer: Tokenizer, cache: dict[str, bytes]):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._remembered = cache

    def encode(self, texts: pa.Array) -> Iterator[EncodedText]:
        """Encode full texts, treating nulls as empty. Line breaks also end sentences."""
        data, text_offsets = utf8_bytes(texts)
        codes = np.frombuffer(data, np.uint8)
        offsets = _chunk_bounds(codes, text_offsets)
        chunks = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        dict_array = chunks.dictionary_encode()
        distinct_ids = self._ids_of(
            dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, id_byte_offsets = utf8_bytes(distinct_ids.take(dict_array.indices))
        ids = np.frombuffer(id_bytes, np.uint32)
        id_offsets = id_byte_offsets // 4

        first = codes[offsets[:-1]]
        previous = codes[offsets[:-1] - 1]
        starts_sentence = _IS_LINE_BREAK[first] | (
            _IS_WHITESPACE[first] & _IS_SENTENCE_END[previous]
        )
        for low, high in pairwise(np.searchsorted(offsets, text_offsets).tolist()):
            starts = id_offsets[low + 1 : high][starts_sentence[low + 1 : high]]
            yield EncodedText(
                ids[id_offsets[low] : id_offsets[high]], starts - id_offsets[low]
            )

    def _ids_of(self, chunks: list[str]) -> pa.Array:
        token_ids = list(map(self._remembered.get, chunks))
        cache_misses = [i for i, ids in enumerate(token_ids) if ids is None]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            batch_indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                [chunks[i] for i in batch_indices], add_special_tokens=False
            )
            has_capacity = len(self._remembered) < _MAX_CACHED_CHUNKS
            for i, encoding in zip(batch_indices, encodings):
                token_ids[i] = array("I", encoding.ids).tobytes()
                if has_capacity and len(chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH:
                    self._remembered[chunks[i]] = token_ids[i]
        return pa.array(token_ids, pa.large_binary())


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file and validate that chunking does not change its token IDs."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    (chunked,) = ChunkEncoder(tokenizer, {}).encode(pa.array([_PROBE_TEXT]))
    if (
        chunked.ids.tolist()
        != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(f"{path} does not split texts at white space and punctuation")
    return tokenizer


def _chunk_bounds(codes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero((_IS_WHITESPACE | _IS_CLAUSE_END)[codes])
    current, previous, second_last = (
        codes.take(candidates - lag, mode="clip") for lag in range(3)
    )
    after_word = _IS_VISIBLE[previous] & ~(
        (previous >= 128) & _MAY_BE_UNICODE_SPACE[second_last]
    )
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_WHITESPACE[current], after_word, _IS_ALPHANUMERIC[previous]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
