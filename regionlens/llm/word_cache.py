"""Cache token ids of recently encoded words, using Arrow to avoid a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_WORDS = 500_000
MAX_BYTES = 32 * 2**20
# Every call rehashes the cached words; text blocks of this size amortize that cost.
BLOCK_BYTES = 4 * 2**20


class WordCache:
    """Cache of the packed token ids that ``encode`` returns for each word, cleared when full."""

    def __init__(self, encode: Callable[[pa.BinaryArray], pa.BinaryArray]):
        self._encode = encode
        self._words = self._ids = pa.array([b""])

    def encode(self, word_lists: pa.ListArray) -> pa.BinaryArray:
        """Return the concatenated token ids of each word list. Cache misses are encoded in one call."""
        if len(self._words) > MAX_WORDS or self._ids.nbytes > MAX_BYTES:
            self._words = self._ids = pa.array([b""])
        cached_count = len(self._words)
        # Dictionary encoding orders values by first occurrence, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.values]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        if len(self._words) > cached_count:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(self._words[cached_count:])]
            )
        token_ids = self._ids.take(dict_encoded.indices[cached_count:])
        _, offsets, data = token_ids.buffers()
        return split_at_offsets(
            data, np.frombuffer(offsets, np.int32)[word_lists.offsets.to_numpy()]
        )


def split_on_whitespace(texts: Sequence[bytes]) -> pa.ListArray:
    """Split each text on ASCII whitespace. A list may start or end with an empty word."""
    words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    return pa.ListArray.from_arrays(words.offsets, words.values.view(pa.binary()))


def split_at_offsets(
    data: pa.Buffer | np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Split ``data`` into the byte ranges between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
