"""Encodes text as subword ids for the language model, using a public BPE rank vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from regionlens.llm.word_cache import WordCache, split_at_offsets, split_on_whitespace

# Matches a word and its leading space. Very long words are split up to bound BPE merge time.
PIECE_PATTERN = r" ?[^ ]{1,128}"


class SubwordEncoder:
    """Encodes ASCII-lowercased words using the ``.tiktoken`` rank file at ``path``."""

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(self._ranks.values()) + 1
        self.id_type = np.min_scalar_type(self.size)
        self.starts_word = np.zeros(self.size, bool)
        self.starts_word[
            [rank for token, rank in self._ranks.items() if token[:1] == b" "]
        ] = True

    def encode(self, blocks: Iterable[list[bytes]]) -> Iterator[pa.BinaryArray]:
        """Yield the packed token ids for each block of texts."""
        encoding = tiktoken.Encoding(
            "words",
            pat_str=PIECE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

        def encode_words(words: pa.BinaryArray) -> pa.BinaryArray:
            text = b" ".join([b"", *words.to_numpy(zero_copy_only=False)]).decode(
                errors="replace"
            )
            ids = np.array(encoding.encode_ordinary(text), self.id_type)
            starts = np.flatnonzero(self.starts_word[ids])
            return split_at_offsets(ids, np.append(starts, len(ids)) * ids.itemsize)

        cache = WordCache(encode_words)
        for texts in blocks:
            yield cache.encode(split_on_whitespace([text.lower() for text in texts]))

    def unpack(self, packed_ids: Iterable[bytes]) -> list[np.ndarray]:
        """Convert each buffer of packed token ids to a NumPy array."""
        return [np.frombuffer(data, self.id_type) for data in packed_ids]
