"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from regionlens.llm.columns import WORD_PATTERN

SPACE = ord(" ")
BYTE_MASKS = np.array([2 ** (8 * byte_count) - 1 for byte_count in range(9)], np.uint64)

# Constants from the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class WordHashes(NamedTuple):
    """A flat array of 64-bit word hashes. The hashes for text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def build_translation_table(word_pattern: str) -> bytes:
    """Build a table that lowercases A-Z and maps bytes not matching ``word_pattern`` to spaces."""
    lowercased = bytes(range(256)).lower()
    return bytes(
        code if re.fullmatch(word_pattern, chr(code)) else SPACE for code in lowercased
    )


NON_SPACE_TABLE = build_translation_table(WORD_PATTERN)


def hash_words(
    texts: Sequence[bytes], translation_table: bytes = NON_SPACE_TABLE
) -> WordHashes:
    """Hash the words of UTF-8 texts, normalized with a table from :func:`build_translation_table`."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_windows[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
    if (long_word_indices := np.flatnonzero(lengths > 8)).size:
        tail_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_chunk_counts)
        chunk_offsets = 8 * (concat_ranges(tail_chunk_counts) + 1)
        tail_chunks = uint64_windows[starts[word_indices] + chunk_offsets]
        tail_chunks &= BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        tail_chunks = mix64(mix64(tail_chunks) + chunk_offsets.view(np.uint64))
        hashes[long_word_indices] += np.add.reduceat(
            tail_chunks, np.cumsum(tail_chunk_counts) - tail_chunk_counts
        )
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return WordHashes(
        hashes.view(np.int64), np.searchsorted(starts, text_starts, "right")
    )


def hash_shingles(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the unsigned hashes of each text's word shingles.

    A text with fewer than ``shingle_size`` words gets a single hash, or none if it has no words.
    """
    hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    padding = shingle_size - 1
    padded = np.insert(hashes.view(np.uint64), np.repeat(offsets[1:], padding), 0)
    shingle_hashes = padded[: len(padded) - padding].copy()
    for step in range(1, shingle_size):
        shingle_hashes *= GOLDEN_RATIO
        shingle_hashes += padded[step : step + len(shingle_hashes)]
    shingle_hashes = mix64(shingle_hashes)
    starts = offsets[:-1] + padding * np.arange(len(texts))
    ends = starts + np.maximum(word_counts - padding, word_counts > 0)
    return [
        shingle_hashes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values in place."""
    for shift, factor in zip((30, 27), MIX_FACTORS):
        values ^= values >> np.uint64(shift)
        values *= factor
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]
