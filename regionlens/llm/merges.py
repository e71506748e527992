"""Streaming BPE encoding, implemented as a transducer with bounded lookahead.

Future symbols can change how the current symbols are merged, but only through a chain of merges
of increasing rank, each reaching one token further back. The longest such chain in the merge list
bounds how far back any change can propagate (compare Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

NO_MERGE = np.iinfo(np.uint32).max


class MergeList:
    """BPE merge rules ``(left, right, result)`` over token ids below ``ids``, in priority order.

    Each token must be produced by at most one merge, and before any merge uses it, as BPE training
    guarantees. ``lookahead`` is the number of symbols that must follow a token before it is stable.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], ids: int):
        lengths = [1] * ids
        lookaheads = [0] * ids
        seen = set()
        for left, right, result in merges:
            if result in seen:
                raise ValueError(
                    f"token {result} is made twice, or used before it is made"
                )
            seen.update((left, right, result))
            lengths[result] = lengths[left] + lengths[right]
            # If ``right`` is the first unstable token, this merge makes ``left`` unstable too.
            lookaheads[left] = lookaheads[result] = max(
                lookaheads[left], lookaheads[right] + lengths[left]
            )
        self.lookahead = max(lookaheads, default=0)
        self.lengths = np.array(lengths)

        table = np.array(merges, np.int64).reshape(-1, 3)
        self._boundary = ids
        self._pairs = pd.Index(table[:, 0] << 32 | table[:, 1])
        self._results = table[:, 2]

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply the merges to a batch of concatenated pieces.

        The result holds each token id at the position of its first symbol, and -1 elsewhere. Each
        iteration applies every piece's highest-priority merge at all non-overlapping matches.
        """
        ends = np.cumsum(lengths)
        merged = symbols.astype(np.int64)
        tokens = np.insert(merged, ends, self._boundary)
        offsets = np.insert(np.arange(len(symbols), dtype=np.int32), ends, 0)
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        sizes = lengths + 1
        while sizes.size:
            starts = np.cumsum(sizes) - sizes
            min_ranks = np.minimum.reduceat(ranks, starts)
            has_merge = min_ranks != NO_MERGE
            keep_mask = np.repeat(has_merge, sizes)
            pos = _drop_overlaps(
                np.flatnonzero((ranks == np.repeat(min_ranks, sizes)) & keep_mask)
            )

            merged[offsets[pos]] = tokens[pos] = tokens[pos + 1] = self._results[
                ranks[pos]
            ]
            merged[offsets[pos + 1]], keep_mask[pos + 1] = -1, False
            ranks[pos - 1] = self._ranks(tokens[pos - 1], tokens[pos])
            ranks[pos] = self._ranks(tokens[pos], tokens[pos + 2])

            keep_idx = np.flatnonzero(keep_mask)
            tokens = tokens[keep_idx]
            offsets = offsets[keep_idx]
            ranks = ranks[keep_idx]
            sizes = np.diff(np.flatnonzero(tokens == self._boundary), prepend=-1)
        return merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right).astype(np.uint32)


class Transducer:
    """Encodes a symbol stream as tokens, buffering only the lookahead plus one token's symbols."""

    def __init__(self, merges: MergeList):
        self._merges = merges
        self.pending = np.empty(0, np.int64)

    def feed(
        self, symbols: np.ndarray, lengths: Sequence[int], unfinished: bool
    ) -> np.ndarray:
        """Consume one or more pieces and return the tokens that have become stable.

        If the last piece is ``unfinished``, the first piece of the next call continues it.
        """
        symbols = np.concatenate([self.pending, symbols])
        lengths = np.array(lengths)
        lengths[0] += len(self.pending)
        merged = self._merges.apply(symbols, lengths)
        tokens = merged[merged >= 0]
        lookahead = min(self._merges.lookahead, lengths[-1]) if unfinished else 0
        ends = np.cumsum(self._merges.lengths[tokens])
        num_stable = np.searchsorted(ends, len(symbols) - lookahead, "right")
        self.pending = symbols[ends[num_stable - 1] if num_stable else 0 :]
        return tokens[:num_stable]


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in ``aaaa``), from the left."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) & 1 == 0]
