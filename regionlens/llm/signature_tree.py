"""Joins sets by Jaccard similarity through a dual traversal of signature trees.

A leaf holds the bitmap and size of one set. An inner node holds the OR of the bitmaps below it and
the range of their sizes. The overlap of two nodes' bitmaps is an upper bound on the overlap of any
two sets under them, so most node pairs are pruned without visiting their leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from regionlens.llm.words import find_run_starts


class _Node:
    """A signature tree node. If ``group`` is set, all sets in the subtree are connected to it."""

    __slots__ = ("bitmap", "smallest", "largest", "sets", "children", "group")

    def __init__(self, bitmap: int, min_size: int, max_size: int, sets: int = 1):
        self.bitmap = bitmap
        self.smallest = min_size
        self.largest = max_size
        self.sets = sets
        self.children: tuple[_Node, ...] = ()
        self.group: int | None = None


def find_spanning_links(
    sets: Sequence[np.ndarray],
    groups: Sequence[int],
    sides: Sequence[bool],
    threshold: Fraction,
) -> list[tuple[int, int]]:
    """Return spanning forest edges between groups whose sets are at least ``threshold`` similar.

    Sets are non-empty arrays of distinct tokens. Sets in the same group are treated as already
    connected. If both ``sides`` occur, only sets from different sides are compared.
    """
    leaves_by_side: dict[bool, list[_Node]] = {}
    for bitmap, tokens, group, side in zip(_build_bitmaps(sets), sets, groups, sides):
        if (
            bitmap.bit_count() * threshold.denominator
            >= len(tokens) * threshold.numerator
        ):
            leaf = _Node(bitmap, len(tokens), len(tokens))
            leaf.group = group
            leaves_by_side.setdefault(side, []).append(leaf)
    trees = [
        _build_tree(sorted(leaves, key=lambda leaf: (leaf.smallest, leaf.bitmap)))
        for leaves in leaves_by_side.values()
    ]
    traversal = _Traversal(threshold)
    if len(trees) == 2:
        traversal.between(*trees)
    elif trees and len(set(sides)) == 1:
        traversal.within(*trees)
    return traversal.links()


def _build_bitmaps(sets: Sequence[np.ndarray]) -> list[int]:
    """Build a bitmap per set. Each shared token gets its own bit, so leaf overlaps are exact."""
    sorted_tokens = np.sort(np.concatenate(sets))
    duplicates = sorted_tokens[1:][sorted_tokens[1:] == sorted_tokens[:-1]]
    shared_tokens = duplicates[find_run_starts(duplicates)]
    if not shared_tokens.size:
        return [0] * len(sets)
    bitmaps = []
    for tokens in sets:
        indices = np.minimum(
            np.searchsorted(shared_tokens, tokens), len(shared_tokens) - 1
        )
        bits = np.zeros(len(shared_tokens), bool)
        bits[indices[shared_tokens[indices] == tokens]] = True
        bitmaps.append(int.from_bytes(np.packbits(bits).tobytes()))
    return bitmaps


def _build_tree(leaves: list[_Node]) -> _Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    node = _Node(left.bitmap | right.bitmap, left.smallest, right.largest, len(leaves))
    node.children = (left, right)
    return node


class _Traversal:
    """Dual-tree traversal that merges the groups of similar sets with union-find.

    Skipping nodes that are already connected avoids quadratic time on many near duplicates.
    """

    def __init__(self, threshold: Fraction):
        self._part, self._whole = threshold.as_integer_ratio()
        self._parents: dict[int, int] = {}

    def links(self) -> list[tuple[int, int]]:
        return [(group, self._root(group)) for group in self._parents]

    def within(self, node: _Node) -> None:
        if node.children:
            for child in node.children:
                self.within(child)
            self.between(*node.children)
            self._note_group(node)

    def between(self, left: _Node, right: _Node) -> None:
        if self._connected(left, right) or not self._may_link(left, right):
            return
        if left.sets < right.sets:
            left, right = right, left
        if left.children:
            for child in left.children:
                self.between(child, right)
            self._note_group(left)
        else:
            min_root, max_root = sorted(
                (self._root(left.group), self._root(right.group))
            )
            self._parents[max_root] = min_root

    def _may_link(self, left: _Node, right: _Node) -> bool:
        """Return whether sets under the two nodes could be similar. Exact for two leaves.

        For overlap I, sizes a and b, and threshold t, I / (a + b - I) >= t is equivalent to
        I >= (a + b) * t / (1 + t).
        """
        min_overlap = -(
            -self._part * (left.smallest + right.smallest) // (self._part + self._whole)
        )
        if min(left.largest, right.largest) < min_overlap:
            return False
        return (left.bitmap & right.bitmap).bit_count() >= min_overlap

    def _connected(self, left: _Node, right: _Node) -> bool:
        if left.group is None or right.group is None:
            return False
        return self._root(left.group) == self._root(right.group)

    def _note_group(self, node: _Node) -> None:
        if node.group is None and self._connected(*node.children):
            node.group = node.children[0].group

    def _root(self, group: int) -> int:
        parents = self._parents
        while group in parents:
            parents[group] = parents.get(parents[group], parents[group])
            group = parents[group]
        return group
