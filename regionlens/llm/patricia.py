"""A compressed radix trie of byte strings that tracks their owner ids and spills by subtree."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

NODE_BYTES = 600
COMPARE_BYTES = 512


class Entry(NamedTuple):
    """A byte string with its smallest associated id and its occurrence count."""

    content: bytes
    owner: Any
    copies: int


class _Node:
    """A trie node with its incoming edge label. It is terminal if ``copies`` is nonzero."""

    __slots__ = ("label", "children", "owner", "copies", "spilled")

    def __init__(self, label: bytes, spilled: bool = False):
        self.label, self.spilled = label, spilled
        self.children: dict[int, _Node] = {}
        self.owner, self.copies = None, 0


class PatriciaTrie:
    """Deduplicates byte strings by comparing them in full. Common prefixes are stored once."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.held_bytes = 0

    def insert(self, entry: Entry) -> bool:
        """Insert the entry and return True, or return False if it belongs to a spilled subtree."""
        node = self._root
        content = entry.content
        depth = 0
        while depth < len(content):
            first_byte = content[depth]
            if (child := node.children.get(first_byte)) is None:
                child = node.children[first_byte] = _Node(content[depth:])
                self.held_bytes += len(child.label) + NODE_BYTES
            elif child.spilled:
                return False
            elif not content.startswith(child.label, depth):
                prefix_length = _common_prefix_length(child.label, content, depth)
                split_node = node.children[first_byte] = _Node(
                    child.label[:prefix_length]
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = split_node
                self.held_bytes += NODE_BYTES
            node, depth = child, depth + len(child.label)
        node.owner = min(node.owner, entry.owner) if node.copies else entry.owner
        node.copies += entry.copies
        return True

    def entries(self) -> Iterator[Entry]:
        """Iterate over the distinct entries in memory."""
        return _iter_entries(self._root, b"")

    def spill(self, down_to: int) -> Iterator[Entry]:
        """Evict the largest subtrees until at most ``down_to`` bytes or a single string remain.

        Yields the evicted entries. Spilled subtrees reject further inserts, so the entries left in
        memory have complete counts.
        """
        node, path = self._root, bytearray()
        while self.held_bytes > down_to:
            in_memory = [child for child in node.children.values() if not child.spilled]
            in_memory.sort(key=_subtree_bytes)
            while self.held_bytes > down_to and len(in_memory) > (
                0 if node.copies else 1
            ):
                largest = in_memory.pop()
                node.children[largest.label[0]] = _Node(largest.label[:1], spilled=True)
                self.held_bytes -= _subtree_bytes(largest)
                yield from _iter_entries(largest, path)
            if not in_memory:
                return
            node = in_memory[0]
            path += node.label


def _iter_entries(top: _Node, prefix: bytes) -> Iterator[Entry]:
    path = bytearray(prefix)
    stack = [(top, len(prefix))]
    while stack:
        node, depth = stack.pop()
        path[depth:] = node.label
        if node.copies:
            yield Entry(bytes(path), node.owner, node.copies)
        stack.extend((child, len(path)) for child in node.children.values())


def _subtree_bytes(top: _Node) -> int:
    total, stack = 0, [top]
    while stack:
        if not (node := stack.pop()).spilled:
            total += len(node.label) + NODE_BYTES
            stack.extend(node.children.values())
    return total


def _common_prefix_length(label: bytes, content: bytes, depth: int) -> int:
    """Return the length of the common prefix of ``label`` and ``content[depth:]``.

    ``content[depth:]`` must not start with the whole label.
    """
    offset = 0
    while content.startswith(label[offset : offset + COMPARE_BYTES], depth + offset):
        offset += COMPARE_BYTES
    while depth + offset < len(content) and label[offset] == content[depth + offset]:
        offset += 1
    return offset
