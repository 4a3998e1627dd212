"""An adaptive radix tree over byte strings of any length.

A node keeps the bytes that all keys below it share (path compression) and its children
by their next byte, in a layout that grows with their number: sorted bytes beside the
children up to 16, a table from byte to place up to 48, and beyond that one place for
each byte.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

SORTED, INDEXED = 16, 48
NOWHERE = 255


class Node:
    __slots__ = ("path", "keys", "children", "values")

    def __init__(self, path: bytes):
        self.path = path
        #: Sorted bytes of the children, or each byte's place among them; None once every byte has its own place.
        self.keys: bytearray | None = bytearray()
        self.children: list[Node | None] = []
        self.values: list = []

    def child(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.children[byte]
        if len(self.keys) == 256:
            place = self.keys[byte]
            return None if place == NOWHERE else self.children[place]
        place = bisect_left(self.keys, byte)
        return self.children[place] if place < len(self.keys) and self.keys[place] == byte else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one of that byte."""
        if self.keys is not None and len(self.keys) < 256:
            place = bisect_left(self.keys, byte)
            if place < len(self.keys) and self.keys[place] == byte:
                self.children[place] = node
                return
            if len(self.keys) < SORTED:
                self.keys.insert(place, byte)
                self.children.insert(place, node)
                return
            index = bytearray([NOWHERE]) * 256
            for place, known in enumerate(self.keys):
                index[known] = place
            self.keys = index
        if self.keys is not None:
            place = self.keys[byte]
            if place != NOWHERE:
                self.children[place] = node
                return
            if len(self.children) < INDEXED:
                self.keys[byte] = len(self.children)
                self.children.append(node)
                return
            self.children = [None if place == NOWHERE else self.children[place] for place in self.keys]
            self.keys = None
        self.children[byte] = node

    def below(self) -> Iterator[Node]:
        """The children in the order of their bytes."""
        if self.keys is None:
            return (node for node in self.children if node is not None)
        if len(self.keys) == 256:
            return (self.children[place] for place in self.keys if place != NOWHERE)
        return iter(self.children)


def shared_length(a: bytes, b: bytes) -> int:
    """Number of bytes with which both begin."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low = 0
    while n - low > 1:  # a[:low] equals b[:low], a[:n] differs from b[:n]
        middle = (low + n) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            n = middle
    return low


class RadixTree:
    def __init__(self) -> None:
        self.root = Node(b"")

    def values(self, key: bytes) -> list:
        """The key's own list of values, new and empty when the key is."""
        node, at = self.root, 0
        while at < len(key):
            child = node.child(key[at])
            if child is None:
                child = Node(key[at:])
                node.put(key[at], child)
                return child.values
            same = shared_length(child.path, key[at : at + len(child.path)])
            if same < len(child.path):  # the key leaves within the child's path: split it there
                upper = Node(child.path[:same])
                child.path = child.path[same:]
                upper.put(child.path[0], child)
                node.put(key[at], upper)
                child = upper
            node, at = child, at + same
        return node.values
