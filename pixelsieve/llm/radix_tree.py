"""An adaptive radix tree over byte strings.

A node's table of children grows with their number: up to 16 sorted key bytes, then an
index of 256 bytes to 48 children, then 256 places. A chain of nodes with one child each is
a single node with a path of several bytes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix

SMALL, MIDDLE, FREE = 16, 48, 255


class Node:
    __slots__ = ("path", "keys", "kids", "ends")

    def __init__(self, path: bytes):
        self.path = path                          # the bytes between the parent's branch byte and this node's own
        self.keys: bytearray | None = bytearray()  # sorted key bytes, then an index of 256, then none
        self.kids: list[Node | None] = []
        self.ends: list[int] = []                 # what was inserted under exactly this string

    def child(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.kids[byte]
        at = self.keys.find(byte) if len(self.keys) <= SMALL else self.keys[byte]
        return None if at in (-1, FREE) else self.kids[at]

    def add(self, byte: int, kid: Node) -> None:
        if self.keys is not None and len(self.keys) == SMALL:
            index = bytearray([FREE]) * 256
            for slot, key in enumerate(self.keys):
                index[key] = slot
            self.keys = index
        elif self.keys is not None and len(self.kids) == MIDDLE:
            self.kids, self.keys = [None if slot == FREE else self.kids[slot] for slot in self.keys], None
        if self.keys is None:
            self.kids[byte] = kid
        elif len(self.keys) < SMALL:
            at = bisect_left(self.keys, byte)
            self.keys.insert(at, byte)
            self.kids.insert(at, kid)
        else:
            self.keys[byte] = len(self.kids)
            self.kids.append(kid)

    def children(self) -> Iterator[Node]:
        return (kid for kid in self.kids if kid is not None)


def insert(root: Node, key: bytes, value: int) -> None:
    """Put ``value`` under ``key``; the root must have an empty path."""
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            same = len(commonprefix([node.path, key[at:at + len(node.path)]]))
            lower = Node(node.path[same + 1:])
            lower.keys, lower.kids, lower.ends = node.keys, node.kids, node.ends
            node.keys, node.kids, node.ends = bytearray([node.path[same]]), [lower], []
            node.path = node.path[:same]
        at += len(node.path)
        if at == len(key):
            node.ends.append(value)
            return
        kid = node.child(key[at])
        if kid is None:
            kid = Node(key[at + 1:])
            kid.ends.append(value)
            node.add(key[at], kid)
            return
        node, at = kid, at + 1
