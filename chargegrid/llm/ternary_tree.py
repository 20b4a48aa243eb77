"""A ternary search tree (Bentley and Sedgewick, 1997) over the sorted integer sequences of one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

ROOT = 0


class TernaryTree:
    """A tree with one integer node id per distinct prefix. ``paths[i]`` lists the nodes of sequence i, root first.

    A node's children form their own binary search tree, reached through its ``deeper`` link. Inserting the median
    sequence first, then the medians of both halves, keeps these trees balanced. The implementation is iterative, so
    sequence length is not bounded by the recursion limit.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.symbols = [0]
        # No link points to the root, so its id doubles as the null pointer.
        self.lesser = [ROOT]
        self.deeper = [ROOT]
        self.greater = [ROOT]
        self.paths: list[list[int]] = [[] for _ in sequences]
        ranges = [(0, len(sequences))]
        while ranges:
            low, high = ranges.pop()
            if low < high:
                median = (low + high) // 2
                self.paths[median] = self._insert(sequences[median])
                ranges += [(median + 1, high), (low, median)]

    def __len__(self) -> int:
        return len(self.symbols)

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield ``(node, parent)`` for each non-root node, parents first. A parent's prefix is one symbol shorter."""
        stack = [(self.deeper[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node != ROOT:
                yield node, parent
                stack += [
                    (self.greater[node], parent),
                    (self.deeper[node], node),
                    (self.lesser[node], parent),
                ]

    def _insert(self, sequence: Sequence[int]) -> list[int]:
        path = [ROOT]
        for symbol in sequence:
            links, prev_node = self.deeper, path[-1]
            while (node := links[prev_node]) != ROOT and self.symbols[node] != symbol:
                links = self.lesser if symbol < self.symbols[node] else self.greater
                prev_node = node
            if node == ROOT:
                links[prev_node] = node = self._new_node(symbol)
            path.append(node)
        return path

    def _new_node(self, symbol: int) -> int:
        self.symbols.append(symbol)
        for links in (self.lesser, self.deeper, self.greater):
            links.append(ROOT)
        return len(self) - 1
