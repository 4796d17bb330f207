"""Suffix trees of number sequences, and the common prefixes of any two suffixes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Ends every sequence; smaller than all symbols, which count from 1.
END = 0


class SuffixTree:
    """The suffix tree of ``symbols`` and an end mark, built by Ukkonen's algorithm in linear time.

    Node 0 is the root.  The edge into a node carries symbols ``starts[node]`` to
    ``ends[node]``; an edge into a leaf reaches the end of the sequence.
    """

    def __init__(self, symbols: Sequence[int]):
        text = [*symbols, END]
        n, size = len(text), max(text) + 1
        starts, ends, links = [0], [0], [0]
        edges: dict[int, int] = {}  # node * size + first symbol -> node below
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            fresh = 0  # inner node that still lacks its suffix link
            while waiting:
                if not length:
                    edge = i
                key = node * size + text[edge]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(starts)
                    starts.append(i)
                    ends.append(n)
                    links.append(0)
                    if fresh:
                        links[fresh] = node
                        fresh = 0
                else:
                    start = starts[below]
                    span = ends[below] - start
                    if length >= span:
                        edge += span
                        length -= span
                        node = below
                        continue
                    if text[start + length] == symbol:
                        length += 1
                        if fresh:
                            links[fresh] = node
                        break
                    inner = len(starts)
                    edges[key] = inner
                    edges[inner * size + text[start + length]] = below
                    edges[inner * size + symbol] = inner + 1
                    starts += (start, i)
                    ends += (start + length, n)
                    links += (0, 0)
                    starts[below] = start + length
                    if fresh:
                        links[fresh] = inner
                    fresh = inner
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.n = n
        keys = np.fromiter(edges, np.int64, len(edges))
        self._below = np.fromiter(edges.values(), np.int64, len(edges))
        self._above, self._first = np.divmod(keys, size)
        self._spans = (np.array(ends) - np.array(starts)).tolist()

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """An Euler tour's leaves: the suffixes in order, and the depth at which the tour turns between neighbours.

        ``descending`` reverses the order of symbols; the end mark stays smallest.
        """
        last = np.where(self._first == END, np.iinfo(np.int64).max, self._first) if descending else -self._first
        order = np.lexsort((last, self._above))  # the walk takes a node's children from the end
        children = self._below[order].tolist()
        above = self._above[order]
        nodes = len(self._spans)
        begins = np.searchsorted(above, np.arange(nodes + 1)).tolist()
        parents = np.zeros(nodes, np.int64)
        parents[self._below] = self._above
        return self._walk(children, begins, parents.tolist())

    def _walk(self, children: list[int], begins: list[int], parents: list[int]) -> tuple[np.ndarray, np.ndarray]:
        spans, depths = self._spans, [0] * len(self._spans)
        suffixes, turns = [], []
        stack, turn = [0], 0
        while stack:
            node = stack.pop()
            if node < 0:  # not its parent's first child: the tour turns at the parent
                node = ~node
                turn = depths[parents[node]]
            depth = depths[node] = depths[parents[node]] + spans[node]
            a, b = begins[node], begins[node + 1]
            if a == b:
                suffixes.append(self.n - depth)
                turns.append(turn)
            else:
                stack += [~child for child in children[a : b - 1]]
                stack.append(children[b - 1])
        return np.array(suffixes), np.array(turns)


class CommonPrefixes:
    """Lengths of the longest common prefixes of pairs of suffixes, each in constant time.

    The prefix two suffixes share ends at their lowest common ancestor: the least
    depth at which the tour turns between their leaves, looked up in a table of
    minima over ranges of 1, 2, 4, ... leaves.
    """

    def __init__(self, suffixes: np.ndarray, turns: np.ndarray):
        self.ranks = np.empty(len(suffixes), np.int64)
        self.ranks[suffixes] = np.arange(len(suffixes))
        self._minima = [turns.astype(np.int32)]
        while (step := 1 << len(self._minima) - 1) * 2 <= len(turns):
            last = self._minima[-1]
            self._minima.append(np.minimum(last[:-step], last[step:]))

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For suffixes that start at ``a`` and, elsewhere, at ``b``."""
        a, b = self.ranks[a], self.ranks[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self._minima[k][low[at]], self._minima[k][high[at] - (1 << int(k))])
        return found
