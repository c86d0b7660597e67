"""Small blocks of alike vectors, whose greatest and least elements bound the dot products of all vectors in them.

A block whose bound stays below what a query needs is passed over for that query as a whole. This
is exact; how much it saves depends on how alike the vectors are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

BLOCK = 16  # vectors of a block, at most
BLOCKS_AT_ONCE = 16
PAIRS_AT_ONCE = 250_000
#: Blocks that reach more than this share of the queries aren't worth their bounds.
MOST_REACHED = 0.4


def alike(V: np.ndarray, size: int = BLOCK) -> np.ndarray:
    """Numbers of alike rows, one block a line; -1 fills up blocks that are shorter.

    All rows are halved again and again by the element in which those of a half differ most.
    """
    halvings = max(0, int(np.ceil(np.log2(max(1, len(V)) / size))))
    order = np.full(-(-len(V) // 2 ** halvings) * 2 ** halvings, -1)
    order[:len(V)] = np.arange(len(V))
    order = order.reshape(1, -1)
    for _ in range(halvings):
        rows = V[order]
        widest = rows.var(axis=1).argmax(axis=1)
        values = np.take_along_axis(rows, widest[:, None, None], axis=2)[:, :, 0]
        order = np.take_along_axis(order, values.argsort(axis=1), axis=1).reshape(2 * len(order), -1)
    return order


class Blocks:
    """Rows in blocks, and the queries that they are to meet; all in single precision."""

    def __init__(self, V: np.ndarray, Q: np.ndarray):
        self.rows, self.queries = alike(V), Q
        self.vectors = V[self.rows]
        self.high, self.low = self.vectors.max(axis=1), self.vectors.min(axis=1)
        reach = np.maximum(np.abs(self.high), np.abs(self.low)).astype(np.float64)
        #: No vector of a block, nor what bounds it, is longer.
        self.longest = float(np.sqrt((reach * reach).sum(axis=1)).max(initial=0))
        self.up = np.ascontiguousarray(np.maximum(Q, 0).T)
        self.down = np.ascontiguousarray(np.minimum(Q, 0).T) if (Q < 0).any() else None

    def _bounds(self, at: slice | np.ndarray) -> np.ndarray:
        bounds = self.high[at] @ self.up
        if self.down is not None:
            bounds += self.low[at] @ self.down
        return bounds

    def tell_apart(self, least: np.ndarray) -> bool:
        """Whether few enough blocks reach ``least``, judged by some of them."""
        some = np.linspace(0, len(self.rows) - 1, min(len(self.rows), 64)).astype(int)
        return (self._bounds(some) >= least).mean() <= MOST_REACHED

    def reaching(self, least: Callable[[], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Row, query and score of all pairs that reach what the query needs, which may rise meanwhile."""
        near, n = [], 0
        needed = least()
        for lo in range(0, len(self.rows), BLOCKS_AT_ONCE):
            for block, reached in enumerate(self._bounds(slice(lo, lo + BLOCKS_AT_ONCE)) >= needed, lo):
                asks = np.flatnonzero(reached)
                scores = self.vectors[block] @ self.queries[asks].T
                r, c = np.nonzero(scores >= needed[asks])
                near.append((self.rows[block, r], asks[c], scores[r, c]))
                n += len(r)
            if n >= PAIRS_AT_ONCE or lo + BLOCKS_AT_ONCE >= len(self.rows):
                r, c, scores = map(np.concatenate, zip(*near))
                real = r >= 0
                yield r[real], c[real], scores[real]
                near, n, needed = [], 0, least()
