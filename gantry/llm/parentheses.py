"""Trees as balanced parentheses."""

import numpy as np

BLOCK = 64


class BalancedParentheses:
    """A sequence of parentheses that describes a tree, one pair per node in depth-first order.

    The excess (opened minus closed so far) has its smallest value stored per
    block and, above that, per pair of blocks, pair of pairs and so on. Searches
    take arrays of positions and answer all of them together.
    """

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        blocks = -(-len(opens) // BLOCK)
        self.leaves = 1 << max(0, blocks - 1).bit_length()
        padded = np.full(self.leaves * BLOCK, np.iinfo(np.int64).max)
        padded[: len(opens)] = self.excess
        self.padded = padded
        self.least = np.empty(2 * self.leaves, np.int64)
        self.least[self.leaves :] = padded.reshape(-1, BLOCK).min(axis=1)
        for node in range(self.leaves.bit_length() - 1, 0, -1):
            level = np.arange(1 << (node - 1), 1 << node)
            self.least[level] = np.minimum(self.least[2 * level], self.least[2 * level + 1])
        pairs = np.zeros(len(opens) + 1, np.int64)
        pairs[1:-1] = np.cumsum(opens[:-1] & ~opens[1:])
        pairs[-1] = pairs[-2]
        self._pairs = pairs

    def _in_block(self, at: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first position from ``at`` to the end of its block whose excess is below a limit, or -1."""
        found, left = np.full(len(at), -1), np.arange(len(at))
        at = at.copy()
        while len(left):
            hit = self.padded[at[left]] < below[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] % BLOCK != 0]
        return found

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one."""
        limit = self.excess[at]
        after = at + 1
        found = np.full(len(at), -1)
        here = np.flatnonzero(after % BLOCK != 0)
        found[here] = self._in_block(after[here], limit[here])
        left = np.flatnonzero(found < 0)
        node, limit = self.leaves + -(-after[left] // BLOCK), limit[left]
        while len(up := np.flatnonzero(self.least[node] >= limit)):  # on to the right, by ever larger groups of blocks
            node[up] = np.where(node[up] & 1, (node[up] + 1) >> 1, node[up] + 1)
        while len(down := np.flatnonzero(node < self.leaves)):
            node[down] = 2 * node[down] + (self.least[2 * node[down]] >= limit[down])
        found[left] = self._in_block((node - self.leaves) * BLOCK, limit)
        return found

    def leaf_pairs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many nodes without children stand from each ``start`` to its ``end``, both included."""
        return self._pairs[end] - self._pairs[start]
