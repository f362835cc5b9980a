"""Self-join of a binary trie of 64-bit fingerprints under a Hamming budget.

A sorted array of distinct fingerprints is a binary trie: a node is a range of
the array whose values share their leading bits. The join walks pairs of nodes
downwards together, counts the bits in which their paths differ and drops a
pair as soon as the count exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Node pairs expanded at once; the walk splits larger fronts, so memory stays
# bounded however many pairs there are.
FRONT = 1 << 18


def close_pairs(values: np.ndarray, shared_bits: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``(i, j)``, in blocks, of values at most ``budget`` bits apart.

    ``values`` are distinct sorted ``uint64``; only pairs that agree on their
    first ``shared_bits`` bits are joined. Each pair comes once.
    """
    if len(values) < 2:
        return
    heads = values >> np.uint64(64 - shared_bits) if shared_bits else np.zeros(len(values), np.uint64)
    starts = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]])
    ends = np.r_[starts[1:], len(values)]
    roots = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, ends - starts > 1]
    stack = [(shared_bits, roots)]
    while stack:
        depth, front = stack.pop()
        if front.shape[1] > FRONT:
            half = front.shape[1] // 2
            stack += [(depth, front[:, :half]), (depth, front[:, half:])]
            continue
        a, a_end, b, b_end, _ = front
        leaves = (a_end - a == 1) & (b_end - b == 1)
        if leaves.any():
            i, j = a[leaves], b[leaves]
            near = np.bitwise_count(values[i] ^ values[j]) <= budget
            yield i[near], j[near]
            front = front[:, ~leaves]
        if front.shape[1]:
            stack.append((depth + 1, _children(values, depth, front, budget)))


def _children(values: np.ndarray, depth: int, front: np.ndarray, budget: int) -> np.ndarray:
    """Pairs of child nodes one bit deeper, within the budget and not empty."""
    a, a_end, b, b_end, spent = front
    bit = np.uint64(1 << (63 - depth))
    above = ~np.uint64((1 << (64 - depth)) - 1)

    def middle(start: np.ndarray) -> np.ndarray:
        return np.searchsorted(values, (values[start] & above) | bit)

    a_mid, b_mid = middle(a), middle(b)
    same = a == b
    pairs = np.concatenate([
        np.stack([a, a_mid, b, b_mid, spent]),
        np.stack([a_mid, a_end, b_mid, b_end, spent]),
        np.stack([a, a_mid, b_mid, b_end, spent + 1]),
        np.stack([a_mid, a_end, b, b_mid, spent + 1])[:, ~same],
    ], axis=1)
    size_a, size_b = pairs[1] - pairs[0], pairs[3] - pairs[2]
    alone = (pairs[0] == pairs[2]) & (size_a == 1)
    return pairs[:, (size_a > 0) & (size_b > 0) & ~alone & (pairs[4] <= budget)]


class Groups:
    """Connected groups of ``n`` items, merged from blocks of pairs."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def merge(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            left, right = self.root[i], self.root[j]
            apart = left != right
            if not apart.any():
                return
            i, j, left, right = i[apart], j[apart], left[apart], right[apart]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while (above := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = above
