"""Signature trees for finding similar pairs among the token sets within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_WORDS_PER_STEP = 2**18


class TreeLevel(NamedTuple):
    """One tree level: per node, the union bitmap and min/max size of the sets in its subtree."""

    bitmaps: np.ndarray
    least_size: np.ndarray
    greatest_size: np.ndarray

    def parents(self) -> TreeLevel:
        """Build the parent level by merging each group of ``_FAN_OUT`` consecutive nodes."""
        group_starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        return TreeLevel(
            *(
                ufunc.reduceat(field, group_starts)
                for ufunc, field in zip(reducers, self)
            )
        )


def find_similar_pairs(
    tokens: np.ndarray,
    sizes: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return the (left, right) set pairs whose Jaccard similarity is at least ``threshold``.

    ``tokens`` holds the concatenated sets, which must be non-empty. In a self-join, each pair is
    returned once. The result has shape (2, num_pairs).
    """
    bitmaps, min_bit = _build_bitmaps(tokens, sizes)
    # Similar sets tend to share their minimum token, so this order makes them siblings in the tree.
    order = np.lexsort((sizes, min_bit))
    left = order[is_left[order]]
    right = order[is_right[order]]
    matches = [np.empty((2, 0), np.int64)]
    if len(left) and len(right):
        trees = [
            [TreeLevel(bitmaps[side], sizes[side], sizes[side])]
            for side in (left, right)
        ]
        while any(len(tree[-1].bitmaps) > 1 for tree in trees):
            for tree in trees:
                tree.append(tree[-1].parents())
        pairs = _traverse(*trees, threshold, np.array_equal(left, right))
        matches += [np.stack([left[a], right[b]]) for a, b in pairs]
    return np.concatenate(matches, axis=1)


def may_be_similar(
    left: TreeLevel, right: TreeLevel, threshold: Fraction
) -> np.ndarray:
    """Check whether each node pair's Jaccard upper bound meets the threshold; exact for leaves."""
    common_tokens = np.bitwise_count(left.bitmaps & right.bitmaps).sum(
        1, dtype=np.int64
    )
    overlap = np.minimum(
        common_tokens, np.minimum(left.greatest_size, right.greatest_size)
    )
    union = (
        np.maximum(left.least_size, overlap)
        + np.maximum(right.least_size, overlap)
        - overlap
    )
    return overlap * threshold.denominator >= union * threshold.numerator


def _traverse(
    left: list[TreeLevel],
    right: list[TreeLevel],
    threshold: Fraction,
    is_self_join: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse both trees in lockstep, processing a bounded number of node pairs per step."""
    pairs_per_step = max(1, _WORDS_PER_STEP // left[0].bitmaps.shape[1])
    child_a, child_b = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    stack = [(len(left) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        if len(a) > pairs_per_step:
            stack.append((height, a[pairs_per_step:], b[pairs_per_step:]))
            a, b = a[:pairs_per_step], b[:pairs_per_step]
        sides = ((left[height], a), (right[height], b))
        nodes = (
            TreeLevel(*(field[indices] for field in level)) for level, indices in sides
        )
        is_candidate = may_be_similar(*nodes, threshold)
        a, b = a[is_candidate], b[is_candidate]
        if height == 0:
            yield (a[a < b], b[a < b]) if is_self_join else (a, b)
        elif len(a):
            a = (a[:, None] * _FAN_OUT + child_a).ravel()
            b = (b[:, None] * _FAN_OUT + child_b).ravel()
            is_valid = (a < len(left[height - 1].bitmaps)) & (
                b < len(right[height - 1].bitmaps)
            )
            if is_self_join:
                is_valid &= a <= b
            stack.append((height - 1, a[is_valid], b[is_valid]))


def _build_bitmaps(
    tokens: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap and lowest bit. Each token in two or more sets gets its own bit."""
    _, token_idx, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    has_bit = (token_counts > 1)[token_idx]
    bit = (np.cumsum(token_counts > 1) - 1)[token_idx[has_bit]]
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[has_bit]
    width = np.count_nonzero(token_counts > 1) // 64 + 1
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    np.add.at(
        bitmaps,
        set_idx * width + bit // 64,
        np.uint64(1) << (bit % 64).astype(np.uint64),
    )
    min_bit = np.full(len(sizes), 64 * width)
    np.minimum.at(min_bit, set_idx, bit)
    return bitmaps.reshape(len(sizes), width), min_bit
