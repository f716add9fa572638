"""Signature trees and a dual-tree traversal that finds all pairs of sets above a Jaccard similarity threshold.

Each node stores the bitwise OR of its descendants' token bitmaps and the range of their set sizes. A node pair is
pruned if the bitmaps share too few bits or the size ranges are too far apart to contain a similar pair. Every token
that occurs more than once has a dedicated bit, so at the leaves this upper bound is the exact intersection size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from regionrisk.llm.batches import segment_ids

FANOUT = 4

# Node pairs are tested in chunks of about this many 64-bit words.
_CHUNK_WORDS = 1 << 17


class TreeLevel(NamedTuple):
    """All nodes at one depth. Node ``i`` has up to ``FANOUT`` children in the next level, from index ``FANOUT * i``."""

    bitmaps: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray


def shared_token_bitmaps(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a bitmap of 64-bit words for each set in ``bounds``, with one bit per token shared by multiple sets."""
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    shared_idx = np.flatnonzero(is_shared[token_ids])
    bits = (np.cumsum(is_shared) - 1)[token_ids[shared_idx]]
    width = is_shared.sum() // 64 + 1
    bitmaps = np.zeros((len(bounds) - 1) * width, np.uint64)
    np.add.at(
        bitmaps,
        segment_ids(bounds)[shared_idx] * width + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return bitmaps.reshape(-1, width)


def count_set_bits(bitmaps: np.ndarray) -> np.ndarray:
    """Return the number of set bits in each row."""
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray) -> list[TreeLevel]:
    """Return the tree levels from root to leaves, with the given sets as leaves. Similar sets should be adjacent."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    while len(levels[0].bitmaps) > 1:
        children = levels[0]
        child_offsets = np.arange(0, len(levels[0].bitmaps), FANOUT)
        parents = TreeLevel(
            np.bitwise_or.reduceat(children.bitmaps, child_offsets),
            np.minimum.reduceat(children.min_sizes, child_offsets),
            np.maximum.reduceat(children.max_sizes, child_offsets),
        )
        levels.insert(0, parents)
    return levels


def find_similar_pairs(
    left: list[TreeLevel], right: list[TreeLevel], min_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of leaf index pairs for which 100 * intersection >= ``min_percent`` * union.

    A self-join yields each pair of distinct leaves once.
    """
    is_self_join = left is right
    height = max(len(left), len(right))
    left, right = (tree[:1] * (height - len(tree)) + tree for tree in (left, right))
    chunk_size = max(_CHUNK_WORDS // left[0].bitmaps.shape[1], 1)
    left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    stack = [(0, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        depth, left_idx, right_idx = stack.pop()
        is_candidate = _may_link(
            left[depth], left_idx, right[depth], right_idx, min_percent
        )
        if depth == height - 1:
            is_match = (
                is_candidate & (left_idx != right_idx) if is_self_join else is_candidate
            )
            yield left_idx[is_match], right_idx[is_match]
            continue
        left_idx = (FANOUT * left_idx[is_candidate, None] + left_offsets).ravel()
        right_idx = (FANOUT * right_idx[is_candidate, None] + right_offsets).ravel()
        is_valid = (left_idx < len(left[depth + 1].bitmaps)) & (
            right_idx < len(right[depth + 1].bitmaps)
        )
        if is_self_join:
            is_valid &= left_idx <= right_idx
        left_idx, right_idx = left_idx[is_valid], right_idx[is_valid]
        stack += [
            (depth + 1, left_idx[i : i + chunk_size], right_idx[i : i + chunk_size])
            for i in range(0, len(left_idx), chunk_size)
        ]


def _may_link(
    left: TreeLevel,
    ones: np.ndarray,
    right: TreeLevel,
    others: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    max_overlap = np.minimum(left.max_sizes[ones], right.max_sizes[others])
    np.minimum(
        max_overlap,
        count_set_bits(left.bitmaps[ones] & right.bitmaps[others]),
        out=max_overlap,
    )
    min_size_sum = np.maximum(left.min_sizes[ones], max_overlap) + np.maximum(
        right.min_sizes[others], max_overlap
    )
    return 100 * max_overlap >= min_percent * (min_size_sum - max_overlap)
