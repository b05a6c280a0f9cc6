"""Hamming-distance self-joins on a binary trie of 64-bit keys.

A join traverses pairs of nodes in lockstep. A pair's error count increases wherever the two paths
take different branches, and a pair that exceeds the budget is pruned along with its descendants.
``budgets[d]`` is the maximum error count allowed after bit ``d``, most significant bit first.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

KEY_BITS = 64
_PAIRS_AT_ONCE = 1 << 16


class Node(NamedTuple):
    """A node in the top levels of the trie. A leaf represents an entire subtrie."""

    least_key: int
    depth: int
    children: tuple["Node", ...]

    def subtries(self) -> list[int]:
        """Return the lower-bound key of each subtrie under this node, in ascending order."""
        return [key for child in self.children for key in child.subtries()] or [
            self.least_key
        ]


def build_top_trie(
    sample: np.ndarray, leaf_size: int, min_key: int = 0, depth: int = 0
) -> Node:
    """Build the top trie from a sorted sample, with at most ``leaf_size`` sample keys per leaf."""
    if len(sample) <= leaf_size:
        return Node(min_key, depth, ())
    split_key = min_key | 1 << (KEY_BITS - 1 - depth)
    left, right = np.split(sample, [np.searchsorted(sample, np.uint64(split_key))])
    children = build_top_trie(left, leaf_size, min_key, depth + 1), build_top_trie(
        right, leaf_size, split_key, depth + 1
    )
    return Node(min_key, depth, children)


def find_candidate_subtrie_pairs(
    left: Node, right: Node, budgets: Sequence[int], errors: int = 0
) -> Iterator[tuple[int, int]]:
    """Traverse the top trie and yield the lower-bound keys of each unpruned subtrie pair."""
    if not left.children or not right.children:
        yield from product(left.subtries(), right.subtries())
        return
    for left_bit, right_bit in product((0, 1), repeat=2):
        child_errors = errors + (left_bit != right_bit)
        if child_errors <= budgets[left.depth] and (
            left is not right or left_bit <= right_bit
        ):
            yield from find_candidate_subtrie_pairs(
                left.children[left_bit],
                right.children[right_bit],
                budgets,
                child_errors,
            )


def find_close_key_pairs(
    left: np.ndarray, right: np.ndarray, budgets: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two subtries in lockstep and yield the indices of key pairs within the budget.

    A subtrie is a sorted array of distinct keys, and its nodes are ranges of that array. Passing
    the same array twice yields each pair once. The traversal is depth-first and processes node
    pairs in bounded batches, regardless of key density.
    """
    stack = [(0, np.array([[0], [len(left)], [0], [len(right)], [0]]))]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_indices = pairs[0, is_leaf_pair]
        right_indices = pairs[2, is_leaf_pair]
        distances = np.bitwise_count(left[left_indices] ^ right[right_indices])
        is_match = (distances > 0) & (distances <= budgets[-1])
        if is_match.any():
            yield left_indices[is_match], right_indices[is_match]
        if not is_leaf_pair.all():
            children = _child_pairs(
                left, right, pairs[:, ~is_leaf_pair], depth, budgets[depth]
            )
            offsets = range(0, children.shape[1], _PAIRS_AT_ONCE)
            stack += [(depth + 1, children[:, i : i + _PAIRS_AT_ONCE]) for i in offsets]


def _child_pairs(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> np.ndarray:
    """Expand node pairs into their non-empty child pairs within the error budget.

    ``pairs`` has five rows: left start, left end, right start, right end and error count.
    """
    left_ranges = _child_ranges(left, pairs[0], pairs[1], depth)
    right_ranges = _child_ranges(right, pairs[2], pairs[3], depth)
    valid_pairs = []
    for left_bit, right_bit in product((0, 1), repeat=2):
        children = np.stack(
            [
                *left_ranges[left_bit],
                *right_ranges[right_bit],
                pairs[4] + (left_bit ^ right_bit),
            ]
        )
        is_valid = (
            (children[0] < children[1])
            & (children[2] < children[3])
            & (children[4] <= budget)
        )
        if left is right:
            is_valid &= children[0] <= children[2]
        valid_pairs.append(children[:, is_valid])
    return np.hstack(valid_pairs)


def _child_ranges(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
) -> tuple:
    shift = KEY_BITS - 1 - depth
    split_indices = np.searchsorted(keys, (keys[starts] >> shift | 1) << shift)
    return (starts, split_indices), (split_indices, ends)
