"""Task-local steps of a Chosen Path similarity join: sketching, branching and verification."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wheelsdown.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

NUM_PERMUTATIONS = 128
LEVELS_PER_ROUND = 4
ROUNDS = 8
# A pair's collision probability decreases with depth, so after these rounds each active node
# becomes the root of two independent subtrees.
DOUBLING_ROUNDS = (2, 4, 6)

_PERMUTATIONS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
).astype(np.uint32)
_COLUMN_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes for each text.

    A non-empty text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, shingle_size)
    sets = []
    for start, end in itertools.pairwise(words.offsets.tolist()):
        if end - start < shingle_size:
            sets.append(hash_ngrams(word_hashes[start:end], shingle_size)[:1])
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - shingle_size + 1])
            sets.append(
                np.append(
                    sorted_hashes[0],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                )
            )
    return sets


def minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's MinHash signature, with 16 bits per permutation. Empty sets get zeros."""
    signatures = np.zeros((len(sets), NUM_PERMUTATIONS), np.uint16)
    sizes = np.array([len(shingles) for shingles in sets])
    if sizes.any():
        hashes = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in _PERMUTATIONS
        ]
        signatures[sizes > 0] = mix64(np.array(min_hashes, np.uint64).T)
    return signatures


def descend(
    nodes: np.ndarray, signatures: np.ndarray, num_subtrees: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Descend ``LEVELS_PER_ROUND`` levels from each set's node and return each path's row and node.

    A node samples 1 / threshold signature positions on average and has one child per value at each
    position. Two sets at the threshold therefore share one child on average, and less similar sets
    share fewer.
    """
    base_fanout, extra_prob = divmod(1 / threshold, 1)

    def expand_paths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        branch_ids = concat_ranges(np.ones_like(counts), counts).view(np.uint64)
        return np.repeat(rows, counts), mix64(
            np.repeat(nodes, counts) + branch_ids * GOLDEN_RATIO_64
        )

    rows = np.arange(len(nodes))
    rows, nodes = expand_paths(np.full(len(nodes), num_subtrees))
    for _ in range(LEVELS_PER_ROUND):
        rows, branch_hashes = expand_paths(
            int(base_fanout) + (nodes < np.uint64(extra_prob * 2.0**64))
        )
        nodes = mix64(
            branch_hashes
            ^ signatures[rows, (branch_hashes % NUM_PERMUTATIONS).view(np.int64)]
        )
    return rows, nodes


def collision_probability(threshold: float, num_trees: int, rounds: int) -> float:
    """Return the probability that two sets exactly at the threshold share a node after ``rounds``."""
    base_fanout, extra_prob = divmod(1 / threshold, 1)
    match_counts = np.arange(NUM_PERMUTATIONS + 1)
    match_pmf = [
        math.comb(NUM_PERMUTATIONS, n)
        * threshold**n
        * (1 - threshold) ** (NUM_PERMUTATIONS - n)
        for n in match_counts
    ]
    miss_prob = np.zeros(NUM_PERMUTATIONS + 1)
    for round_index in reversed(range(rounds)):
        for _ in range(LEVELS_PER_ROUND):
            child_miss_prob = 1 - match_counts / NUM_PERMUTATIONS * (1 - miss_prob)
            miss_prob = child_miss_prob**base_fanout * (
                1 - extra_prob + extra_prob * child_miss_prob
            )
        miss_prob **= 2 if round_index in DOUBLING_ROUNDS else 1
    return 1 - np.dot(match_pmf, miss_prob**num_trees)


def min_trees_for_recall(threshold: float, recall: float) -> int:
    """Return the fewest trees that achieve ``recall`` in all rounds before the first doubling."""
    for num_trees in range(1, 1000):
        if collision_probability(threshold, num_trees, DOUBLING_ROUNDS[0]) >= recall:
            return num_trees
    raise ValueError(
        f"A recall of {recall} is out of reach at a threshold of {threshold}"
    )


def find_component_roots(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return the smallest index in each set's connected component.

    All pairs are compared. Two sets are adjacent if their exact Jaccard similarity is at least
    ``threshold``.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(sets, sizes)
    unions = sizes[:, None] + sizes - intersections
    adjacency = intersections * threshold.denominator >= unions * threshold.numerator
    roots = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying an incidence matrix by its transpose.

    Only shingles that occur in at least two sets are counted.
    """
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    equals_next = np.diff(hashes[order]) == 0
    is_duplicate = np.append(False, equals_next)
    is_shared = is_duplicate | np.append(equals_next, False)
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
