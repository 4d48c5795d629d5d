"""Greedy relative Lempel-Ziv parsing of word sequences against one reference block."""

import numpy as np


def find_long_factors(
    word_ids: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize each sequence against all other positions in the block, including its own.

    ``word_ids`` holds the concatenated sequences, which begin at ``offsets``. Returns the sequence
    index, start and end of each factor of at least ``min_length`` words, ordered by sequence.

    The parser takes the longest match at its cursor. Resuming at the end of that factor could miss
    a long match that straddles the boundary, so it resumes at the first window of ``min_length``
    words that crosses it. The factors therefore cover exactly the words of all repeated windows.
    """
    match_lengths = longest_match_lengths(word_ids, offsets)
    sequence_ids = np.arange(len(offsets) - 1)
    cursors = offsets[:-1]
    factor_chunks = [np.zeros((3, 0), np.int64)]
    while (active := cursors + min_length <= offsets[sequence_ids + 1]).any():
        sequence_ids = sequence_ids[active]
        cursors = cursors[active]
        starts = cursors - offsets[sequence_ids]
        lengths = match_lengths[cursors]
        factor_chunks.append(
            np.array([sequence_ids, starts, starts + lengths])[:, lengths >= min_length]
        )
        cursors = cursors + np.maximum(1, lengths - min_length + 1)
    factors = np.hstack(factor_chunks)
    return tuple(factors[:, np.argsort(factors[0], kind="stable")])


def longest_match_lengths(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest common prefix (LCP) with any other suffix.

    The block is indexed with a suffix array, where a suffix's longest match is an adjacent entry.
    """
    # A unique sentinel after each sequence stops matches from crossing sequence boundaries.
    sentinels = word_ids.max(initial=0) + np.arange(1, len(offsets))
    block = np.insert(word_ids.astype(np.int64), offsets[1:], sentinels)
    suffixes, ranks = _suffix_array(block)
    lcp = np.zeros(len(block) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]) * 2**level
    match_lengths = np.empty(len(block), np.int64)
    match_lengths[suffixes] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return np.delete(match_lengths, offsets[1:] + np.arange(len(offsets) - 1))


def _suffix_array(block: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling. Suffixes sharing their first 2**k words tie in ``ranks[k]``."""
    ranks = [block]
    while True:
        step = 2 ** (len(ranks) - 1)
        rank_pairs = ranks[-1] << 32
        rank_pairs[:-step] |= ranks[-1][step:]
        suffixes = np.argsort(rank_pairs)
        differs = np.diff(rank_pairs[suffixes]) != 0
        if differs.all():
            return suffixes, ranks
        ranks.append(np.empty_like(block))
        ranks[-1][suffixes] = np.append(0, np.cumsum(differs))
