"""Smith-Waterman local alignment of word sequences, vectorized across pairs."""

import numpy as np
import pyarrow as pa

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


def local_alignment_scores(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the best local alignment score for each pair of word-hash sequences."""
    left_padded = _pad_sequences(left, 0)
    right_padded = _pad_sequences(right, 1)
    gap_penalties = (-GAP_SCORE * np.arange(right_padded.shape[1])).astype(np.int16)
    prev_row = np.zeros((len(right_padded), right_padded.shape[1] + 1), np.int16)
    best_scores = np.zeros_like(prev_row)
    for word_hashes in left_padded.T:
        match_scores = (right_padded == word_hashes[:, None]) * np.int16(
            MATCH_SCORE - MISMATCH_SCORE
        ) + MISMATCH_SCORE
        scores = np.maximum(
            prev_row[:, :-1] + match_scores, prev_row[:, 1:] + GAP_SCORE
        ).clip(min=0)
        # Vectorize horizontal gaps as a prefix maximum: best score to the left minus its gap penalty.
        prev_row[:, 1:] = (
            np.maximum.accumulate(scores + gap_penalties, axis=1) - gap_penalties
        )
        np.maximum(best_scores, prev_row, out=best_scores)
    return best_scores.max(axis=1).astype(np.int32)


def _pad_sequences(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    matrix = np.full((len(sequences), lengths.max(initial=0)), pad_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        sequences.flatten().to_numpy()
    )
    return matrix
