"""SentencePiece BPE encoding and decoding, vectorized across all words in a batch."""

import functools
import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wheelsdown.llm.words import (
    GOLDEN_RATIO_64,
    get_string_buffers,
    build_list_array,
    mix64,
    mix64_scalar,
    lengths_to_offsets,
    concat_ranges,
    build_string_array,
)

_SPACE_MARK = "▁"
_MERGED_SENTINEL = -1

# Runs of similar length share a matrix. Each queue entry packs the merge rank into its high bits
# and the column index into its low bits.
_RUN_WIDTHS = (1, 3, 5, 8, 12, 20, 64)
_COLUMN_BITS = 6
_NO_MERGE = 2**30


class PieceModel:
    """A BPE model with byte fallback and no normalization other than adding a leading space."""

    def __init__(self, proto: bytes):
        model = SentencePieceProcessor(model_proto=proto)
        vocab_size = self.unknown = model.get_piece_size()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        preserves_text = (
            model.normalize("ﬁ  A\n").replace(_SPACE_MARK, " ") == " ﬁ  A\n"
        )
        if not preserves_text or model.unk_id() in self.byte_ids:
            raise ValueError(
                "Only a model with byte fallback and no normalization is lossless"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(vocab_size)
            if not any(check(i) for check in special_checks)
        ]
        vocab = {model.id_to_piece(i).replace(_SPACE_MARK, " "): i for i in normal_ids}

        surfaces = {i: piece.encode() for piece, i in vocab.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        self.surfaces = pa.array([surfaces.get(i, b"") for i in range(vocab_size)])
        self.widths = np.ones(vocab_size + 1, np.int64)
        self.widths[normal_ids] = [len(piece) for piece in vocab]
        self.by_character = np.full(0x110000, self.unknown, np.int64)
        characters = [piece for piece in vocab if len(piece) == 1]
        self.by_character[[ord(c) for c in characters]] = [vocab[c] for c in characters]

        splits = [
            (piece[:pos], piece[pos:])
            for piece in vocab
            for pos in range(1, len(piece))
        ]
        self.merges = {
            (vocab[a], vocab[b]): vocab[a + b]
            for a, b in splits
            if a in vocab and b in vocab
        }
        char_bigrams = {
            self._pair(vocab[a[-1]], vocab[b[0]]): self.unknown for a, b in splits
        }
        pairs = char_bigrams | {
            self._pair(*pair): piece for pair, piece in self.merges.items()
        }
        self._pairs, self._merged = pd.Index(list(pairs)), np.array(
            [*pairs.values(), self.unknown]
        )
        ranks = np.unique(
            [-model.get_score(i) for i in range(vocab_size)], return_inverse=True
        )[1]
        self.priorities = np.append(ranks << _COLUMN_BITS, _NO_MERGE).astype(np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``unknown`` if the pair cannot merge."""
        return self._merged[self._pairs.get_indexer(self._pair(left, right))]

    def encode(
        self, texts: pa.Array, seeds: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode texts as token ids. Dropout is determined by the text's seed, position and piece."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, offsets = get_string_buffers(prefixed)
        char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        symbols = np.append(self.by_character[code_points], self.unknown)
        lengths = np.diff(np.searchsorted(char_offsets, offsets))
        char_seeds = concat_ranges(seeds, lengths).view(np.uint64) * GOLDEN_RATIO_64

        # Merges cannot cross text boundaries or join characters that are never adjacent in a piece.
        pair_indices = self._pairs.get_indexer(self._pair(symbols[:-1], symbols[1:]))
        pair_indices[np.cumsum(lengths[lengths > 0]) - 1] = -1
        run_ends = np.flatnonzero(pair_indices < 0) + 1
        queue = _MergeQueue(
            self, symbols, self._merged[pair_indices], char_seeds, dropout
        )
        queue.work_off(run_ends, np.diff(run_ends, prepend=0))

        ids = np.full(len(data), _MERGED_SENTINEL, np.int32)
        ids[char_offsets[:-1]] = symbols[:-1]
        unknown = np.flatnonzero(symbols[:-1] == self.unknown)
        fallback_offsets = concat_ranges(
            char_offsets[unknown], char_offsets[unknown + 1] - char_offsets[unknown]
        )
        ids[fallback_offsets] = self.byte_ids[data[fallback_offsets]]
        token_offsets = np.flatnonzero(ids != _MERGED_SENTINEL)
        return build_list_array(
            ids[token_offsets], np.searchsorted(token_offsets, offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to UTF-8 bytes. Control ids produce no output."""
        data, offsets = get_string_buffers(self.surfaces.take(ids.flatten()))
        text_offsets = offsets[lengths_to_offsets(ids.value_lengths().fill_null(0))]
        prefixed = build_string_array(data, text_offsets).cast(pa.binary())
        stripped = pc.binary_slice(prefixed, 1, len(data))
        return pc.if_else(pc.starts_with(prefixed, " "), stripped, prefixed)

    def _pair(self, left, right):
        return left * (self.unknown + 1) + right


@functools.lru_cache(maxsize=1)
def worker_model(proto: bytes) -> PieceModel:
    """Return a cached model so that all tasks in a Python worker share its lookup tables."""
    return PieceModel(proto)


class _MergeQueue:
    """Applies each run's candidate merges in priority order, leftmost first on ties.

    A dropped candidate is never retried, but its symbols may still merge with other neighbours.
    ``symbols`` is updated in place, with each piece stored at the index of its first character.
    """

    def __init__(
        self, model: PieceModel, symbols, candidates, char_seeds, dropout: float
    ):
        self.model = model
        self.symbols = symbols
        self.candidates = candidates
        self.draws = char_seeds
        self.skipped_below = round(dropout * 2**32)
        self.start_of_symbol_ending_at = np.arange(len(symbols))

    def work_off(self, ends: np.ndarray, lengths: np.ndarray) -> None:
        buckets = np.searchsorted(_RUN_WIDTHS, lengths)
        for bucket, width in enumerate(_RUN_WIDTHS[1:], 1):
            runs = np.flatnonzero(buckets == bucket)
            self._in_lockstep(ends[runs] - lengths[runs], ends[runs], width)
        for run in np.flatnonzero(buckets == len(_RUN_WIDTHS)):
            self._on_a_heap(ends[run] - lengths[run], ends[run])

    def _is_taken(self, left: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            mix64(self.draws[left] ^ pieces.view(np.uint64)) >> 32 >= self.skipped_below
        )

    def _in_lockstep(self, starts: np.ndarray, ends: np.ndarray, width: int) -> None:
        model = self.model
        symbols = self.symbols
        candidates = self.candidates
        columns = np.arange(width, dtype=np.int32)[:, None]
        entries = (
            model.priorities[candidates[np.minimum(starts + columns, ends - 1)]]
            | columns
        )

        def set_priorities(runs: np.ndarray, positions: np.ndarray, priorities) -> None:
            column = positions - starts[runs]
            entries.ravel()[column * len(starts) + runs] = priorities | column

        while len(runs := np.flatnonzero((best := entries.min(axis=0)) < _NO_MERGE)):
            if 2 * len(runs) < len(starts):
                entries, starts, ends = (
                    entries.take(runs, axis=1),
                    starts[runs],
                    ends[runs],
                )
                continue

            left = starts[runs] + (best[runs] & 2**_COLUMN_BITS - 1)
            accepted = self._is_taken(left, candidates[left])
            set_priorities(runs[~accepted], left[~accepted], _NO_MERGE)
            runs, left = runs[accepted], left[accepted]
            pieces = candidates[left]
            right = left + model.widths[symbols[left]]
            next_pos = left + model.widths[pieces]
            symbols[left], symbols[right] = pieces, _MERGED_SENTINEL
            self.start_of_symbol_ending_at[next_pos - 1] = left
            set_priorities(runs, right, _NO_MERGE)

            next_symbols = np.where(
                next_pos < ends[runs], symbols[next_pos], model.unknown
            )
            candidates[left] = merged_ids = model.merged(pieces, next_symbols)
            set_priorities(runs, left, model.priorities[merged_ids])
            with_prev = np.flatnonzero(left > starts[runs])
            prev_pos = self.start_of_symbol_ending_at[left[with_prev] - 1]
            candidates[prev_pos] = merged_ids = model.merged(
                symbols[prev_pos], pieces[with_prev]
            )
            set_priorities(runs[with_prev], prev_pos, model.priorities[merged_ids])

    def _on_a_heap(self, start: int, end: int) -> None:
        """Merge one long run in O(n log n) using a heap, in the same order as ``_in_lockstep``."""
        model, heap = self.model, []
        symbols = self.symbols[start:end].tolist()
        char_seeds = self.draws[start:end].tolist()
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        symbols.append(model.unknown)

        def get_candidate(left: int) -> int | None:
            return model.merges.get((symbols[left], symbols[next_pos[left]]))

        def push_candidate(left: int) -> None:
            piece = get_candidate(left)
            if (
                piece is not None
                and mix64_scalar(char_seeds[left] ^ piece) >> 32 >= self.skipped_below
            ):
                heapq.heappush(heap, (model.priorities.item(piece), left, piece))

        for left in range(end - start):
            push_candidate(left)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if get_candidate(left) == piece:
                right = next_pos[left]
                symbols[left], symbols[right] = piece, _MERGED_SENTINEL
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        self.symbols[start:end] = symbols[:-1]
