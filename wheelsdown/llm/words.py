"""Vectorized word tokenization and hashing for batches of text, using flat NumPy arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def mix64_scalar(value: int) -> int:
    """Compute ``mix64`` for a single value without the overhead of an array."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value ^ value >> 31


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string array, treating nulls as empty strings."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, truncating n-grams at the end of the array."""
    ngram_hashes = word_hashes.copy()
    for shift in range(1, min(ngram_size, len(word_hashes))):
        ngram_hashes[:-shift] *= GOLDEN_RATIO_64
        ngram_hashes[:-shift] += word_hashes[shift:]
    return mix64(ngram_hashes)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` starts at
    word index ``offsets[t]`` and byte ``byte_offsets[t]``, and ends with an appended space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_separator=is_space) -> "Words":
        texts = texts.cast(pa.string()).fill_null("")
        data, byte_offsets = get_string_buffers(
            pc.binary_join_element_wise(texts, "", " ")
        )
        boundaries = np.flatnonzero(np.diff(is_separator(data), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, byte_offsets), byte_offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Return the substrings at the given byte ranges."""
        content = self.data.tobytes()
        return pa.array(
            [content[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.string()
        )

    def spelled(self, indices: np.ndarray | None = None) -> pa.StringArray:
        """Return the words at ``indices`` as strings, or all words by default."""
        indices = np.arange(len(self.starts)) if indices is None else indices
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return build_string_array(self.data, boundaries).take(2 * indices)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, vectorized across words in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * GOLDEN_RATIO_64
        hashes = mix64(
            hashes
            ^ (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes
