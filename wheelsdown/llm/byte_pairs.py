"""Encode text with the ``tokenizers`` library, caching the token IDs of frequent words."""

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wheelsdown.llm.words import (
    get_string_buffers,
    is_space,
    mix64,
    lengths_to_offsets,
    build_string_array,
)

CACHE_SLOTS = 2**21
CHUNKS_PER_CALL = 128

# A cached chunk and its token IDs each occupy one fixed-width cell: data, zero padding, length byte.
_CELL_BYTES = 24


class ChunkEncoder:
    """Caching encoder that produces the same token IDs as tokenizing each text in full.

    A byte-level tokenizer always starts a new pre-token at the last whitespace before a word. Texts
    are split into chunks at those boundaries, and only chunks that miss a fixed-size, direct-mapped
    cache are tokenized. Other tokenizer types fall back to encoding the full text.
    """

    def __init__(self, definition: str, id_type: str, slots: int = CACHE_SLOTS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.dtype(id_type)
        self._starts_word = _build_word_start_mask(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._cached_chunks, self._cached_ids = np.zeros(
            (2, slots, _CELL_BYTES // 8), np.uint64
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the serialized token IDs for each text."""
        if not self._starts_word.any():
            return [self._ids([text]).tobytes() for text in texts.to_pylist()]
        data, offsets = get_string_buffers(texts)
        is_boundary = self._before_words(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = build_string_array(data, boundaries).dictionary_encode()
        ids, id_offsets = get_string_buffers(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return _to_binary_array(
            ids, id_offsets[np.searchsorted(boundaries, offsets)]
        ).to_pylist()

    def _before_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the whitespace bytes that directly precede a word in the same text."""
        mask = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(is_space(data[:-1]))
        mask[space_indices] = self._starts_word[data[space_indices + 1]]
        mask[offsets[1:] - 1] = False
        return mask

    def _look_up(self, chunks: pa.Array) -> pa.BinaryArray:
        keys = _pack_cells(chunks)
        hashes = functools.reduce(lambda acc, part: mix64(acc ^ part), keys.T, 0)
        slots = (hashes % len(self._cached_chunks)).view(np.int64)
        key_fits = keys[:, -1] != 0
        is_hit = key_fits & (self._cached_chunks.take(slots, axis=0) == keys).all(
            axis=1
        )
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        hit_ids = _unpack_cells(self._cached_ids.take(slots[hits], axis=0))
        miss_ids = self._tokenize(chunks.take(misses))

        values = _pack_cells(miss_ids)
        # Insert at most one entry per slot, and never evict an entry that was hit in this batch.
        cacheable = np.flatnonzero(key_fits[misses] & (values[:, -1] != 0))
        cacheable = cacheable[
            ~np.isin(slots[misses[cacheable]], slots[hits], kind="table")
        ]
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._cached_chunks[target_slots] = keys[misses[cacheable[first_indices]]]
        self._cached_ids[target_slots] = values[cacheable[first_indices]]
        order = np.argsort(np.concatenate([hits, misses]), kind="stable")
        return pa.concat_arrays([hit_ids, miss_ids]).take(order)

    def _tokenize(self, chunks: pa.Array) -> pa.BinaryArray:
        """Concatenate chunks at word boundaries, encode them and split the IDs by token length."""
        data, offsets = get_string_buffers(chunks)
        can_concat = self._before_words(data, offsets)[offsets]
        can_concat[::CHUNKS_PER_CALL] = False
        ids = self._ids(build_string_array(data, offsets[~can_concat]).to_pylist())
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return _to_binary_array(ids.view(np.uint8), token_offsets * ids.itemsize)

    def _ids(self, texts: list[str]) -> np.ndarray:
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        ids_per_text = (encode([text])[0].ids for text in texts)
        return np.fromiter(itertools.chain.from_iterable(ids_per_text), self._id_type)


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str, id_type: str) -> ChunkEncoder:
    """Return an encoder whose cache is shared by all tasks on this Python worker.

    Tokenizer parallelism is disabled by default because each worker has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkEncoder(definition, id_type)


def _build_word_start_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return, for each byte value, whether text can be split before the preceding whitespace."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_at_spaces = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and not any(
            t.lstrip or t.rstrip or t.content.split() != [t.content]
            for t in added_tokens
        )
    )
    mask = (np.arange(256) > 0x20) & splits_at_spaces
    # In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
    mask[
        [0xC2, 0xE1, 0xE2, 0xE3, *(token.content.encode()[0] for token in added_tokens)]
    ] = False
    return mask


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token ID."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    added_tokens = tokenizer.get_added_tokens_decoder()
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in added_tokens.items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _pack_cells(values: pa.Array) -> np.ndarray:
    """Pack each value into a fixed-width cell. Oversized values produce an all-zero cell."""
    lengths = pc.binary_length(values).to_numpy()
    fits = lengths < _CELL_BYTES
    cells = np.zeros((len(values), _CELL_BYTES), np.uint8)
    cells[:, -1] = lengths * fits
    cells[_content_mask(cells)] = get_string_buffers(values.filter(fits))[0]
    return cells.view(np.uint64)


def _unpack_cells(cells: np.ndarray) -> pa.BinaryArray:
    cells = cells.view(np.uint8)
    return _to_binary_array(
        cells[_content_mask(cells)], lengths_to_offsets(cells[:, -1])
    )


def _content_mask(cells: np.ndarray) -> np.ndarray:
    return np.arange(_CELL_BYTES, dtype=np.uint8) < cells[:, -1:]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return build_string_array(data, offsets).cast(pa.binary())
