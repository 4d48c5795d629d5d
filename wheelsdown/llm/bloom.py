"""A Bloom filter built with Spark and probed in tasks to prefilter rows before an exact join."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, shiftrightunsigned

BITS_PER_KEY = 64
MAX_BITS = 2**28
NUM_PROBES = 4


def broadcast_filter(keys: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a column of 64-bit hashes.

    The size is capped at 32 MiB. Beyond that, more keys only raise the false positive rate.
    """
    num_bits = min(MAX_BITS, 2 ** (BITS_PER_KEY * max(1, keys.count())).bit_length())
    key = col(keys.columns[0])
    low = key.bitwiseAND(2**32 - 1)
    high = shiftrightunsigned(key, 32)
    bit_indices = explode(
        array(*((low + probe * high) % num_bits for probe in range(NUM_PROBES)))
    )
    bits_by_word = keys.select(bit_indices.alias("bit")).groupBy(expr("bit >> 6"))
    word_indices, bitmasks = (
        bits_by_word.agg(expr("bit_or(shiftleft(1L, int(bit & 63)))")).toArrow().columns
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[word_indices.to_numpy()] = bitmasks.to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def probe_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    indices = np.arange(len(hashes))
    for probe in range(NUM_PROBES):
        bit_indices = (hashes + probe * (hashes >> 32)).view(np.int64) & (
            8 * len(bitset) - 1
        )
        hits = np.flatnonzero(
            (bitset[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1).view(
                bool
            )
        )
        indices, hashes = indices[hits], hashes[hits]
    return indices
