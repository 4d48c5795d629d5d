"""Corpus-wide word counts and the size-bounded lexicon that is broadcast to every task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count_if, lit, octet_length, rpad

from wheelsdown.llm.gru import END
from wheelsdown.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    materialize,
    slice_by_text_bytes,
)
from wheelsdown.llm.words import Words

NUM_BINS = 255
MAX_FREQUENT_WORD_LENGTH = 40

# The empty string represents the end-of-document token in the counts table.
_END_WORD = ""


def lower_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


def count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word`` in rows that are not ``held_out`` (``count``) and in all rows (``uses``)."""
    partial_counts = map_batches(texts, _count, "word string, count long, uses long")
    totals = partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )
    return materialize(totals, "word-counts")


@dataclass(frozen=True)
class Lexicon:
    """Lookup table from frequent-word hashes to training counts and network token ids.

    Token ids start with ``END``, followed by ``NUM_BINS`` bins that group rarer words by their first
    two bytes, then one id for each of the most frequent training words. A word's probability within
    its bin is (count + 1) / ``bin_weights``, which reserves a weight of 1 for unseen words.
    """

    hashes: pd.Index
    counts: np.ndarray
    tokens: np.ndarray
    bin_of_prefix: np.ndarray
    bin_weights: np.ndarray
    token_counts: np.ndarray
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def of(
        cls, counts: DataFrame, vocab_size: int, max_frequent_words: int
    ) -> "Lexicon":
        """Build a lexicon from word counts.

        A frequent word must account for at least 1 / ``max_frequent_words`` of all occurrences, so
        at most ``max_frequent_words`` words qualify.
        """
        prefix_bytes = rpad(col("word").cast("binary"), 2, lit(b" "))
        by_prefix = counts.groupBy(
            conv(F.hex(prefix_bytes), 16, 10).cast("int").alias("prefix")
        )
        by_prefix = by_prefix.agg(
            F.sum("count"), count_if(col("count") > 0), F.sum("uses")
        )
        prefixes, train_totals, distinct_counts, corpus_totals = _to_numpy_columns(
            by_prefix.toArrow().sort_by("prefix")
        )

        is_frequent = col("uses") >= -(-int(corpus_totals.sum()) // max_frequent_words)
        is_short = octet_length("word").between(1, MAX_FREQUENT_WORD_LENGTH)
        frequent = (
            counts.where(is_frequent & is_short).select("word", "count").toArrow()
        )
        frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
        words = Words.of(frequent["word"].combine_chunks())
        word_counts = frequent["count"].to_numpy()
        vocab_indices = np.flatnonzero(word_counts[: vocab_size - NUM_BINS - 1])
        tokens = np.zeros(len(frequent) + 1, np.uint16)
        tokens[vocab_indices] = 1 + NUM_BINS + vocab_indices

        rare_totals, rare_distinct_counts = np.zeros((2, 2**16), np.int64)
        rare_totals[prefixes], rare_distinct_counts[prefixes] = (
            train_totals,
            distinct_counts,
        )
        np.subtract.at(
            rare_totals, _prefixes(words)[vocab_indices], word_counts[vocab_indices]
        )
        np.subtract.at(rare_distinct_counts, _prefixes(words)[vocab_indices], 1)
        end_prefix = int.from_bytes(b"  ")
        token_counts = np.zeros(vocab_size)
        token_counts[END] = rare_totals[end_prefix]
        token_counts[tokens[vocab_indices]] = word_counts[vocab_indices]
        rare_totals[end_prefix] = rare_distinct_counts[end_prefix] = 0
        # The most frequent prefixes each get a bin; all others fall into the last bin.
        bin_of_prefix = np.full(2**16, NUM_BINS, np.uint16)
        bin_of_prefix[np.argsort(-rare_totals, kind="stable")[:NUM_BINS]] = np.arange(
            1, NUM_BINS + 1
        )
        return cls(
            pd.Index(words.hashes()),
            np.append(word_counts, -1),
            tokens,
            bin_of_prefix,
            np.bincount(bin_of_prefix, rare_totals + rare_distinct_counts, vocab_size)
            + 1,
            token_counts + np.bincount(bin_of_prefix, rare_totals, vocab_size),
            int(train_totals.sum()),
            int(distinct_counts.sum()),
        )

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token id and training count. The count is -1 for infrequent words."""
        indices = self.hashes.get_indexer(words.hashes())
        word_tokens = self.tokens[indices]
        return (
            np.where(
                word_tokens > 0, word_tokens, self.bin_of_prefix[_prefixes(words)]
            ),
            self.counts[indices],
        )


def _prefixes(words: Words) -> np.ndarray:
    second_byte = np.where(
        words.ends - words.starts > 1, words.data[words.starts + 1], ord(" ")
    )
    return words.data[words.starts].astype(np.int64) << 8 | second_byte


def _to_numpy_columns(table: pa.Table) -> list[np.ndarray]:
    return [column.to_numpy() for column in table.columns]


def _count(batches: Batches) -> Iterator[dict]:
    for batch in slice_by_text_bytes(batches, 8 * SLICE_BYTES):
        word_arrays, train_masks = [], []
        for chunk in slice_by_text_bytes([batch]):
            words = lower_words(chunk["text"])
            is_train = ~np.asarray(chunk["held_out"])
            word_arrays += [words.spelled(), pa.repeat(_END_WORD, len(chunk))]
            train_masks += [np.repeat(is_train, words.counts), is_train]
        encoded = pa.concat_arrays(word_arrays).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        n_distinct = len(encoded.dictionary)
        yield {
            "word": encoded.dictionary,
            "count": np.bincount(
                word_ids[np.concatenate(train_masks)], minlength=n_distinct
            ),
            "uses": np.bincount(word_ids, minlength=n_distinct),
        }
