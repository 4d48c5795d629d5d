"""Exact substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference and is split into blocks that each fit in a task. Factorizing
every document against every block would be quadratic, so blocks are partitioned by content. The
*anchor* of a window is its minimizer, the smallest hash among its word n-grams, and a *segment* is
a run of windows with the same anchor. Equal windows have equal anchors, so a segment's long factors
can only come from the block that holds its anchor. Parsing against that block is therefore
equivalent to parsing against all blocks.

Hashes are used only for partitioning. Factors are matched on the words, so the result is exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from wheelsdown.llm import columns
from wheelsdown.llm.relative_lz import find_long_factors
from wheelsdown.llm.skew import salted_join
from wheelsdown.llm.tasks import (
    Batches,
    map_batches,
    materialize,
    materialize_with_cleanup,
    slice_by_text_bytes,
    rebatch_by_key,
)
from wheelsdown.llm.words import (
    Words,
    hash_ngrams,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    build_string_array,
)
from wheelsdown.session import spread

ANCHOR_WORDS = 12

_SPANS_SCHEMA = (
    "text_key binary, copies long, spans array<struct<start: long, end: long>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, block_pieces: int = 4096
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that occurs more than once.

    Duplicates are detected on the original input and all occurrences are removed, whether they are
    in other rows, in duplicate rows or in the same text. Every row is returned with ``n_words``
    (before removal) and ``n_removed``, replacing any existing columns with those names. Texts with
    nothing to remove, including nulls, are unchanged. Each word is removed along with its trailing
    whitespace. Document ids do not affect the result.

    A reference block holds about ``block_pieces`` segments. This bounds memory usage and does not
    affect which duplicates are found.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    spans = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_spans(
            docs, window, min(ANCHOR_WORDS, window), block_pieces
        ),
        "repeats",
    )
    packed_row = columns.pack_row().withField("text", lit("")).alias("row")
    keyed_docs = docs.select(columns.text_key(), col("text").cast("string"), packed_row)
    with_spans = salted_join(
        keyed_docs,
        spans,
        "text_key",
        "left",
        count="copies",
        spread_by="row.doc_id",
        never_broadcast=True,
    ).select("text", "row", "spans")
    schema = with_spans.drop("spans").schema.toNullable()
    deduped = map_batches(
        with_spans, _cut_spans, schema.add("n_words", "long").add("n_removed", "long")
    )
    return columns.unpack_row(
        deduped, text=deduped.text, n_words=deduped.n_words, n_removed=deduped.n_removed
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, anchor_words: int, block_pieces: int
) -> DataFrame:
    """Return the word spans to remove for each ``text_key`` with spans or multiple ``copies``."""
    texts = docs.select(columns.text_key(), columns.row_key(), columns.text())
    schema = "text_key binary, row_key binary, n_words long, anchors array<long>"
    with_anchors = map_batches(
        spread(texts), _list_anchors, schema, window, anchor_words
    )
    distinct_texts = with_anchors.groupBy("text_key", "n_words").agg(
        count("*").alias("copies"),
        F.min("row_key").alias("row_key"),
        any_value("anchors").alias("anchors"),
    )
    distinct_texts = materialize(distinct_texts, "anchors")

    # A full-window anchor has only one distinct segment, however often it occurs.
    max_occurrences = block_pieces if anchor_words < window else 2**62
    shared_anchors = _find_shared_anchors(distinct_texts, max_occurrences)
    candidates = texts.join(shared_anchors.hint("merge"), "row_key").drop("row_key")
    schema = "source binary, offset long, anchor long, crowded boolean, text string"
    segments = map_batches(candidates, _cut_pieces, schema, window, anchor_words)
    segments = materialize(segments.select("*", columns.text_key()), "pieces")

    factors = _find_factors(segments, window, block_pieces)
    factors = salted_join(
        segments, factors, "text_key", count="copies", spread_by="source"
    )
    factors = factors.select("source", "offset", inline("spans"))
    segment_spans = factors.selectExpr("source", "1L", "offset + start", "offset + end")
    full_text_spans = distinct_texts.filter("copies > 1").selectExpr(
        "text_key",
        "copies",
        "0L AS start",
        f"if(n_words >= {window}, n_words, 0) AS end",
    )
    spans_by_text = full_text_spans.union(segment_spans).groupBy("text_key")
    spans = collect_set(struct("start", "end")).alias("spans")
    return spans_by_text.agg(F.max("copies").alias("copies"), spans)


def _find_shared_anchors(texts: DataFrame, max_occurrences: int) -> DataFrame:
    """Return each row's non-unique ``anchors``, with the hot ones also listed in ``crowded``."""
    occurrences = texts.select("row_key", explode("anchors").alias("anchor"))
    shared_anchors = materialize(
        occurrences.groupBy("anchor").count().filter("count > 1"), "shared-anchors"
    )
    hot_anchor = when(col("count") > max_occurrences, col("anchor"))
    anchors_by_row = salted_join(
        occurrences,
        shared_anchors,
        "anchor",
        count="count",
        spread_by="row_key",
        never_broadcast=True,
    ).groupBy("row_key")
    agg_exprs = collect_set("anchor").alias("anchors"), collect_set(hot_anchor).alias(
        "crowded"
    )
    return materialize(anchors_by_row.agg(*agg_exprs), "wanted-anchors")


def _find_factors(segments: DataFrame, window: int, block_pieces: int) -> DataFrame:
    """Return the long factors of each distinct segment.

    If a common phrase gives one anchor more segments than fit in a block, those segments are
    processed recursively as a separate corpus, using full windows as anchors.
    """
    distinct_segments = segments.filter("NOT crowded").groupBy("anchor", "text").count()
    blocks = distinct_segments.repartition("anchor").sortWithinPartitions("anchor")
    blocks = blocks.select("*", columns.text_key())
    factors = map_batches(blocks, _parse, _SPANS_SCHEMA, window, block_pieces)
    hot_segments = segments.filter("crowded").select(
        xxhash64("source", "offset").alias("doc_id"), "text"
    )
    if not hot_segments.isEmpty():
        factors = factors.union(
            _find_duplicate_spans(hot_segments, window, window, block_pieces)
        )
    return materialize(factors.filter(size("spans") > 0), "factors")


def _find_segments(
    words: Words, window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row index, start, end and anchor. Word positions are batch-wide."""
    ngram_hashes = hash_ngrams(words.hashes(), anchor_words).view(np.int64)
    rolling_min, width = ngram_hashes, 1
    while step := min(width, window - anchor_words + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(0, words.counts - window + 1)
    )
    anchors = rolling_min[window_starts]
    # A segment also ends when its anchor leaves the window, even if an equal hash remains.
    is_last = ngram_hashes[window_starts] == anchors
    is_last[:-1] |= (np.diff(window_starts) > 1) | (anchors[1:] != anchors[:-1])
    is_last[-1:] = True
    starts = window_starts[np.roll(is_last, 1)]
    ends = window_starts[is_last] + window
    return (
        np.searchsorted(words.offsets, starts, "right") - 1,
        starts,
        ends,
        anchors[is_last],
    )


def _list_anchors(batches: Batches, window: int, anchor_words: int) -> Iterator[dict]:
    for batch in slice_by_text_bytes(batches):
        words = Words.of(batch["text"])
        row_indices, _, _, anchors = _find_segments(words, window, anchor_words)
        yield {
            "text_key": batch["text_key"],
            "row_key": batch["row_key"],
            "n_words": words.counts,
            "anchors": build_list_array(
                anchors,
                lengths_to_offsets(np.bincount(row_indices, minlength=len(batch))),
            ),
        }


def _cut_pieces(batches: Batches, window: int, anchor_words: int) -> Iterator[dict]:
    for batch in slice_by_text_bytes(batches):
        words = Words.of(batch["text"])
        segments = _find_segments(words, window, anchor_words)
        is_shared = np.isin(segments[-1], batch["anchors"].flatten())
        row_indices, starts, ends, anchors = (values[is_shared] for values in segments)
        yield {
            "source": batch["text_key"].take(row_indices),
            "offset": starts - words.offsets[row_indices],
            "anchor": anchors,
            "crowded": np.isin(anchors, batch["crowded"].flatten()),
            "text": words.between(words.starts[starts], words.ends[ends - 1]),
        }


def _parse(batches: Batches, window: int, block_pieces: int) -> Iterator[dict]:
    for block in rebatch_by_key(batches, "anchor", at_least=max(1, block_pieces // 4)):
        words = Words.of(block["text"])
        word_ids = words.spelled().dictionary_encode().indices.to_numpy()
        row_indices, starts, ends = find_long_factors(word_ids, words.offsets, window)
        # Identical segments were deduplicated earlier, so add one factor spanning each in full.
        duplicate_rows = np.flatnonzero(block["count"].to_numpy() > 1)
        insert_at = np.searchsorted(row_indices, duplicate_rows)
        factors = np.insert(starts, insert_at, 0), np.insert(
            ends, insert_at, words.counts[duplicate_rows]
        )
        span_counts = np.bincount(
            np.append(row_indices, duplicate_rows), minlength=len(block)
        )
        spans = build_list_array(
            pa.StructArray.from_arrays(factors, ["start", "end"]),
            lengths_to_offsets(span_counts),
        )
        yield {"text_key": block["text_key"], "copies": block["count"], "spans": spans}


def _cut_spans(batches: Batches) -> Iterator[dict]:
    for batch in slice_by_text_bytes(batches):
        words, spans = Words.of(batch["text"]), batch["spans"].flatten()
        row_offsets = np.repeat(
            words.offsets[:-1], batch["spans"].value_lengths().fill_null(0)
        )
        start_counts, end_counts = (
            np.bincount(
                row_offsets + spans.field(bound).to_numpy(),
                minlength=len(words.starts) + 1,
            )
            for bound in ("start", "end")
        )
        removed_indices = np.flatnonzero(np.cumsum(start_counts - end_counts))
        n_removed = np.diff(np.searchsorted(removed_indices, words.offsets))
        deduped = pc.if_else(
            n_removed > 0, _remove_words(words, removed_indices), batch["text"]
        )
        yield {
            "text": deduped,
            "row": batch["row"],
            "n_words": words.counts,
            "n_removed": n_removed,
        }


def _remove_words(words: Words, word_indices: np.ndarray) -> pa.StringArray:
    """Return the texts with the given words and their trailing whitespace removed."""
    separator_offsets = words.byte_offsets[1:] - 1
    starts = words.starts[word_indices]
    row_indices = np.searchsorted(separator_offsets, starts)
    ends = np.minimum(
        np.append(words.starts, len(words.data))[word_indices + 1],
        separator_offsets[row_indices],
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[separator_offsets] = keep_mask[concat_ranges(starts, ends - starts)] = (
        False
    )
    removed_bytes = np.bincount(
        row_indices, ends - starts, len(separator_offsets)
    ).astype(np.int64)
    return build_string_array(
        words.data[keep_mask],
        lengths_to_offsets(np.diff(words.byte_offsets) - 1 - removed_bytes),
    )
