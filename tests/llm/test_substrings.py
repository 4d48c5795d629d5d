"""Test relative Lempel-Ziv parsing against a brute-force count of sliding windows."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    sorted_rows,
    random_words,
    text,
    with_conflicting_columns,
    split_words,
)
from wheelsdown.llm.relative_lz import find_long_factors
from wheelsdown.llm.substrings import _find_segments, remove_duplicate_substrings
from wheelsdown.llm.words import Words, lengths_to_offsets

SEQUENCES = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=25), min_size=1, max_size=5
)


def repeated_positions(sequences, window_size):
    starts = [
        (i, pos)
        for i, s in enumerate(sequences)
        for pos in range(len(s) - window_size + 1)
    ]
    counts = Counter(tuple(sequences[i][pos : pos + window_size]) for i, pos in starts)
    repeated = [
        (i, pos)
        for i, pos in starts
        if counts[tuple(sequences[i][pos : pos + window_size])] > 1
    ]
    return {(i, pos + offset) for i, pos in repeated for offset in range(window_size)}


@given(SEQUENCES, st.integers(1, 6))
@settings(deadline=None, database=None, max_examples=200)
def test_long_factors_cover_exactly_the_repeated_windows(sequences, window_size):
    factors = find_long_factors(
        np.concatenate(sequences),
        lengths_to_offsets(list(map(len, sequences))),
        window_size,
    )
    actual = {(i, pos) for i, start, end in zip(*factors) for pos in range(start, end)}
    assert actual == repeated_positions(sequences, window_size)


def test_finds_match_spanning_factor_boundary():
    sequences = [[1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 9], [8, 3, 4, 5, 6]]
    factors = find_long_factors(
        np.concatenate(sequences), lengths_to_offsets([6, 5, 5]), 4
    )
    assert np.array(factors).T.tolist()[:2] == [[0, 0, 4], [0, 2, 6]]


@given(SEQUENCES, st.integers(1, 9), st.integers(0, 6))
@settings(deadline=None, database=None, max_examples=200)
def test_duplicate_windows_are_in_distinct_segments_with_same_anchor(
    sequences, anchor_words, extra_words
):
    window_size = anchor_words + extra_words
    flattened = sum(sequences, [])
    words = Words.of(pa.array([text(map(str, sequence)) for sequence in sequences]))
    anchor_by_window, n_windows = {}, 0
    for _, start, end, anchor in zip(*_find_segments(words, window_size, anchor_words)):
        windows = {
            tuple(flattened[pos : pos + window_size])
            for pos in range(start, end - window_size + 1)
        }
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        n_windows += len(windows)
    assert n_windows == sum(
        max(0, len(sequence) - window_size + 1) for sequence in sequences
    )


@pytest.mark.parametrize("block_pieces", [5, 4096])
@pytest.mark.usefixtures("many_salts")
def test_removes_exactly_the_words_in_repeated_windows(spark, block_pieces):
    shared_words = random_words(1, 60)
    phrase = random_words(2, 20)
    long_doc = random_words(3, 8000)
    texts = [
        text(random_words(seed, seed), shared_words, random_words(-seed * 99, 30))
        for seed in range(10, 30)
    ]
    texts += [
        text(random_words(seed, 40), phrase, random_words(seed * 99, 40))
        for seed in range(30, 50)
    ]
    texts += [text(random_words(4, 35), ["a"]), "b\n" + "\t".join(random_words(4, 35))]
    texts += [
        text(random_words(5, 34), ["a"]),
        text(["b"], random_words(5, 34)),
        *[text(random_words(6, 34))] * 2,
    ]
    texts += [
        text(random_words(7, 40), ["between"], random_words(7, 40)),
        "ha " * 35,
        "ho " * 36,
        "hi he " * 500,
    ]
    texts += [
        text(long_doc),
        text(mutate_words(long_doc, 1, 100)),
        text(shared_words).upper(),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, texts[25]),
        (0, "same id"),
        *[(99, text(random_words(8, 50)))] * 2,
    ]

    docs_df = with_conflicting_columns(documents(spark, rows))
    result_rows = remove_duplicate_substrings(
        docs_df, block_pieces=block_pieces
    ).collect()
    sequences = [split_words(doc_text) for _, doc_text in rows]
    removed_positions = repeated_positions(sequences, 35)
    expected = []
    for i, ((doc_id, _), words) in enumerate(zip(rows, sequences)):
        remaining_words = [
            word for pos, word in enumerate(words) if (i, pos) not in removed_positions
        ]
        expected.append(
            (doc_id, len(words), len(words) - len(remaining_words), remaining_words)
        )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_rows
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert all(
        (row.doc_id, row.text) in rows for row in result_rows if row.n_removed == 0
    )
    assert {(row.spans, row["a.b"]) for row in result_rows} == {("spans", "a.b")}
    assert "b\n" in [row.text for row in result_rows]
