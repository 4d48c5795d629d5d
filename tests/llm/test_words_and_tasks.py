"""Test the array helpers shared by all operators against Python reference implementations."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct, xxhash64

from tests.llm.corpus import split_words
from wheelsdown.llm import bloom
from wheelsdown.llm.ranges import Ranges
from wheelsdown.llm.tasks import committed_file, slice_by_text_bytes, rebatch_by_key
from wheelsdown.llm.words import Words, mix64

TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from([*"ab é\n\t\x00𠮷", "a" * 15])).map("".join)
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_are_split_and_hashed_by_content(texts):
    words = Words.of(pa.array(["before", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.spelled(np.arange(len(expected))).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(st.lists(st.integers(0, 6)), st.integers(1, 5), st.integers(1, 5))
@settings(deadline=None, database=None)
def test_rebatching_never_splits_a_key_across_batches(keys, batch_size, min_rows):
    batches = [
        pa.record_batch({"k": chunk})
        for chunk in itertools.batched(sorted(keys), batch_size)
    ]
    actual = [
        batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k", min_rows)
    ]
    assert sum(actual, []) == sorted(keys)
    assert all(
        len(a) >= min_rows and a[-1] != b[0] for a, b in itertools.pairwise(actual)
    )


def test_batches_are_sliced_by_text_size():
    batch = pa.record_batch({"text": ["aaaa", None, "b" * 30, "c", "d"]})
    assert [
        len(chunk) for chunk in slice_by_text_bytes([batch, batch.slice(0, 0)], 10)
    ] == [3, 2]


def test_file_is_committed_atomically(tmp_path):
    with pytest.raises(OSError), committed_file(tmp_path.as_uri(), "part") as stream:
        stream.write(b"half")
        raise OSError("made-up loss of the executor")
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with committed_file(tmp_path.as_uri(), "part") as stream:
            stream.write(b"whole")
    assert (tmp_path / "part").read_bytes() == b"whole"


def test_range_partitions_are_ordered_and_split_hot_key(spark):
    skewed_df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, NULL, string(id % 97)) AS name", "id"
    )
    sort_key = struct("name", "id")
    ranges = Ranges.over(skewed_df, sort_key, 7)
    range_ids = [
        range_id
        for (range_id,) in skewed_df.orderBy(sort_key)
        .select(ranges.of(sort_key))
        .collect()
    ]
    assert range_ids == sorted(range_ids) and set(range_ids) == set(range(7))
    assert np.bincount(range_ids).max() < 1300


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(500).select(xxhash64("id"))
    bloom_filter = bloom.broadcast_filter(keys_df).value
    assert (
        len(
            bloom.probe_filter(
                bloom_filter, keys_df.toArrow()[0].to_numpy().view(np.uint64)
            )
        )
        == 500
    )
    assert (
        len(
            bloom.probe_filter(bloom_filter, mix64(np.arange(100_000, dtype=np.uint64)))
        )
        < 20
    )
