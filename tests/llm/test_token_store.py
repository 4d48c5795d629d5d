"""Test stored token IDs against the tokenizers library."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_words,
    text,
    with_conflicting_columns,
)
from wheelsdown.llm import token_store
from wheelsdown.llm.byte_pairs import ChunkEncoder
from wheelsdown.llm.queries import BYTE_PAIR_MODEL, tokenizer_file
from wheelsdown.llm.tasks import save
from wheelsdown.llm.token_store import CorruptStoreError, read_tokens, write_tokens

FRAGMENTS = [
    *"   \n\n\t\r\x1c\x85\u00a0\u2003\u3000a1.'é語<",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(BYTE_PAIR_MODEL)


@pytest.fixture(scope="module", params=[BYTE_PAIR_MODEL, "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return ChunkEncoder(tokenizer_json, "<u2", slots=50), Tokenizer.from_str(
        tokenizer_json
    )


def encode_text(tokenizer, doc_text):
    return tokenizer.encode(doc_text or "", add_special_tokens=False).ids


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=200)
def test_chunking_and_caching_preserve_token_ids(both_encoders, texts):
    encoder, tokenizer = both_encoders
    actual = [
        np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [encode_text(tokenizer, doc_text) for doc_text in texts]


def test_round_trip_preserves_order_and_supports_point_lookups(
    spark, model_file, tmp_path
):
    texts = [text(random_words(seed, 30)) for seed in range(300)] + [
        text(random_words(0, 30_000)),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(range(5000, -5000, -7), texts))
    rows += [(None, "no id"), (5000, "same id"), rows[1]]
    store_dir = str(tmp_path / "token store é")
    tokenizer = Tokenizer.from_file(model_file)
    docs_df = with_conflicting_columns(documents(spark, rows))
    manifest = write_tokens(
        docs_df, store_dir, model_file, end_id=2, dictionary_bytes=4096, parts=3
    )

    stored = sorted(read_tokens(spark, store_dir).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*encode_text(tokenizer, doc_text), 2]) for doc_id, doc_text in rows
    ]
    assert sorted_rows((row.doc_id, row.ids) for row in stored) == sorted_rows(expected)
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    offsets = np.cumsum([0, *(row.n_tokens for row in stored[:-1])])
    assert [row.start for row in stored] == offsets.tolist()
    (packed_row,) = read_tokens(
        spark, store_dir, "doc_id = 4986", packed=True
    ).collect()
    assert np.frombuffer(packed_row.ids, "<u4").tolist() == expected[2][1]

    short_docs_df = spark.read.parquet(f"{store_dir}/index").filter("n_tokens < 200")
    buffers = [np.array(ids, "<u2").tobytes() for _, ids in expected if len(ids) < 200]
    size_without_dictionary = sum(len(zstandard.compress(buffer)) for buffer in buffers)
    assert (
        sum(row.n_bytes for row in short_docs_df.collect())
        < 0.9 * size_without_dictionary
    )
    assert len(manifest["parts"]) == 3 and manifest["id_type"] == "<u2"

    with pytest.raises(FileExistsError):
        write_tokens(docs_df, store_dir, model_file, end_id=2)
    Path(store_dir, ".manifest.json.crc").unlink()
    Path(store_dir, "manifest.json").write_text(
        json.dumps(manifest | {"dictionary_sha256": "0"})
    )
    with pytest.raises(CorruptStoreError):
        read_tokens(spark, store_dir)


def test_write_can_be_retried_after_encoding_failure(
    spark, model_file, tmp_path, monkeypatch
):
    def save_and_fail(df, path):
        save(df, path)
        raise OSError("A failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(token_store, "save", save_and_fail)
        write_tokens(
            documents(spark, enumerate("abc")), str(tmp_path), model_file, end_id=2
        )
    assert not (tmp_path / "manifest.json").exists()
    write_tokens(documents(spark, [(7, None)]), str(tmp_path), model_file, end_id=2)
    assert read_tokens(spark, str(tmp_path)).collect() == [(7, 0, 1, [2])]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_32_bit_ids_and_too_few_rows_to_train_dictionary(
    spark, model_file, tmp_path, rows
):
    write_tokens(documents(spark, rows), str(tmp_path), model_file, end_id=70_000)
    assert read_tokens(spark, str(tmp_path)).collect() == [(1, 0, 1, [70_000])] * len(
        rows
    )
