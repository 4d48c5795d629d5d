"""Test BPE dropout against the SentencePiece library and a reference implementation."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_words,
    text,
    with_conflicting_columns,
)
from wheelsdown.llm.piece_model import worker_model
from wheelsdown.llm.pieces import decode_pieces, encode_pieces
from wheelsdown.llm.queries import PIECE_MODEL, tokenizer_file
from wheelsdown.llm.words import GOLDEN_RATIO_64, mix64

FRAGMENTS = [
    *"  \n\tabe.é語😀\x00",
    "the",
    "ing",
    "international",
    "<s>",
    "<0x41>",
    "=" * 70,
]
TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
TEXTS = st.lists(TEXT, min_size=1, max_size=4)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return worker_model(Path(model_file).read_bytes())


def reference_bpe_encode(library, value, key, dropout):
    """Encode text by repeatedly applying the highest-scoring merge not skipped by dropout."""
    symbols = list(enumerate(f" {value}".replace(" ", "▁")))
    while True:
        candidates = []
        for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = library.piece_to_id(left + right)
            draw = (
                mix64(
                    np.array([key + offset], np.uint64) * GOLDEN_RATIO_64
                    ^ np.uint64(piece_id)
                )[0]
                / 2**64
            )
            if piece_id != library.unk_id() and draw >= dropout:
                candidates.append(
                    (-library.get_score(piece_id), i, (offset, left + right))
                )
        if not candidates:
            return [library.piece_to_id(symbol) for _, symbol in symbols]
        _, i, merged = min(candidates)
        symbols[i : i + 2] = [merged]


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=60)
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    actual = model.encode(pa.array(texts), np.arange(len(texts)), 0)
    assert actual.to_pylist() == library.encode(texts, num_threads=1)


@given(st.lists(st.text() | st.just(" ▁a▁ "), min_size=1, max_size=4), st.floats(0, 1))
@settings(deadline=None, database=None, max_examples=60)
def test_text_round_trips_at_any_dropout_rate(model, library, texts, dropout):
    ids = model.encode(pa.array(texts), np.arange(len(texts)), dropout)
    assert model.decode(ids).cast(pa.string()).to_pylist() == texts
    assert [library.decode(token_ids) or "" for token_ids in ids.to_pylist()] == texts


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_dropout_matches_reference_implementation(model, library, dropout):
    texts = [
        "the international    understanding of things",
        text(random_words(1, 12)),
        "there" * 16,
    ]
    actual = model.encode(
        pa.array(texts), np.array([7, 1000, 2**40]), dropout
    ).to_pylist()
    assert actual == [
        reference_bpe_encode(library, *args, dropout)
        for args in zip(texts, [7, 1000, 2**40])
    ]


def test_long_word_encoding_matches_sentencepiece(model, library):
    word = "understanding" * 5000
    assert model.encode(pa.array([word]), np.arange(1), 0).to_pylist() == [
        library.encode(word)
    ]


def test_segmentation_is_deterministic_per_seed_and_row(spark, model_file, library):
    shared_text = text(random_words(1, 200))
    rows = [
        *enumerate(
            [shared_text, shared_text, text(random_words(2, 60_000)), *EDGE_CASE_TEXTS]
        ),
        (0, shared_text),
        (None, shared_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    encoded_df = encode_pieces(docs, model_file)
    actual = encoded_df.collect()
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in actual)
    repartitioned_rows = encode_pieces(docs.repartition(7), model_file).collect()
    assert sorted_rows(repartitioned_rows) == sorted_rows(actual)

    ids = {row.doc_id: row.ids for row in actual}
    other_seed_ids = (
        encode_pieces(docs.filter("doc_id = 0"), model_file, seed=1).first().ids
    )
    assert ids[1] != ids[0] != other_seed_ids and len(ids[0]) > len(
        library.encode(shared_text)
    )
    decoded_rows = decode_pieces(encoded_df, model_file).collect()
    assert sorted_rows(decoded_rows) == sorted_rows(
        (doc_id, value or "") for doc_id, value in rows
    )


def test_decode_skips_nulls_and_control_ids(model, library):
    ids = pa.array(
        [None, [], [1, *library.encode("a b"), None, 2]], pa.list_(pa.int32())
    )
    assert model.decode(ids).to_pylist() == [b"", b"", b"a b"]
