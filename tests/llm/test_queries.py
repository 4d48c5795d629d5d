"""Test the built-in corpus queries against SQL or Python reference implementations."""

import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, text
from tests.llm.test_quality import measured
from wheelsdown.llm import queries
from wheelsdown.llm.decontamination import find_contamination
from wheelsdown.plans import reference_sql
from wheelsdown.sources.tables import get_table_path

QUERIES_WITH_SQL = [
    queries.archived_pages,
    queries.near_duplicate_classes,
    queries.removed_repeats,
    queries.url_verdicts,
]


@pytest.fixture(scope="module")
def texts(medium_data):
    table = pq.read_table(get_table_path(medium_data, "documents")).sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_data, query):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.register(name, pq.read_table(get_table_path(medium_data, name)))
    actual_df = query(spark, medium_data)
    expected = connection.sql(reference_sql(query))
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df.collect(), expected.fetchall())


def test_quality_verdicts_agree_with_labels(spark, medium_data, texts):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, medium_data).collect()
    }
    assert len(verdicts) == len(texts)
    assert all(
        verdicts[doc_id][1:6] == measured(doc_text)
        for doc_id, doc_text in texts.items()
    )
    labels = pq.read_table(get_table_path(medium_data, "labels")).to_pylist()
    label_matches = [
        verdicts[label["doc_id"]].kept
        == (label["quality"] == 1 and label["toxic"] == 0)
        for label in labels
        if not verdicts[label["doc_id"]].base_failed
    ]
    assert np.mean(label_matches) > 0.95


def test_flags_documents_containing_benchmark_items(spark, medium_data, texts):
    items = pq.read_table(get_table_path(medium_data, "benchmark"))["text"].to_pylist()
    exact_match_ids = {
        doc_id
        for doc_id, doc_text in texts.items()
        if any(item in doc_text for item in items)
    }
    contaminated_df = queries.benchmark_leaks(spark, medium_data).filter("contaminated")
    flagged_ids = {row.doc_id for row in contaminated_df.collect()}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < len(texts) / 10
    )


def test_detects_edited_benchmark_items_embedded_in_real_documents(
    spark, medium_data, texts
):
    benchmark_df = queries.read_corpus(spark, medium_data, "benchmark")
    rng = random.Random(0)
    base_docs = [
        words for doc_text in texts.values() if len(words := doc_text.split()) >= 50
    ]
    rows = list(texts.items())
    # Synthetic edits: each word has a 15% chance of a substitution, deletion or insertion.
    for i, (item, base_doc) in enumerate(zip(benchmark_df.collect(), base_docs), 1):
        edits = (
            [[word], [rng.choice(base_doc)], [], [word, base_doc[0]]]
            for word in item.text.split()
        )
        edited_words = [
            word for options in edits for word in rng.choices(options, [17, 1, 1, 1])[0]
        ]
        rows.append((-i, text(base_doc[:25], edited_words, base_doc[25:])))
    actual_df = find_contamination(documents(spark, rows), benchmark_df).filter(
        "doc_id < 0"
    )
    assert np.mean([row.contaminated for row in actual_df.collect()]) > 0.95


def test_stored_tokens_match_reference_tokenizer(spark, medium_data, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_PAIR_MODEL))
    expected, start = [], 0
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    for doc_id, encoded in zip(texts, encodings):
        ids = np.array([*encoded.ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.stored_tokens(spark, medium_data).collect()) == expected


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, medium_data
):
    rows = queries.language_model_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_shard_metadata_covers_every_document(spark, medium_data, texts):
    rows = sorted(queries.document_shards(spark, medium_data).collect())
    encoded = [(doc_id, doc_text.encode()) for doc_id, doc_text in texts.items()]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in encoded
    ]
    assert [row[:4] for row in rows] == expected
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
