"""Test that each pipeline stage filters the documents it targets and preserves the rest."""

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    random_words,
    text,
    with_conflicting_columns,
)
from wheelsdown.llm.pieces import decode_pieces
from wheelsdown.llm.queries import PIECE_MODEL, tokenizer_file
from wheelsdown.session import create_local_dataframe, materialise_to_parquet
from wheelsdown.sources import files

BENCHMARK_ITEM = random_words(50, 30)


def write_data_dir(spark, data_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_local_dataframe(
        spark, [(0, text(BENCHMARK_ITEM))], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_documents(spark, tmp_path):
    passage = random_words(60, 55)
    clean_rows = [(None, text(random_words(0, 90))), (1, text(random_words(1, 200)))]
    rows = clean_rows + [
        clean_rows[1],
        (2, clean_rows[1][1]),
        (3, text(mutate_words(random_words(1, 200), 1, 2))),
    ]
    rows += [
        (4, text(passage, random_words(4, 70))),
        (5, text(passage, random_words(5, 70))),
        (6, text(passage)),
    ]
    rows += [
        (7, text(random_words(7, 70), mutate_words(BENCHMARK_ITEM, 1, 4))),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    data_dir = write_data_dir(spark, tmp_path, rows)
    docs = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    doc_ids_by_stage = []
    for name, stage in filter_stages:
        docs = materialise_to_parquet(
            stage(spark, docs, data_dir), f"{data_dir}/{name}"
        )
        assert docs.dtypes == source_df.dtypes
        output_rows = docs.collect()
        assert all(
            row.n_chars == len(row.text) and row.n_words == "n_words"
            for row in output_rows
        )
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in output_rows))
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6, 7],
        [0, 1, 4, 5, 6, 7],
        [0, 1, 4, 5, 7],
        [0, 1, 4, 5],
    ]
    decoded_df = decode_pieces(
        encode(spark, docs, data_dir), tokenizer_file(PIECE_MODEL)
    )
    assert dict(decoded_df.collect()) == dict(clean_rows) | {
        i: text(random_words(i, 70)) for i in (4, 5)
    }


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_tables(
    spark, tmp_path, own_shared_folder
):
    def list_tables():
        entries = files.glob_paths(spark, f"{own_shared_folder}/*")
        return {path for path in entries if not path.endswith(".zip")}

    data_dir = write_data_dir(spark, tmp_path, [])
    tables_before = list_tables()
    assert corpus_pipeline.run(spark, data_dir).collect() == []
    assert len(list_tables() - tables_before) == 1
