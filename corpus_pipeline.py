"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. All stages except the last preserve the input schema. See the underlying operator for how a
stage handles nulls, duplicate rows and extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from wheelsdown.llm.columns import unpack_row, pack_row
from wheelsdown.llm.decontamination import drop_contaminated
from wheelsdown.llm.near_duplicates import drop_near_duplicates
from wheelsdown.llm.pieces import encode_pieces
from wheelsdown.llm.quality import filter_documents
from wheelsdown.llm.queries import PIECE_MODEL, read_corpus, tokenizer_file
from wheelsdown.llm.substrings import remove_duplicate_substrings
from wheelsdown.llm.tasks import save, materialize
from wheelsdown.session import (
    releasing_scratch,
    make_scratch_path,
    create_session_builder,
)
from wheelsdown.sources.files import require_paths_absent


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return filter_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all duplicate substrings of at least 35 words and drop documents that become empty.

    If present, ``n_chars`` is recomputed for the modified texts.
    """
    packed_row = pack_row().withField("text", lit("")).alias("row")
    deduped_df = remove_duplicate_substrings(docs.select("doc_id", "text", packed_row))
    is_modified = col("n_removed") > 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(is_modified, n_chars).otherwise(col("row.n_chars"))
    return unpack_row(
        deduped_df.filter(~is_modified | (col("n_removed") < col("n_words"))), **updates
    )


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE dropout and check that it round-trips."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Only the final result is retained. It is written to ``output``, which must not exist yet and
    defaults to a new path in the shared folder.
    """
    output = output or make_scratch_path(spark, "corpus")
    require_paths_absent(spark, output)
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with releasing_scratch(spark):
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return save(final_stage(spark, docs, sf_dir), output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(
        create_session_builder("corpus pipeline").getOrCreate(),
        arguments.data_dir,
        arguments.output,
    )
