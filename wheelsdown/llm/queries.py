"""Queries that run each operator with production settings, as functions of ``(spark, data_dir)``.

The data directory contains the ``documents``, ``pages`` and ``benchmark`` Parquet tables. Queries
write their files to a new directory under ``spark.checkpoint.dir``. Tokenizer files are loaded from
the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2

from wheelsdown.llm import columns, quality, sharding, token_store, url_rules, warc
from wheelsdown.llm.decontamination import find_contamination
from wheelsdown.llm.language_model import fit_language_model
from wheelsdown.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from wheelsdown.llm.pieces import encode_pieces
from wheelsdown.llm.substrings import remove_duplicate_substrings
from wheelsdown.llm.tasks import materialize
from wheelsdown.session import make_scratch_path, create_local_dataframe
from wheelsdown.sources.tables import get_table_path

NUM_SHARDS = 16
EOS_TOKEN_ID = 2
BYTE_PAIR_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def tokenizer_file(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    output_dir = make_scratch_path(spark, "archive")
    warc.write_archive(read_corpus(spark, data_dir, "pages"), output_dir)
    records = warc.read_archive(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    similarity = SimilaritySettings(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_corpus(spark, data_dir), similarity)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark)


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with 10% BPE-dropout and report whether it decodes losslessly."""
    return encode_pieces(read_corpus(spark, data_dir), tokenizer_file(PIECE_MODEL))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask, and base and current policy results."""
    docs = read_corpus(spark, data_dir)
    metrics = quality.write_quality_metrics(docs, make_scratch_path(spark, "ledger"))
    return quality.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, read it back and return each document's offset, length and checksum."""
    output_dir = make_scratch_path(spark, "tokens")
    docs = read_corpus(spark, data_dir)
    token_store.write_tokens(
        docs, output_dir, tokenizer_file(BYTE_PAIR_MODEL), EOS_TOKEN_ID
    )
    tokens = token_store.read_tokens(spark, output_dir, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings and return word counts and a hash of the remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    kept_sha256 = sha2(array_join(columns.words(columns.text()), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed and the matching rule. Hosts are matched as written."""
    urls = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    rules = create_local_dataframe(spark, URL_RULES, url_rules.RULE_SCHEMA)
    return url_rules.apply_url_rules(urls, rules, bare_hosts=False).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained with 1/7 of the corpus held out."""
    docs = read_corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return fit_language_model(docs, held_out).score(docs, held_out)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    text_bytes = columns.text().cast("binary")
    metadata = read_corpus(spark, data_dir).select(
        columns.doc_id(),
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.with_shard(metadata, "doc_id", NUM_SHARDS)
    sharded = materialize(
        sharding.with_shard(sharded, "doc_id", NUM_SHARDS + 1, "grown_shard"), "shards"
    )
    numbered = sharding.with_slot(sharded, ["doc_id", "size", "text_crc32"])
    return numbered.select(*metadata.columns, "shard", "slot", "grown_shard")
