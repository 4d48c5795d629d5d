"""Read the Parquet tables in a data folder with explicit schemas."""

import logging
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.columns import (
    FEATURES,
    PREPARED_COLUMNS,
    RAW_COLUMNS,
    TERM_SCHEMA,
    build_schema_ddl,
)
from wheelsdown.errors import MissingColumnsError
from wheelsdown.sources import files

logger = logging.getLogger(__name__)

# By default, a file stream silently skips files that are a week older than the newest it has seen.
ANY_FILE_AGE = {"maxFileAge": "3650000d"}
MAX_INSPECTED_FILES = 64

SCHEMAS = {
    "flights": f"row_id bigint, flight_year int, {build_schema_ddl(RAW_COLUMNS)}",
    "train_flights": f"row_id bigint, {build_schema_ddl(PREPARED_COLUMNS)}",
    "test_flights": f"row_id bigint, {build_schema_ddl(PREPARED_COLUMNS)}",
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "api_requests": (
        "request_id bigint, received_at timestamp_ntz, stored_at timestamp_ntz, "
        f"server_id bigint, route string, {build_schema_ddl(FEATURES)}, fault string, latency_ms double"
    ),
    "request_bodies": "body_id bigint, received_at timestamp_ntz, body_text string",
    "service_logs": "log_id bigint, logged_at timestamp_ntz, server_id bigint, log_text string",
    "stored_models": "model_id bigint, stage string, saved_at timestamp_ntz",
    "model_terms": f"model_id bigint, {TERM_SCHEMA}",
    "tracked_runs": (
        "run_id bigint, revision bigint, recorded_at timestamp_ntz, stored_at timestamp_ntz, "
        "experiment string, run_name string, run_status string, "
        "max_iter int, c_value double, class_weight string, "
        "scores struct<accuracy: double, precision: double, recall: double, f1: double>"
    ),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_with_schema(spark, get_table_path(data_dir, table_name), table_name)


def read_train_test_sets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets."""
    return read_table(spark, data_dir, "train_flights"), read_table(
        spark, data_dir, "test_flights"
    )


def read_with_schema(
    spark: SparkSession, path: str, table_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read Parquet with the schema of ``table_name``, requiring all columns not in ``optional``.

    Spark would fill a missing column with nulls, so the footers of up to ``MAX_INSPECTED_FILES``
    files, sampled evenly across the table, are validated first.
    """
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    input_files = df._jdf.inputFiles()
    for index in {
        len(input_files) * step // MAX_INSPECTED_FILES
        for step in range(MAX_INSPECTED_FILES)
    }:
        stored_columns = (
            _read_footer_columns(spark, input_files[index])
            if input_files
            else df.columns
        )
        if missing := set(df.columns).difference(stored_columns, optional):
            raise MissingColumnsError(input_files[index], list(missing))
    return df


def read_stream_with_schema(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files of any age from ``folder`` with the schema of ``table_name``.

    Existing files are checked for missing columns, and hidden files are logged in a warning.
    """
    read_with_schema(spark, folder, table_name)
    if files.exists(spark, folder) and (
        hidden := files.list_hidden_entries(spark, folder)
    ):
        logger.warning(
            "%d hidden files in %s are not read: %s", len(hidden), folder, hidden[:10]
        )
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**ANY_FILE_AGE, **rate_limit)
        .parquet(folder)
    )


def _read_footer_columns(spark: SparkSession, uri: str) -> list[str]:
    """Read column names directly from the Parquet footer to avoid launching a Spark job."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    fs, path = files.resolve_hadoop_path(spark, unquote(uri))
    footer = reader.readFooter(fs.getConf(), path)
    schema = footer.getFileMetaData().getSchema()
    return [
        schema.getFieldName(index).lower() for index in range(schema.getFieldCount())
    ]
