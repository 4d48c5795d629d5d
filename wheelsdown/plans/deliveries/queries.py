"""Read, validate, prepare and export CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wheelsdown.columns import PREPARED_COLUMNS, RAW_COLUMNS, SPLITS
from wheelsdown.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    metric_columns,
)
from wheelsdown.jobs.prepare import prepare_splits
from wheelsdown.operators import csv_records
from wheelsdown.operators.csv_records import CsvFiles
from wheelsdown.session import make_scratch_path
from wheelsdown.sources.outputs import create_scratch_output
from wheelsdown.sources.prepared import PreparedSets
from wheelsdown.sources.raw_flights import FlightCsvSource
from wheelsdown.sources.registry import ModelRegistry
from wheelsdown.sources.tables import read_train_test_sets, read_table


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, well-formed records from raw files with valid headers; quarantine the rest."""
    raw = _open_raw_csv_source(spark, data_dir).read()
    create_scratch_output(spark, "raw-rejects").replace(raw.rejects)
    return raw.flights


def prepare_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CSV training and test sets from the raw files; return each flight with its split."""
    datasets = PreparedSets(spark, make_scratch_path(spark, "sets"))
    return prepare_splits(
        _open_raw_csv_source(spark, data_dir), datasets, file_format="csv"
    )


def profile_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values per raw file and required column."""
    return csv_records.profile_fields(_open_raw_csv_source(spark, data_dir).files)


def check_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw file's header contains the twelve required columns."""
    return csv_records.validate_file_headers(
        _read_raw_lines(spark, data_dir), RAW_COLUMNS
    )


def check_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each batch has non-empty train and test files with the ten required columns."""
    return csv_records.validate_batches(read_table(spark, data_dir, "csv_lines"))


def evaluate_processed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the serving model on each prepared batch's test file, skipping invalid records."""
    model = ModelRegistry.from_tables(spark, data_dir).serving()
    lines = csv_records.filter_batch_lines(read_table(spark, data_dir, "csv_lines"))
    files = CsvFiles(
        lines.filter(col("file_name").endswith("/test.csv")), PREPARED_COLUMNS
    )
    valid_records = files.records().filter(csv_records.is_valid_prepared_record())
    counts = model.score(valid_records).groupBy("file_name").agg(*confusion_counts())
    return (
        files.headers.filter("complete")
        .join(counts, "file_name", "left")
        .fillna(0, list(CONFUSION_COLUMNS))
        .withColumn("test_rows", expr(" + ".join(CONFUSION_COLUMNS)))
        .withColumn("skipped_rows", expr("record_count - test_rows"))
        .select(
            csv_records.extract_batch_name(),
            "skipped_rows",
            "test_rows",
            *CONFUSION_COLUMNS
        )
        .withColumns(metric_columns())
    )


def export_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and test sets as CSV and read them back."""
    datasets = PreparedSets(spark, make_scratch_path(spark, "export"))
    datasets.write(*read_train_test_sets(spark, data_dir), "csv")
    train, test = (
        datasets.load(split).select(lit(split).alias("split"), "*") for split in SPLITS
    )
    return train.union(test)


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines").filter(
        col("file_name").startswith("raw/")
    )


def _open_raw_csv_source(spark: SparkSession, data_dir: str) -> FlightCsvSource:
    return FlightCsvSource(data_dir, lambda: _read_raw_lines(spark, data_dir))
