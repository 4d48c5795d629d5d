"""Prepared training and test sets: Parquet between jobs, CSV for exchange with other tools."""

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.columns import (
    CATEGORICAL_FEATURES,
    PREPARED_COLUMNS,
    header_name,
    sql_type,
)
from wheelsdown.errors import DataError, MissingColumnsError
from wheelsdown.operators.csv_records import CsvFiles, is_valid_prepared_record
from wheelsdown.session import run_concurrently
from wheelsdown.sources import files
from wheelsdown.sources.outputs import Output
from wheelsdown.sources.tables import read_with_schema
from wheelsdown.sources.text_lines import read_lines

# RFC 4180 quoting with no trimming or conversion, so categorical values round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable (one task reads each file), so keep files small.
CSV_ROWS_PER_FILE = 2_000_000
# Marks CSV written by this module, where categorical values may be empty, "NA" or multiline.
LOSSLESS_MARKER = "_LOSSLESS"


def write_dataset(df: DataFrame, path: str, file_format: str | None = None) -> None:
    """Write Parquet, or CSV with only the features and label. Defaults to the path's extension."""
    if file_format == "csv" or file_format is None and _is_csv(path):
        csv_df = df.select(*PREPARED_COLUMNS).toDF(*map(header_name, PREPARED_COLUMNS))
        csv_df.write.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(
            path
        )
        files.write_text(df.sparkSession, f"{path}/{LOSSLESS_MARKER}", "")
    else:
        df.write.parquet(path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset from any path, failing on missing columns, missing values or invalid labels.

    External CSV is read by header name, in any column order and with LF or CRLF line endings.
    """
    if files.exists(spark, f"{path}/{LOSSLESS_MARKER}"):
        return _read_lossless_csv(spark, path)
    if _is_csv(path):
        csv_files = CsvFiles(read_lines(spark, path), PREPARED_COLUMNS)
        if incomplete_file := csv_files.incomplete().first():
            raise MissingColumnsError(
                f"{incomplete_file.file_name} in {path}",
                incomplete_file.missing_columns,
            )
        df = csv_files.records()
        columns = PREPARED_COLUMNS
    else:
        df = _read_parquet(spark, path)
        columns = ("row_id", *PREPARED_COLUMNS)
    if invalid_row := df.filter(~is_valid_prepared_record()).first():
        raise DataError(
            f"{path} has a record without a feature or a label of 0 or 1: {invalid_row}"
        )
    return df.select(*columns)


class PreparedSets(Output):
    """The training and test sets of one preparation run, replaced together atomically."""

    def write(
        self,
        train_df: DataFrame,
        test_df: DataFrame,
        file_format: str,
        **extra_tables: DataFrame,
    ) -> None:
        if file_format not in ("csv", "parquet"):
            raise ValueError(f"file_format must be csv or parquet, got {file_format!r}")
        tables = {
            f"train.{file_format}": train_df,
            f"test.{file_format}": test_df,
            **extra_tables,
        }
        with self.new_version() as folder:
            run_concurrently(
                self.spark,
                lambda name: write_dataset(tables[name], f"{folder}/{name}"),
                tables,
            )

    def path(self, split: str) -> str:
        matches = files.glob_paths(
            self.spark, f"{self.current()}/{split}.{{csv,parquet}}"
        )
        if not matches:
            raise FileNotFoundError(f"There is no {split} set in {self.location}")
        return matches[0]

    def load(self, split: str) -> DataFrame:
        path = self.path(split)
        return (
            _read_lossless_csv(self.spark, path)
            if _is_csv(path)
            else _read_parquet(self.spark, path)
        )

    def missing_columns(self, split: str) -> list[str]:
        """Return the required columns that are missing from the stored files."""
        path, reader = self.path(split), self.spark.read
        stored_df = (
            reader.csv(path, header=True) if _is_csv(path) else reader.parquet(path)
        )
        stored_columns = set(map(header_name, stored_df.columns))
        return sorted(set(map(header_name, PREPARED_COLUMNS)) - stored_columns)


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return read_with_schema(spark, path, "train_flights", optional=["row_id"])


def _read_lossless_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(
        f"{header_name(name)} {sql_type(name)}" for name in PREPARED_COLUMNS
    )
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # The reader parses empty strings as null. Prepared data has no nulls, so convert them back.
    return (
        reader.csv(path, schema)
        .toDF(*PREPARED_COLUMNS)
        .fillna("", list(CATEGORICAL_FEATURES))
    )
