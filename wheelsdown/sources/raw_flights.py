"""Raw flight sources for the training jobs: a Parquet table or a set of CSV files."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelsdown.columns import RAW_COLUMNS, header_name, sql_type
from wheelsdown.errors import MissingColumnsError
from wheelsdown.operators.csv_records import CsvFiles, malformed_records
from wheelsdown.operators.dataset import get_earliest_flights
from wheelsdown.session import stage
from wheelsdown.sources.text_lines import hidden_files, read_lines


@dataclass(frozen=True)
class RawReadResult:
    """Typed flight records, their key columns, and tables of rejected input."""

    flights: DataFrame
    key: tuple[str, ...]
    rejects: dict[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class FlightTableSource:
    """A lazily loaded table with ``row_id`` and the raw columns."""

    name: str
    load: Callable[[], DataFrame]

    @cached_property
    def rows(self) -> DataFrame:
        return self.load()

    def row_count(self) -> int:
        return self.rows.count()

    def require_columns(self) -> None:
        if missing := set(RAW_COLUMNS) - set(self.rows.columns):
            raise MissingColumnsError(self.name, list(map(header_name, missing)))

    def read(self, sample_size: int | None = None) -> RawReadResult:
        self.require_columns()
        cast_exprs = [f"{sql_type(name)}({name}) AS {name}" for name in RAW_COLUMNS]
        flights_df = self.rows.selectExpr("bigint(row_id) AS row_id", *cast_exprs)
        return RawReadResult(get_earliest_flights(flights_df, sample_size), ("row_id",))


@dataclass(frozen=True)
class FlightCsvSource:
    """Raw CSV files, lazily loaded as a DataFrame of lines.

    ``hidden`` lists the hidden files that Spark skips, so they can be reported as rejects.
    """

    name: str
    load: Callable[[], DataFrame]
    hidden: Callable[[], DataFrame] | None = None

    @cached_property
    def files(self) -> CsvFiles:
        return CsvFiles(self.load(), RAW_COLUMNS)

    def row_count(self) -> int:
        return self.files.headers.agg(F.sum("record_count")).first()[0] or 0

    def require_columns(self) -> None:
        """Raise ``MissingColumnsError`` for the first file that lacks a required column."""
        incomplete_df = self.files.incomplete()
        if first_file := incomplete_df.orderBy("file_name").first():
            description = f"{first_file.file_name} (incomplete files in {self.name}: {incomplete_df.count()})"
            raise MissingColumnsError(description, first_file.missing_columns)

    def read(self, sample_size: int | None = None) -> RawReadResult:
        key_columns = ("file_name", "line_no")
        records_df = stage(self.files.records(sample_size), "records")
        rejects = {
            "incomplete_files": self.files.incomplete(),
            "malformed_records": malformed_records(records_df),
        }
        if self.hidden:
            rejects["hidden_files"] = self.hidden()
        return RawReadResult(
            records_df.filter("NOT malformed").select(*key_columns, *RAW_COLUMNS),
            key_columns,
            rejects,
        )


RawFlightSource = FlightTableSource | FlightCsvSource


def open_raw_source(spark: SparkSession, location: str) -> RawFlightSource:
    """Open a ``.parquet`` location as a table, and any other as a CSV file or folder."""
    if location.rstrip("/").endswith(".parquet"):
        return FlightTableSource(location, lambda: spark.read.parquet(location))
    return FlightCsvSource(
        location,
        lambda: read_lines(spark, location),
        lambda: hidden_files(spark, location),
    )
