"""Ingest and label raw CSV files from a landing folder, processing each file exactly once.

Files must appear atomically, for example by being renamed into the folder.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or
from pyspark.sql.streaming import StreamingQuery

from wheelsdown.columns import LABEL
from wheelsdown.operators.dataset import label_flights
from wheelsdown.session import create_local_dataframe, materialise_to_parquet
from wheelsdown.sources import files
from wheelsdown.sources.outputs import Output, write_tables
from wheelsdown.sources.raw_flights import FlightCsvSource
from wheelsdown.sources.tables import ANY_FILE_AGE
from wheelsdown.sources.text_lines import (
    list_empty_files,
    hidden_files,
    read_lines,
    get_relative_name,
)
from wheelsdown.streaming.batches import start

logger = logging.getLogger(__name__)


def ingest_raw_files(
    landing_dir: str,
    output: Output,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to the ``labelled``, ``files``, ``incomplete_files`` and ``malformed_records`` tables.

    The stream contains only the paths of new files. Each batch reads them with ``FlightCsvSource``,
    so a large file can be split across tasks and each file is parsed using its own header.

    Spark's file source skips zero-byte files, so each batch finds new ones separately and
    quarantines them. The source also skips hidden files. These may be partially written and are
    never read, but new ones are recorded at startup and on each batch; see
    ``read_recorded_hidden_files(output)``.
    """
    spark = output.spark
    root = files.get_folder_path(spark, landing_dir)

    def ingest_batch(
        batch: DataFrame, batch_dir: str, previous_dir: str | None
    ) -> None:
        file_names = [get_relative_name(uri, root) for (uri,) in batch.collect()]
        empty_files = materialise_to_parquet(
            list_empty_files(spark, landing_dir), f"{batch_dir}/empty_so_far"
        )
        if previous_dir:
            known_empty_files = spark.read.schema(empty_files.schema).parquet(
                f"{previous_dir}/empty_so_far"
            )
            empty_files = empty_files.join(known_empty_files, "file_name", "left_anti")
        placeholder_lines = empty_files.selectExpr(
            "file_name", "1L AS line_no", "string(NULL) AS line_text"
        )
        source = FlightCsvSource(
            landing_dir,
            lambda: read_lines(spark, landing_dir, file_names).union(placeholder_lines),
        )
        raw = source.read()
        file_stats = source.files.headers.select(
            "file_name", "complete", "record_count"
        )
        labelled = label_flights(raw.flights, raw.key)
        write_tables(
            batch_dir, {"labelled": labelled, "files": file_stats, **raw.rejects}
        )
        _record_hidden_files(landing_dir, output)

    _record_hidden_files(landing_dir, output)
    file_paths = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch, **ANY_FILE_AGE
        )
        .load(landing_dir)
        .select("_metadata.file_path")
    )
    return start(file_paths, output, ingest_batch, interval)


def read_recorded_hidden_files(output: Output) -> DataFrame:
    """Return the ``file_name`` of each hidden file or folder recorded during ingestion."""
    hidden_output = _get_hidden_files_output(output)
    if hidden_output.exists():
        return hidden_output.read("hidden_files")
    return create_local_dataframe(output.spark, [], "file_name string")


def summarise_ingestion(output: Output) -> DataFrame:
    """Return each file's acceptance status and record counts, computed from the output tables."""
    count_columns = [
        "record_count",
        "malformed_count",
        "appended_count",
        "delayed_count",
    ]
    # SQL expressions for what a row of each table contributes to ``accepted`` and the four counts.
    exprs_by_table = {
        "files": ["complete", "if(complete, record_count, 0)", "0", "0", "0"],
        "malformed_records": ["true", "0", "1", "0", "0"],
        "labelled": ["true", "0", "0", "1", LABEL],
    }
    contributions = read_recorded_hidden_files(output).selectExpr(
        "file_name", "false AS accepted", *[f"0L AS {name}" for name in count_columns]
    )
    if output.exists():
        for table, exprs in exprs_by_table.items():
            contributions = contributions.union(
                output.read_all(table).selectExpr("file_name", *exprs)
            )
    return contributions.groupBy("file_name").agg(
        bool_or("accepted").alias("accepted"),
        *[F.sum(name).alias(name) for name in count_columns],
    )


def _get_hidden_files_output(output: Output) -> Output:
    return Output(output.spark, f"{output.location}/hidden/record")


def _record_hidden_files(landing_dir: str, output: Output) -> None:
    if not files.list_hidden_entries(output.spark, landing_dir):
        return
    known_files = read_recorded_hidden_files(output)
    new_files = hidden_files(output.spark, landing_dir).subtract(known_files)
    if example := new_files.first():
        logger.warning(
            "Hidden files in %s are not ingested, such as %s",
            landing_dir,
            example.file_name,
        )
        _get_hidden_files_output(output).replace(
            {"hidden_files": known_files.union(new_files)}
        )
