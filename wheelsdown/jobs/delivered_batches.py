"""Train on prepared CSV batches from upstream tools and export the results to the given paths."""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, regexp_extract

from wheelsdown.columns import PREPARED_COLUMNS, SPLITS
from wheelsdown.jobs.evaluate import evaluate, read_report
from wheelsdown.jobs.train import train_candidate
from wheelsdown.operators import csv_records
from wheelsdown.operators.csv_records import CsvFiles
from wheelsdown.session import run_concurrently, releasing_scratch, stage
from wheelsdown.settings import FitSettings
from wheelsdown.sources import files
from wheelsdown.sources.prepared import write_dataset
from wheelsdown.sources.text_lines import hidden_files, read_lines
from wheelsdown.sources.workspace import METRICS_FILE, Workspace

logger = logging.getLogger(__name__)

# A split is either a single file or a directory of files, each with its own header.
_SPLIT_FILE_PATTERN = r"\A([^/]+)/(train|test)\.csv(?:/.+)?\z"


@dataclass(frozen=True)
class Deliverables:
    """Output locations, none of which may already exist.

    The datasets are written as directories of CSV files. ``model`` is a directory that any job can
    use as its model source. ``metrics`` and ``report`` are single files.
    """

    train_set: str
    test_set: str
    model: str
    metrics: str
    report: str


def train_from_batches(
    landing_dir: str,
    paths: Deliverables,
    workspace: Workspace,
    settings: FitSettings = FitSettings(),
) -> Row:
    """Train one model on all ``BATCH/train.csv`` in ``landing_dir`` and evaluate on ``test.csv``.

    A batch is accepted if both splits exist, have all required columns and are non-empty. The
    candidate and its run record are saved to the workspace, and excluded input is listed in its
    ``rejects`` tables: ``failed_batches``, ``skipped_records`` and ``hidden_files``. Nothing is
    exported unless training succeeds.
    """
    spark = workspace.spark
    files.require_paths_absent(spark, *astuple(paths))
    with releasing_scratch(spark):
        train_df, test_df = _load_combined_splits(landing_dir, workspace)
        run = train_candidate(
            train_df, test_df, workspace, settings, run_name="delivered-batches"
        )
        registry = workspace.registry()
        result = evaluate(test_df, registry.load(run.saved.model_id), workspace.report)
        datasets = (train_df, paths.train_set), (test_df, paths.test_set)
        run_concurrently(
            spark, lambda df_and_path: write_dataset(*df_and_path, "csv"), datasets
        )
    registry.export(run.saved.model_id, paths.model)
    metrics = files.read_text(spark, f"{run.saved.folder}/{METRICS_FILE}")
    files.write_text(spark, paths.metrics, metrics)
    files.write_text(spark, paths.report, read_report(workspace.report))
    return result


def _load_combined_splits(landing_dir: str, workspace: Workspace) -> list[DataFrame]:
    lines = read_lines(workspace.spark, landing_dir).filter(
        col("file_name").rlike(_SPLIT_FILE_PATTERN)
    )
    csv_files = CsvFiles(lines, PREPARED_COLUMNS)
    batch, split = (
        regexp_extract("file_name", _SPLIT_FILE_PATTERN, group) for group in (1, 2)
    )
    path_columns = {"batch": batch, "split": split}
    checks = stage(
        csv_records.validate_split_headers(csv_files.headers.withColumns(path_columns)),
        "checks",
    )
    valid_batches = checks.filter("batch_passed").select("batch")
    records = stage(
        csv_files.records()
        .withColumns(path_columns)
        .join(valid_batches, "batch", "semi"),
        "records",
    )
    rejects = {
        "failed_batches": checks.filter("NOT batch_passed").drop("batch_passed"),
        "skipped_records": records.filter(~csv_records.is_valid_prepared_record()),
        "hidden_files": hidden_files(workspace.spark, landing_dir),
    }
    folder = workspace.rejects.replace(rejects).current()
    for table, rejected_df in rejects.items():
        if not rejected_df.isEmpty():
            logger.warning("Not everything was taken: see %s/%s", folder, table)
    valid_df = records.filter(csv_records.is_valid_prepared_record())
    return [
        valid_df.filter(col("split") == name).select(*PREPARED_COLUMNS)
        for name in SPLITS
    ]
