"""Evaluate a saved model on a test set and write the report."""

from pyspark.sql import DataFrame, Row

from wheelsdown.operators.evaluation import (
    QUALITY_SCHEMA,
    class_report,
    quality,
    format_report_lines,
)
from wheelsdown.operators.scoring import Model
from wheelsdown.session import create_local_dataframe
from wheelsdown.sources import files
from wheelsdown.sources.outputs import Output
from wheelsdown.sources.workspace import REPORT_FILE


def evaluate(test_df: DataFrame, model: Model, report: Output) -> Row:
    """Overwrite the text report and return the counts and metrics. The test set is read once."""
    result = quality(model.score(test_df)).first()
    class_metrics = class_report(
        create_local_dataframe(report.spark, [result], QUALITY_SCHEMA)
    ).collect()
    text = "".join(f"{line}\n" for line in format_report_lines(result, class_metrics))
    with report.new_version() as folder:
        files.write_text(report.spark, f"{folder}/{REPORT_FILE}", text)
    return result


def read_report(report: Output) -> str:
    return files.read_text(report.spark, f"{report.current()}/{REPORT_FILE}")
