"""Reconstruct service activity using only the logs."""

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.jobs.monitor import parse_logs
from wheelsdown.operators import logs
from wheelsdown.sources.outputs import create_scratch_output
from wheelsdown.sources.tables import read_table


def parse_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write log events to a typed table and all other lines separately; return the events."""
    lines = read_table(spark, data_dir, "service_logs")
    return parse_logs(lines, create_scratch_output(spark, "parsed-log")).read("events")


def daily_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise predictions, rejections, failures, alerts and latency per day and server."""
    return logs.daily_report(read_table(spark, data_dir, "service_logs"))


def logged_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged validation errors by field and type to find the most common client errors."""
    return logs.error_summary(read_table(spark, data_dir, "service_logs"))
