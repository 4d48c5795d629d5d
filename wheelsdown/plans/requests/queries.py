"""Validate typed requests and raw JSON bodies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at

from wheelsdown.columns import FEATURES
from wheelsdown.jobs import serve
from wheelsdown.operators.calls import (
    count_daily_validation_results,
    validate_requests,
    get_rejected_requests,
)
from wheelsdown.operators.validation import explode_errors, parse_bodies
from wheelsdown.sources.outputs import create_scratch_output
from wheelsdown.sources.tables import read_table


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw body into nine typed fields and list any that are missing or mistyped."""
    return parse_bodies(read_table(spark, data_dir, "request_bodies")).select(
        "body_id", "readable", *FEATURES, "absent_fields", "mistyped_fields"
    )


def rejection_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON response for each rejected body; return its errors and the violated bounds."""
    bodies = read_table(spark, data_dir, "request_bodies")
    output = serve.quarantine_rejected_bodies(
        bodies, create_scratch_output(spark, "replies")
    )
    return explode_errors(output.read("quarantine"), "body_id").select(
        "body_id",
        "error_no",
        element_at("location", -1).alias("field"),
        "error_type",
        "bound",
    )


def validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's errors: at most one per field, with cross-field rules checked last."""
    rejected = get_rejected_requests(
        validate_requests(read_table(spark, data_dir, "api_requests"))
    )
    return explode_errors(rejected, "request_id").select(
        "request_id", "error_no", "field", "rule"
    )


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route requests to the accepted or quarantine table; return the union of both."""
    calls = read_table(spark, data_dir, "api_requests")
    output = serve.route_requests(calls, create_scratch_output(spark, "routed"))
    accepted = output.read("accepted").toDF("request_id", *FEATURES)
    return accepted.selectExpr("request_id", "true AS accepted", *FEATURES).union(
        output.read("quarantine").selectExpr("request_id", "false", *FEATURES)
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted requests and failures at each validation stage, per day and server."""
    return count_daily_validation_results(read_table(spark, data_dir, "api_requests"))
