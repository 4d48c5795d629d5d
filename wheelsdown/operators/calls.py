"""Validation and deduplication of the scoring service's call log, which may contain duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from wheelsdown.columns import FEATURES
from wheelsdown.operators.validation import with_errors, with_validation_result

PREDICT_ROUTE = "/predict"
METRICS_ROUTE = "/metrics"
# Routes exposed by the service; any other route returns a 404.
KNOWN_ROUTES = (
    PREDICT_ROUTE,
    METRICS_ROUTE,
    "/",
    "/health",
    "/docs",
    "/redoc",
    "/openapi.json",
)

CALL_ORDER = ("received_at", "request_id")


def call_date() -> Column:
    return col("received_at").cast("date").alias("call_date")


def is_prediction_request() -> Column:
    return col("route") == PREDICT_ROUTE


def validate_requests(calls: DataFrame) -> DataFrame:
    """Filter to prediction requests and add their validation results."""
    return with_validation_result(calls.filter(is_prediction_request()))


def get_accepted_requests(calls: DataFrame) -> DataFrame:
    """Return valid prediction requests with normalized codes."""
    return validate_requests(calls).filter("accepted")


def deduplicate_calls(calls: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per ``request_id``, keeping only the ID and the given columns.

    Rows sharing an ID are exact duplicates, so a hash aggregation can drop them map-side before the
    shuffle. Row-level expressions are evaluated first so only the projected columns are shuffled.
    """
    return calls.select("request_id", *columns).distinct()


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return deduplicated rejected requests for quarantine, with raw values and ``errors``."""
    rejected = validated.filter("NOT accepted")
    return with_errors(
        deduplicate_calls(rejected, "server_id", "received_at", *FEATURES)
    )


def count_daily_validation_results(calls: DataFrame) -> DataFrame:
    """Count accepted requests and rejections by validation stage, per day and server."""
    requests = deduplicate_calls(
        validate_requests(calls), call_date(), "server_id", "rejection"
    )
    rejection = col("rejection")
    return requests.groupBy("call_date", "server_id").agg(
        count("*").alias("call_count"),
        count_if(rejection == "field").alias("rejected_field"),
        count_if(rejection == "same_airports").alias("rejected_same_airports"),
        count_if(rejection == "day_not_in_month").alias("rejected_calendar"),
        count_if(rejection.isNull()).alias("accepted"),
        (count(rejection) / count("*")).alias("rejection_rate"),
    )
