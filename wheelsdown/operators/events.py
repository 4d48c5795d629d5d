"""Build structured log events for calls to the service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, expr

from wheelsdown.functions.monitors import anomaly_reasons
from wheelsdown.operators.calls import (
    KNOWN_ROUTES,
    PREDICT_ROUTE,
    validate_requests,
    deduplicate_calls,
    get_rejected_requests,
)
from wheelsdown.operators.drift import with_drift
from wheelsdown.operators.responses import SCORED_COLUMNS
from wheelsdown.operators.scoring import Model
from wheelsdown.operators.validation import format_error_details
from wheelsdown.settings import AnomalyLimits, DriftSettings

# Columns needed to log a scored request, in addition to the call and drift columns.
LOGGED_COLUMNS = (*SCORED_COLUMNS, "fault", "latency_ms")

_CALL_COLUMNS = ("server_id", "received_at")


def build_event_log(
    calls: DataFrame,
    model: Model,
    drift_settings: DriftSettings = DriftSettings(),
    limits: AnomalyLimits = AnomalyLimits(),
) -> DataFrame:
    """Build the event log for ``calls``, with one ``log_text`` row per event.

    Each value is a JSON object with ``event``, the event-specific fields, ``log_level``,
    ``logged_at``, ``server_id``, ``request_id`` and ``event_no`` (the sequence number per call).
    """
    validated = validate_requests(calls)
    scored = deduplicate_calls(
        model.score(validated.filter("accepted")), *_CALL_COLUMNS, *LOGGED_COLUMNS
    )
    prediction_events = build_prediction_events(
        with_drift(scored, settings=drift_settings), drift_settings, limits
    )
    return (
        build_unknown_route_events(calls)
        .union(build_rejection_events(get_rejected_requests(validated)))
        .union(prediction_events)
    )


def build_unknown_route_events(calls: DataFrame) -> DataFrame:
    """Build 404 error events for calls to unknown routes."""
    unknown_route_calls = deduplicate_calls(
        calls.filter(~col("route").isin(*KNOWN_ROUTES)), *_CALL_COLUMNS, "route"
    )
    return _explode_log_lines(
        unknown_route_calls,
        _build_event_sql("http_error", "WARNING", path="route", status_code="404"),
    )


def build_rejection_events(rejected: DataFrame) -> DataFrame:
    """Build validation error events from rejected requests with an ``errors`` column."""
    event_sql = _build_event_sql(
        "validation_error", "WARNING", path=f"'{PREDICT_ROUTE}'", errors="details"
    )
    return _explode_log_lines(
        rejected.withColumn("details", format_error_details()), event_sql
    )


def build_prediction_events(
    scored: DataFrame, drift_settings: DriftSettings, limits: AnomalyLimits
) -> DataFrame:
    """Build events for valid requests that already have score and drift columns."""
    path = f"'{PREDICT_ROUTE}'"
    anomaly_sql = _build_event_sql(
        "point_anomaly_detected", "WARNING", reasons="reasons"
    )
    drift_sql = _build_event_sql(
        "drift_detected",
        "WARNING",
        event_no="1 + int(size(reasons) > 0)",
        feature="'distance'",
        window_mean="window_mean",
        reference_mean=f"double({drift_settings.expected_distance})",
        drift_score="drift_score",
    )
    last_event_no = "1 + int(size(reasons) > 0) + int(drift_detected)"
    success_sql = _build_event_sql(
        "prediction_success",
        "INFO",
        event_no=last_event_no,
        prediction="prediction",
        probability="probability",
        # JSON cannot represent NaN or infinity as numbers.
        latency_ms="if(abs(latency_ms) < double('inf'), latency_ms, NULL)",
        anomaly_detected="size(reasons) > 0",
        drift_detected="drift_detected",
    )
    internal_error_sql = _build_event_sql(
        "internal_server_error",
        "ERROR",
        event_no=last_event_no,
        path=path,
        error="fault",
    )
    http_error_sql = _build_event_sql(
        "http_error", "ERROR", event_no=last_event_no, path=path, status_code="500"
    )
    events_sql = f"""concat(
        if(size(reasons) > 0, {anomaly_sql}, array()),
        if(drift_detected, {drift_sql}, array()),
        CASE WHEN fault IS NULL THEN {success_sql}
             WHEN fault = 'unhandled' THEN {internal_error_sql} ELSE {http_error_sql} END)"""
    return _explode_log_lines(
        scored.withColumn("reasons", anomaly_reasons(limits)), events_sql
    )


def _build_event_sql(name: str, level: str, event_no: str = "1", **fields: str) -> str:
    """Build SQL for an array of one JSON log line; ``fields`` maps names to SQL expressions."""
    entry = {"event": f"'{name}'", **fields, "log_level": f"'{level}'"}
    entry |= {
        "logged_at": "replace(string(received_at), ' ', 'T')",
        "server_id": "server_id",
    }
    entry |= {"request_id": "request_id", "event_no": event_no}
    struct_args = ", ".join(f"'{key}', {value}" for key, value in entry.items())
    return (
        f"array(to_json(named_struct({struct_args}), map('ignoreNullFields', 'false')))"
    )


def _explode_log_lines(calls: DataFrame, events_sql: str) -> DataFrame:
    return calls.select(explode_outer(expr(events_sql)).alias("log_text"))
