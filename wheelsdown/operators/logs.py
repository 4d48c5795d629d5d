"""Parse the service log, which mixes JSON events with access log lines and stack traces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, posexplode, when

from wheelsdown.functions.expressions import with_columns_evaluated_once
from wheelsdown.functions.json_fields import (
    json_int,
    json_list,
    json_number,
    json_string,
    json_strings,
    with_json_object,
)

EVENTS = (
    "prediction_success",
    "validation_error",
    "http_error",
    "internal_server_error",
    "point_anomaly_detected",
    "drift_detected",
)

# Parser for each event field. Values of an unexpected JSON type become null.
FIELD_PARSERS = {
    "path": json_string,
    "status_code": json_int,
    "prediction": json_int,
    "probability": json_number,
    "latency_ms": json_number,
    "window_mean": json_number,
    "drift_score": json_number,
    "reasons": json_strings,
    "errors": json_list,
}
LOG_LINE_COLUMNS = ("log_id", "logged_at", "server_id")


def with_event(
    lines: DataFrame, fields: Sequence[str] = tuple(FIELD_PARSERS)
) -> DataFrame:
    """Add ``event`` (null unless the line is a known event) and parse only the given ``fields``."""
    parsed = with_json_object(lines, "log_text", ["event", *fields], "_entry")
    event_name = expr(json_string("_entry.event"))
    typed_fields = {
        field: expr(FIELD_PARSERS[field](f"_entry.{field}")) for field in fields
    }
    with_fields = with_columns_evaluated_once(
        parsed, {"event": event_name, **typed_fields}
    ).drop("_entry")
    return with_fields.withColumn(
        "event", when(col("event").isin(*EVENTS), col("event"))
    )


def parse_log_lines(
    lines: DataFrame, passthrough_columns: Sequence[str] = LOG_LINE_COLUMNS
) -> DataFrame:
    """Parse and deduplicate log lines, retaining ``log_text`` only for non-event lines."""
    scalar_fields = [field for field in FIELD_PARSERS if field != "errors"]
    return (
        with_event(lines)
        .selectExpr(
            *passthrough_columns,
            "event",
            *scalar_fields,
            "array_size(errors) AS error_count",
            "if(event IS NULL, log_text, NULL) AS log_text",
        )
        .distinct()
    )


def daily_report(lines: DataFrame) -> DataFrame:
    """Summarise predictions, errors, alerts and latency per day and server."""
    fields = ["status_code", "prediction", "probability", "latency_ms"]
    is_success = "event = 'prediction_success'"
    count_conditions = {
        "predictions": is_success,
        "predicted_delayed": f"{is_success} AND prediction = 1",
        "validation_errors": "event = 'validation_error'",
        "server_errors": (
            "event = 'internal_server_error' OR event = 'http_error' AND status_code >= 500"
        ),
        "client_errors": "event = 'http_error' AND (status_code >= 500) IS NOT TRUE",
        "anomalies": "event = 'point_anomaly_detected'",
        "drift_alerts": "event = 'drift_detected'",
        "other_lines": "event IS NULL",
    }
    deduplicated = (
        with_event(lines, fields).select(*LOG_LINE_COLUMNS, "event", *fields).distinct()
    )
    return deduplicated.groupBy(expr("date(logged_at) AS log_date"), "server_id").agg(
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ],
        expr(f"avg(if({is_success}, probability, NULL)) AS mean_probability"),
        expr(f"max(if({is_success}, latency_ms, NULL)) AS max_latency_ms"),
    )


def error_summary(lines: DataFrame) -> DataFrame:
    """Summarise logged validation errors by field and error type."""
    field = json_string(
        f"get({json_list("try_variant_get(error, '$.loc', 'variant')")}, 1)"
    )
    error_type = json_string("try_variant_get(error, '$.type', 'variant')")
    # Prefilter to avoid parsing every line. The event name may contain Unicode escapes.
    candidates = lines.filter(
        r"contains(log_text, 'validation_error') OR contains(log_text, r'\u')"
    )
    errors = (
        with_event(candidates, ["errors"])
        .filter("event = 'validation_error'")
        .select(*LOG_LINE_COLUMNS, posexplode("errors").alias("error_no", "error"))
        .filter("startswith(schema_of_variant(error), 'OBJECT')")
        .selectExpr(
            *LOG_LINE_COLUMNS,
            "error_no",
            f"nvl({field}, 'body') AS field",
            f"{error_type} AS error_type",
        )
    )
    errors_per_event = errors.groupBy("field", "error_type", *LOG_LINE_COLUMNS).agg(
        count_distinct("error_no").alias("error_count")
    )
    return errors_per_event.groupBy("field", "error_type").agg(
        F.sum("error_count").alias("error_count"),
        count("*").alias("event_count"),
        count_distinct("server_id").alias("server_count"),
        F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"),
    )
