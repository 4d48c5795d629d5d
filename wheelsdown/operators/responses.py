"""Build client responses and monitoring alerts for prediction requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from wheelsdown.functions.monitors import anomaly_reasons
from wheelsdown.operators.scoring import Model
from wheelsdown.operators.validation import format_error_details
from wheelsdown.settings import AnomalyLimits

HTTP_OK = 200
HTTP_UNPROCESSABLE_ENTITY = 422

# Columns a response requires from a scored request, in addition to its drift window.
SCORED_COLUMNS = ("distance", "scheduled_departure", "probability", "prediction")


def responses(
    requests: DataFrame,
    model: Model,
    passthrough_columns: Sequence[str],
    limits: AnomalyLimits = AnomalyLimits(),
) -> DataFrame:
    """Build a response for each request. Requests must already have score and drift columns."""
    return requests.withColumn("anomaly_reasons", anomaly_reasons(limits)).select(
        *passthrough_columns,
        expr("prediction = 1 AS arrival_delayed"),
        col("prediction").alias("delay_risk"),
        "probability",
        model.id_column(),
        expr("size(anomaly_reasons) > 0 AS anomaly_detected"),
        "anomaly_reasons",
        "drift_detected",
        col("drift_score").alias("distance_drift_score"),
    )


def build_alerts(
    requests: DataFrame, limits: AnomalyLimits = AnomalyLimits()
) -> DataFrame:
    """Build one alert per anomalous request and one per request received during detected drift."""
    flagged = requests.withColumn("found", anomaly_reasons(limits))
    candidates = flagged.filter("size(found) > 0 OR drift_detected").selectExpr(
        "request_id",
        """stack(2,
               size(found) > 0, 'point_anomaly_detected', server_id, received_at,
                   found, NULL, NULL,
               drift_detected, 'drift_detected', server_id, received_at,
                   NULL, window_mean, drift_score
           ) AS (raised, alert, server_id, received_at, reasons, window_mean, drift_score)""",
    )
    return candidates.filter("raised").drop("raised")


def build_error_responses(rejected: DataFrame) -> DataFrame:
    """Build the ``status_code`` and ``reply`` for each rejected request body from its ``errors``."""
    response_body = struct(
        lit("validation_error").alias("error"),
        lit("The request breaks the rules listed in details.").alias("message"),
        format_error_details().alias("details"),
    )
    status_code = lit(HTTP_UNPROCESSABLE_ENTITY).alias("status_code")
    return rejected.select("body_id", status_code, response_body.alias("reply"))
