"""Batch inference jobs. Each overwrites its output, so reruns do not create duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wheelsdown.columns import FEATURES, header_name
from wheelsdown.operators.calls import (
    validate_requests,
    deduplicate_calls,
    get_rejected_requests,
)
from wheelsdown.operators.drift import with_drift
from wheelsdown.operators.responses import (
    HTTP_OK,
    SCORED_COLUMNS,
    HTTP_UNPROCESSABLE_ENTITY,
    build_error_responses,
    responses,
)
from wheelsdown.operators.scoring import Model
from wheelsdown.operators.validation import validate_bodies, get_rejected_bodies
from wheelsdown.session import releasing_scratch, stage, materialise_to_parquet
from wheelsdown.settings import AnomalyLimits, DriftSettings
from wheelsdown.sources.outputs import Output, write_tables


def route_requests(calls: DataFrame, output: Output) -> Output:
    """Write valid requests to ``accepted`` and invalid ones to ``quarantine``.

    Accepted requests are cleaned, deduplicated and given the model's column names.
    """
    validated_df = validate_requests(calls)
    model_columns = [col(feature).alias(header_name(feature)) for feature in FEATURES]
    return output.replace(
        {
            "accepted": deduplicate_calls(
                validated_df.filter("accepted"), *model_columns
            ),
            "quarantine": get_rejected_requests(validated_df),
        }
    )


def answer_requests(
    calls: DataFrame,
    model: Model,
    output: Output,
    drift_settings: DriftSettings = DriftSettings(),
    limits: AnomalyLimits = AnomalyLimits(),
) -> Output:
    """Write ``responses`` for valid requests and send invalid ones to ``quarantine`` unscored."""
    validated_df = validate_requests(calls)
    scored_df = model.score(validated_df.filter("accepted"))
    requests = deduplicate_calls(scored_df, "server_id", "received_at", *SCORED_COLUMNS)
    responses_df = responses(
        with_drift(requests, settings=drift_settings), model, ["request_id"], limits
    )
    return output.replace(
        {"responses": responses_df, "quarantine": get_rejected_requests(validated_df)}
    )


def answer_bodies(
    bodies: DataFrame,
    model: Model,
    output: Output,
    drift_settings: DriftSettings = DriftSettings(),
    limits: AnomalyLimits = AnomalyLimits(),
) -> Output:
    """Write ``responses.json`` for all raw request bodies and send rejected ones to ``quarantine``.

    The bodies were posted to a single process, so they share one drift window.
    """
    status_code = expr(f"if(accepted, {HTTP_OK}, {HTTP_UNPROCESSABLE_ENTITY})")
    order_columns = ("received_at", "body_id")
    with releasing_scratch(output.spark):
        # Stage the parsed bodies because parsing is expensive and three outputs depend on it.
        validated_df = stage(
            validate_bodies(bodies).withColumn("status_code", status_code), "bodies"
        )
        scored_df = model.score(validated_df.filter("accepted"))
        scored_df = scored_df.select(*order_columns, "status_code", *SCORED_COLUMNS)
        drift_df = with_drift(scored_df, [], order_columns, drift_settings)
        rejected_df = validated_df.filter("NOT accepted").select(
            "body_id", "status_code"
        )
        success_df = responses(drift_df, model, rejected_df.columns, limits)
        responses_df = success_df.unionByName(rejected_df, allowMissingColumns=True)
        return output.replace(
            {
                "responses.json": responses_df,
                "quarantine": get_rejected_bodies(validated_df),
            }
        )


def quarantine_rejected_bodies(bodies: DataFrame, output: Output) -> Output:
    """Write each rejected body to ``quarantine``, and its error reply to ``replies.json``."""
    with output.new_version() as folder:
        rejected_df = materialise_to_parquet(
            get_rejected_bodies(validate_bodies(bodies)), f"{folder}/quarantine"
        )
        write_tables(folder, {"replies.json": build_error_responses(rejected_df)})
    return output


def score_flights(flights: DataFrame, model: Model, output: Output) -> Output:
    """Write ``predictions`` for every flight with no missing features, regardless of its outcome."""
    scored_df = model.score(flights.dropna(subset=list(FEATURES)))
    columns = [
        "row_id",
        model.id_column(),
        "probability",
        "prediction",
        "unknown_codes",
    ]
    return output.replace({"predictions": scored_df.select(*columns)})
