"""Evaluate saved models on the service's production requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, max_by, min_by, when, xxhash64

from wheelsdown.columns import FEATURES, LABEL
from wheelsdown.functions.expressions import with_columns_evaluated_once
from wheelsdown.functions.metrics import confusion_counts, metric_columns
from wheelsdown.operators.calls import (
    get_accepted_requests,
    call_date,
    deduplicate_calls,
)
from wheelsdown.operators.dataset import label_flights
from wheelsdown.operators.encoding import unpivot_categories
from wheelsdown.operators.lookup import join_lookup, estimate_size_bytes
from wheelsdown.operators.scoring import Model, score_by_key
from wheelsdown.session import checkpoint


def unseen_codes(calls: DataFrame, model: Model) -> DataFrame:
    """Summarise the categories in valid requests for which the model has no term."""
    join_keys = ["feature", "category"]
    request_categories = unpivot_categories(
        get_accepted_requests(calls), "request_id", "received_at"
    )
    unseen = join_lookup(
        request_categories,
        model.terms.select(*join_keys),
        join_keys,
        model.size_bytes,
        "left_anti",
    )
    return (
        deduplicate_calls(unseen, *join_keys, "received_at")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("request_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def compute_daily_disagreement(
    calls: DataFrame, serving_model: Model, candidate_model: Model
) -> DataFrame:
    """Compare the candidate model's predictions with the serving model's, per day."""
    baseline_scores = serving_model.score(
        get_accepted_requests(calls)
    ).withColumnsRenamed(
        {"probability": "old_probability", "prediction": "old_prediction"}
    )
    score_diffs = deduplicate_calls(
        candidate_model.score(baseline_scores),
        call_date(),
        expr("prediction - old_prediction AS change"),
        expr("abs(probability - old_probability) AS gap"),
    )
    return score_diffs.groupBy("call_date").agg(
        count("*").alias("request_count"),
        expr("count_if(change > 0) AS newly_delayed"),
        expr("count_if(change < 0) AS newly_on_time"),
        avg("gap").alias("mean_gap"),
        F.max("gap").alias("max_gap"),
    )


def compute_daily_accuracy(
    calls: DataFrame, flights: DataFrame, model: Model
) -> DataFrame:
    """Evaluate the model's predictions for requests against actual flight outcomes, per day.

    Both sides are aggregated before the join to avoid skew from frequently requested flights:
    flights to the latest record per feature combination, and requests to daily counts.
    """
    # Put a hash first so the sort-merge join compares one number instead of nine columns.
    join_keys = ["_digest", *FEATURES]
    feature_hash = xxhash64(*FEATURES).alias("_digest")
    outcomes = (
        label_flights(flights, ["row_id"])
        .groupBy(feature_hash, *FEATURES)
        .agg(max_by(LABEL, "row_id").alias(LABEL))
    )
    request_counts = (
        deduplicate_calls(get_accepted_requests(calls), call_date(), *FEATURES)
        .groupBy(feature_hash, *FEATURES, "call_date")
        .agg(count("*").alias("requests"))
    )
    # Force a sort-merge join: estimating from compressed files, Spark might broadcast all flights.
    joined = model.score(request_counts).join(outcomes.hint("merge"), join_keys, "left")
    daily_counts = joined.groupBy("call_date").agg(
        F.sum("requests").alias("request_count"),
        expr(f"sum(if({LABEL} IS NULL, 0, requests)) AS matched_count"),
        *confusion_counts("requests"),
    )
    return daily_counts.withColumns(metric_columns())


def replay_with_loaded_models(
    calls: DataFrame, catalog: DataFrame, terms: DataFrame
) -> DataFrame:
    """Score each valid request with the model its server had in memory.

    A server loads the active model on the first valid request for which one exists, and never
    reloads. ``outdated`` flags requests received while a different model was active.
    """
    accepted = _with_active_model(get_accepted_requests(calls), catalog)
    loaded_models = checkpoint(
        accepted.filter("in_force IS NOT NULL")
        .groupBy("server_id")
        .agg(min_by("in_force", "received_at").alias("loaded"))
    )
    requests = deduplicate_calls(accepted, "server_id", "in_force", *FEATURES)
    # Once set, in_force never reverts to null, so non-null means the server has loaded a model.
    has_model = col("in_force").isNotNull()
    assigned = join_lookup(
        requests, loaded_models, ["server_id"], estimate_size_bytes(loaded_models)
    ).withColumn("model_id", when(has_model, col("loaded")))
    return score_by_key(assigned, terms, "model_id").select(
        "request_id",
        "server_id",
        "model_id",
        when(has_model, col("probability")).alias("probability"),
        expr("model_id != in_force AS outdated"),
    )


def _with_active_model(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``in_force``, the ID of the active model as of ``received_at``.

    The active model is the latest published model, falling back to the latest candidate.
    """
    models = catalog.filter("stage IN ('published', 'candidate')")
    model_list = models.selectExpr(
        "collect_list(struct(stage = 'published', model_id, saved_at))"
    )
    active_model_id = expr(
        "array_max(filter(_models, model -> model.saved_at <= received_at)).model_id"
    )
    with_models = requests.withColumn("_models", model_list.scalar())
    return with_columns_evaluated_once(with_models, {"in_force": active_model_id}).drop(
        "_models"
    )
