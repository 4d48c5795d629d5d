"""Reconstruct the counters and gauges of each server process from its call log."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lead, try_divide, when

from wheelsdown.functions.expressions import hour_start
from wheelsdown.functions.monitors import drift_score, is_anomalous
from wheelsdown.operators.calls import (
    CALL_ORDER,
    METRICS_ROUTE,
    is_prediction_request,
    validate_requests,
    deduplicate_calls,
)
from wheelsdown.operators.drift import WINDOW_COLUMNS, with_drift
from wheelsdown.operators.ordering import RANGE_POSITION_COLUMN, with_running_totals
from wheelsdown.operators.scoring import Model
from wheelsdown.operators.validation import with_validation_result
from wheelsdown.settings import AnomalyLimits, DriftSettings

SUCCESS_CONDITION = "valid AND fault IS NULL"
FAILURE_CONDITION = "valid AND fault IS NOT NULL"

# Per-call increment for each counter. Anomalies and drift are recorded before inference, so they
# count even if scoring fails. A failed prediction is counted twice: once when it occurs and again
# when it is converted to an error response.
INCREMENTS = {
    "requests_total": "1",
    "predictions_total": f"int({SUCCESS_CONDITION})",
    "validation_errors_total": "int(invalid)",
    "failed_requests": f"int({FAILURE_CONDITION})",
    "internal_errors_total": f"if({FAILURE_CONDITION}, if(fault = 'predict_failed', 2, 1), 0)",
    "anomalies_total": "int(anomalous)",
    "drift_alerts_total": "int(valid AND drift_detected)",
}
SERVICE_COUNTERS = tuple(name for name in INCREMENTS if name.endswith("_total"))

# Gauge name -> (source column, update condition, initial value).
GAUGES = {
    "last_prediction_probability": ("probability", SUCCESS_CONDITION, "NULL"),
    "last_latency_ms": ("latency_ms", SUCCESS_CONDITION, "NULL"),
    "distance_window_size": ("window_size", "valid", "0"),
    "distance_window_mean": ("window_mean", "valid", "NULL"),
    "distance_drift_score": ("drift_score", "valid", "NULL"),
    "drift_detected": ("drift_detected", "valid", "false"),
}

LATE_ARRIVAL_THRESHOLD = "INTERVAL 10 MINUTES"

_OUTCOME_COLUMNS = ("valid", "invalid", "anomalous", "fault")


@dataclass(frozen=True)
class IncrementalAggregation:
    """An order-independent aggregation by ``key`` that a stream can update incrementally.

    ``parts`` maps each call to a partial aggregate. ``folds`` holds the per-column functions that
    merge partial aggregates or their totals. ``shown`` converts the totals to the final metrics.
    """

    key: str
    parts: Callable[[DataFrame], DataFrame]
    folds: Mapping[str, Callable[[str], Column]]
    shown: Callable[[DataFrame], DataFrame]

    def fold(self, partials: DataFrame, *extra_aggs: Column) -> DataFrame:
        aggs = [agg_func(name).alias(name) for name, agg_func in self.folds.items()]
        return partials.groupBy(self.key).agg(*aggs, *extra_aggs)

    def of_table(self, calls: DataFrame) -> DataFrame:
        return self.shown(self.fold(self.parts(calls).distinct()))


def with_outcome(
    calls: DataFrame, limits: AnomalyLimits = AnomalyLimits()
) -> DataFrame:
    """Add ``valid``, ``invalid`` and ``anomalous`` flags, all false for non-prediction routes."""
    is_valid = is_prediction_request() & col("accepted")
    return with_validation_result(calls).withColumns(
        {
            "valid": is_valid,
            "invalid": is_prediction_request() & ~is_valid,
            "anomalous": is_valid & is_anomalous(limits),
        }
    )


def service_metrics(
    calls: DataFrame, model: Model, drift: DriftSettings = DriftSettings()
) -> DataFrame:
    """Compute the counter totals and latest gauge values for each server."""
    gauges = [
        expr(
            f"nvl(max_by({column}, if({condition}, {RANGE_POSITION_COLUMN}, NULL)), {default}) AS {name}"
        )
        for name, (column, condition, default) in GAUGES.items()
    ]
    calls_with_drift = _deduplicate_and_add_drift(
        model.score(with_outcome(calls)), drift, "probability", "latency_ms"
    )
    return calls_with_drift.groupBy("server_id").agg(*_sums(SERVICE_COUNTERS), *gauges)


def metrics_readings(
    calls: DataFrame, model: Model, drift: DriftSettings = DriftSettings()
) -> DataFrame:
    """Reconstruct the server metrics returned to each metrics call, counting the call itself."""
    scored = model.score(with_outcome(calls)).withColumn(
        "reads", col("route") == METRICS_ROUTE
    )
    increments = {f"_adds_{name}": expr(INCREMENTS[name]) for name in SERVICE_COUNTERS}
    gauge_updates = {
        f"_sets_{name}": expr(
            f"if({condition}, struct({RANGE_POSITION_COLUMN}, {column} AS value), NULL)"
        )
        for name, (column, condition, _) in GAUGES.items()
    }
    metric_updates = _deduplicate_and_add_drift(
        scored, drift, "probability", "latency_ms", "reads"
    ).select(
        "server_id",
        *CALL_ORDER,
        "reads",
        *[update.alias(name) for name, update in (increments | gauge_updates).items()],
    )
    totals = dict(zip(SERVICE_COUNTERS, increments))
    latest = dict(zip(GAUGES, gauge_updates))
    running = with_running_totals(
        metric_updates, ["server_id"], CALL_ORDER, totals, latest
    )
    return running.filter("reads").selectExpr(
        "request_id",
        "server_id",
        "received_at",
        *SERVICE_COUNTERS,
        *[
            f"nvl({name}.value, {default}) AS {name}"
            for name, (*_, default) in GAUGES.items()
        ],
    )


def compute_hourly_counters(
    calls: DataFrame, drift: DriftSettings = DriftSettings()
) -> DataFrame:
    """Compute each server's end-of-hour counters for every hour from its first call to its last.

    Calls are pre-aggregated, so the window processes one row per hour regardless of call volume.
    """
    hours = (
        _deduplicate_and_add_drift(with_outcome(calls), drift)
        .groupBy("server_id", hour_start("received_at").alias("busy_hour"))
        .agg(*_sums(SERVICE_COUNTERS))
    )
    window = Window.partitionBy("server_id").orderBy("busy_hour")
    totals = {name: F.sum(name).over(window) for name in SERVICE_COUNTERS}
    running = hours.withColumns({**totals, "next_hour": lead("busy_hour").over(window)})
    last_hour = expr("nvl(next_hour - INTERVAL 1 HOUR, busy_hour)")
    # An outlier timestamp can leave a gap of centuries, so chunk gaps to forward-fill in parallel.
    chunk_starts = expr("sequence(busy_hour, last_hour, INTERVAL 1000 HOURS)")
    chunks = running.withColumn("last_hour", last_hour).withColumn(
        "start", explode(chunk_starts)
    )
    hours = expr(
        "sequence(start, least(start + INTERVAL 999 HOURS, last_hour), INTERVAL 1 HOUR)"
    )
    repartitioned = chunks.repartition(
        calls.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.select(
        "server_id", explode(hours).alias("hour_start"), *totals
    )


def build_counter_aggregation() -> IncrementalAggregation:
    """Build a per-server aggregation of non-drift counters and the last success's latency."""
    counter_names = [name for name in INCREMENTS if name != "drift_alerts_total"]

    def compute_partials(calls: DataFrame) -> DataFrame:
        return with_outcome(calls).selectExpr(
            *CALL_ORDER,
            "server_id",
            *[f"bigint({INCREMENTS[name]}) AS {name}" for name in counter_names],
            f"if({SUCCESS_CONDITION}, struct({', '.join(CALL_ORDER)}, latency_ms), NULL) AS last_success",
        )

    def finalize(totals: DataFrame) -> DataFrame:
        return totals.selectExpr(
            "server_id", *counter_names, "last_success.latency_ms AS last_latency_ms"
        )

    return IncrementalAggregation(
        "server_id",
        compute_partials,
        dict.fromkeys(counter_names, F.sum) | {"last_success": F.max},
        finalize,
    )


def build_hourly_traffic_aggregation(
    drift: DriftSettings = DriftSettings(),
) -> IncrementalAggregation:
    """Build an aggregation of requests, late arrivals and distance drift by ``received_at`` hour."""
    increments = {
        "call_count": "1",
        "late_count": f"stored_at > received_at + {LATE_ARRIVAL_THRESHOLD}",
        "valid_count": "accepted",
        "distance_sum": "if(accepted, distance, NULL)",
    }

    def compute_partials(calls: DataFrame) -> DataFrame:
        increment_columns = [
            expr(f"bigint({sql}) AS {name}") for name, sql in increments.items()
        ]
        hour = hour_start("received_at").alias("hour_start")
        return validate_requests(calls).select(*CALL_ORDER, hour, *increment_columns)

    def finalize(totals: DataFrame) -> DataFrame:
        mean = try_divide("distance_sum", "valid_count")
        has_min_samples = col("valid_count") >= drift.window_size
        return totals.select(
            "hour_start",
            *increments,
            mean.alias("mean_distance"),
            when(has_min_samples, drift_score(mean, drift.expected_distance)).alias(
                "drift_score"
            ),
        ).drop("distance_sum")

    return IncrementalAggregation(
        "hour_start", compute_partials, dict.fromkeys(increments, F.sum), finalize
    )


def _deduplicate_and_add_drift(
    calls: DataFrame, drift: DriftSettings, *extra_columns: str
) -> DataFrame:
    """Deduplicate calls and add drift columns.

    Calls with ``valid = false`` get a separate partition key, so they do not affect the drift
    windows of valid calls. This is cheaper than reading and validating them again to count them.
    """
    deduplicated = deduplicate_calls(
        calls, *WINDOW_COLUMNS, *_OUTCOME_COLUMNS, *extra_columns
    )
    return with_drift(deduplicated, ["server_id", "valid"], settings=drift)


def _sums(counter_names: Iterable[str]) -> list[Column]:
    return [expr(f"sum({INCREMENTS[name]}) AS {name}") for name in counter_names]
