"""Derive anomalies, drift, counters and events from recorded API calls."""

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wheelsdown.functions.monitors import anomaly_reasons, is_anomalous
from wheelsdown.jobs import monitor
from wheelsdown.operators import counters, drift, episodes
from wheelsdown.operators.calls import (
    get_accepted_requests,
    call_date,
    deduplicate_calls,
)
from wheelsdown.operators.encoding import Scaler
from wheelsdown.operators.profiles import estimate_latency_quantiles
from wheelsdown.sources.event_files import read_event_log
from wheelsdown.sources.outputs import create_scratch_output
from wheelsdown.sources.registry import ModelRegistry
from wheelsdown.sources.tables import read_table

DRIFT_COLUMNS = ("window_mean", "drift_score", "drift_detected")


def point_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid requests with an unusually long distance or a night-time departure."""
    anomalous = get_accepted_requests(
        _read_calls(spark, data_dir).filter(is_anomalous())
    )
    requests = deduplicate_calls(
        anomalous, "received_at", "distance", "scheduled_departure"
    )
    return requests.withColumn("anomaly_reasons", anomaly_reasons())


def distance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance drift over a single sliding window of valid requests across all servers."""
    requests = deduplicate_calls(
        get_accepted_requests(_read_calls(spark, data_dir)), "received_at", "distance"
    )
    drift_scores = drift.with_drift(requests, keys=[], position="sequence_no")
    return drift_scores.select("request_id", "sequence_no", *DRIFT_COLUMNS)


def distance_drift_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance drift over a sliding window of valid requests per server."""
    drift_scores = drift.with_drift(_read_drift_inputs(spark, data_dir))
    return drift_scores.select("request_id", "server_id", "window_size", *DRIFT_COLUMNS)


def drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's periods of continuous drift, with their start, end and peak."""
    return episodes.drift_episodes(_read_drift_inputs(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's outages (consecutive valid requests with no prediction) and causes."""
    accepted = get_accepted_requests(_read_calls(spark, data_dir))
    return episodes.outage_episodes(
        deduplicate_calls(accepted, "server_id", "received_at", "fault")
    )


def drift_setting_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how often the drift detector fires with different window sizes and thresholds."""
    return drift.backtest_settings(
        _read_drift_inputs(spark, data_dir),
        window_sizes=(20, 100, 500),
        threshold_percents=(20, 35, 50),
    )


def daily_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric feature's daily mean with its training mean."""
    requests = deduplicate_calls(
        get_accepted_requests(_read_calls(spark, data_dir)),
        call_date(),
        *NUMERIC_FEATURES
    )
    scaler = Scaler.learn(read_table(spark, data_dir, "train_flights"))
    return drift.daily_feature_drift(requests, scaler)


def daily_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily distribution of airlines and airports with the training distribution."""
    requests = deduplicate_calls(
        get_accepted_requests(_read_calls(spark, data_dir)),
        call_date(),
        *CATEGORICAL_FEATURES
    )
    return drift.daily_code_drift(
        requests, read_table(spark, data_dir, "train_flights")
    )


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the anomaly and drift alerts."""
    output = monitor.write_alerts(
        _read_calls(spark, data_dir), create_scratch_output(spark, "alerts")
    )
    return output.read("alerts")


def service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve monitoring metrics for each server process."""
    model = ModelRegistry.from_tables(spark, data_dir).serving()
    return counters.service_metrics(_read_calls(spark, data_dir), model)


def metrics_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve monitoring metrics as of each call to the metrics endpoint."""
    model = ModelRegistry.from_tables(spark, data_dir).serving()
    return counters.metrics_readings(_read_calls(spark, data_dir), model)


def counter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative counters per server and hour."""
    return counters.compute_hourly_counters(_read_calls(spark, data_dir))


def write_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events for all calls as JSON Lines and read them back."""
    model = ModelRegistry.from_tables(spark, data_dir).serving()
    output = create_scratch_output(spark, "events")
    monitor.write_event_log(_read_calls(spark, data_dir), model, output)
    events = read_event_log(
        output, "event string", "status_code int", "probability double"
    )
    return events.withColumnRenamed("log_text", "event_json").select(
        "request_id",
        "event_no",
        "event",
        "log_level",
        "status_code",
        "probability",
        "event_json",
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency of successful predictions."""
    return estimate_latency_quantiles(_read_calls(spark, data_dir))


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def _read_drift_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_calls(
        get_accepted_requests(_read_calls(spark, data_dir)), *drift.WINDOW_COLUMNS
    )
