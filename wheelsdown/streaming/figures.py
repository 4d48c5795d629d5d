"""Streaming service and model metrics, each maintained in the ``current`` table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wheelsdown.operators.calls import get_accepted_requests, deduplicate_calls
from wheelsdown.operators.counters import (
    build_hourly_traffic_aggregation,
    build_counter_aggregation,
)
from wheelsdown.operators.dataset import MONTH, label_flights
from wheelsdown.operators.drift import (
    WINDOW_COLUMNS,
    build_current_windows,
    get_latest_requests,
)
from wheelsdown.operators.evaluation import quality
from wheelsdown.operators.scoring import Model
from wheelsdown.session import materialise_to_parquet
from wheelsdown.settings import DriftSettings
from wheelsdown.sources.outputs import Output
from wheelsdown.streaming.batches import (
    CURRENT_TABLE,
    start_upsert_stream,
    start_aggregation_stream,
    start,
)


def start_counters_stream(
    calls: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts requests, predictions, errors and anomalies per server."""
    return start_aggregation_stream(
        calls, build_counter_aggregation(), output, interval
    )


def start_hourly_traffic_stream(
    calls: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Aggregate hourly traffic and distance drift. Hours never close, so late calls update them."""
    return start_aggregation_stream(
        calls, build_hourly_traffic_aggregation(), output, interval
    )


def start_model_quality_stream(
    flights: DataFrame, model: Model, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Upsert model quality metrics per flight month, regardless of how late outcomes arrive."""
    scored = model.score(label_flights(flights, ["flight_year"]))
    return start_upsert_stream(
        quality(scored, *MONTH, rows="flight_count"), MONTH, output, interval
    )


def start_drift_windows_stream(
    calls: DataFrame,
    output: Output,
    settings: DriftSettings = DriftSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each server's current drift window, tolerating out-of-order and duplicate calls.

    The only state is the requests in the windows. Each batch is merged with that state and the
    latest requests are kept, which orders late arrivals correctly. A duplicate is either
    deduplicated against its original or is too old to enter the window.
    """

    def update_windows(
        batch: DataFrame, batch_dir: str, previous_dir: str | None
    ) -> None:
        if previous_dir:
            reader = batch.sparkSession.read.schema(batch.schema)
            batch = batch.union(reader.parquet(f"{previous_dir}/requests"))
        latest = get_latest_requests(
            deduplicate_calls(batch, *WINDOW_COLUMNS), settings.window_size
        )
        windows = build_current_windows(
            materialise_to_parquet(latest, f"{batch_dir}/requests"), settings
        )
        windows.write.parquet(f"{batch_dir}/{CURRENT_TABLE}")

    requests = get_accepted_requests(calls).select("request_id", *WINDOW_COLUMNS)
    return start(requests, output, update_windows, interval)
