"""Write monitoring outputs for model serving and training."""

from pyspark.sql import DataFrame

from wheelsdown.operators.calls import get_accepted_requests, deduplicate_calls
from wheelsdown.operators.drift import WINDOW_COLUMNS, with_drift
from wheelsdown.operators.events import build_event_log
from wheelsdown.operators.logs import (
    LOG_LINE_COLUMNS,
    daily_report,
    error_summary,
    parse_log_lines,
)
from wheelsdown.operators.responses import build_alerts
from wheelsdown.operators.runs import get_latest_run_records, flatten_run_records
from wheelsdown.operators.scoring import Model
from wheelsdown.session import releasing_scratch, stage
from wheelsdown.settings import AnomalyLimits, DriftSettings
from wheelsdown.sources.event_files import EVENT_LOG
from wheelsdown.sources.outputs import Output


def write_alerts(
    calls: DataFrame,
    output: Output,
    drift_settings: DriftSettings = DriftSettings(),
    limits: AnomalyLimits = AnomalyLimits(),
) -> Output:
    """Write anomaly and drift alerts to a single ``alerts`` table."""
    requests = deduplicate_calls(
        get_accepted_requests(calls), *WINDOW_COLUMNS, "scheduled_departure"
    )
    return output.replace(
        {"alerts": build_alerts(with_drift(requests, settings=drift_settings), limits)}
    )


def write_event_log(calls: DataFrame, model: Model, output: Output) -> Output:
    """Write the event log as UTF-8 JSON Lines, readable by ``read_event_log``."""
    return output.replace({EVENT_LOG: build_event_log(calls, model)})


def parse_logs(lines: DataFrame, output: Output) -> Output:
    """Parse a log into typed ``events`` and write the remaining lines to ``other_lines``."""
    with releasing_scratch(output.spark):
        parsed_df = stage(parse_log_lines(lines), "log")
        events = parsed_df.filter("event IS NOT NULL").drop("log_text")
        other_lines = parsed_df.filter("event IS NULL").select(
            *LOG_LINE_COLUMNS, "log_text"
        )
        return output.replace({"events": events, "other_lines": other_lines})


def write_log_reports(lines: DataFrame, output: Output) -> Output:
    """Write the ``daily_report`` and ``error_summary`` tables for a log."""
    reports = {
        "daily_report": daily_report(lines),
        "error_summary": error_summary(lines),
    }
    return output.replace(reports)


def merge_run_records(records: DataFrame, output: Output) -> Output:
    """Upsert records into the ``runs`` table, keeping the highest revision of each run.

    The merge is idempotent and order-independent, so late, out-of-order and duplicate loads are safe.
    """
    incoming_df = flatten_run_records(records)
    combined_df = (
        output.read("runs").unionByName(incoming_df) if output.exists() else incoming_df
    )
    return output.replace({"runs": get_latest_run_records(combined_df)})
