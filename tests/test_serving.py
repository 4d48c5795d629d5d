"""Tests for responses, monitoring and the output files of the serving jobs."""

import json
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests import building
from tests.awkward import build_model_tables, write_tables
from tests.building import bodies, body_text, make_request, table
from tests.comparing import assert_same_rows
from wheelsdown.jobs import monitor, serve
from wheelsdown.operators import counters, logs
from wheelsdown.operators.calls import get_accepted_requests, deduplicate_calls
from wheelsdown.plans.monitoring.queries import write_event_log
from wheelsdown.sources.event_files import EVENT_LOG, open_log
from wheelsdown.sources.outputs import Output
from wheelsdown.sources.tables import read_table


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


def make_requests_df(spark, overrides):
    return table(
        spark,
        "api_requests",
        [make_request(i, **override) for i, override in enumerate(overrides)],
    )


def answers(spark, output, overrides):
    serve.answer_requests(
        make_requests_df(spark, overrides), building.model(spark), output
    )
    return sorted(output.read("responses").collect())


def read_output_lines(output, name):
    part_files = Path(urlsplit(output.current()).path, name).glob("part-*")
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def test_anomaly_bounds_are_strict(spark, output):
    cases = [
        ({"distance": 5000, "scheduled_departure": 300}, []),
        ({"scheduled_departure": 2300}, []),
        ({"scheduled_departure": 259}, ["scheduled_departure<300"]),
        (
            {"distance": 5001, "scheduled_departure": 2301},
            ["distance>5000", "scheduled_departure>2300"],
        ),
    ]
    responses = answers(spark, output, [override for override, _ in cases])
    assert [row.anomaly_reasons for row in responses] == [
        reasons for _, reasons in cases
    ]


@pytest.mark.parametrize("edge", [520, 1080])
def test_drift_is_detected_at_threshold_once_window_is_full(spark, output, edge):
    rejected = {"distance": 9000, "flight_month": 0}
    overrides = [{"distance": edge}] * 19 + [
        rejected,
        {"distance": edge},
        {"distance": 800},
    ]
    *warmup, first_full, last = answers(spark, output, overrides)
    assert {(row.drift_detected, row.distance_drift_score) for row in warmup} == {
        (False, None)
    }
    assert (
        first_full.request_id,
        first_full.drift_detected,
        first_full.distance_drift_score,
    ) == (20, True, 0.35)
    assert (last.drift_detected, last.distance_drift_score) == (
        False,
        pytest.approx(0.3325),
    )


def test_rerun_overwrites_responses_and_quarantine(spark, output):
    for _ in range(2):
        responses = answers(
            spark, output, [{}, {"airline": " qa1"}, {"distance": 0}, {"route": "/"}]
        )
    assert len(responses) == 2 and responses[0].probability == responses[1].probability
    (rejected,) = output.read("quarantine").collect()
    assert [(error.rule, error.input) for error in rejected.errors] == [
        ("greater_than", "0")
    ]


def test_accepted_requests_use_model_column_names(spark, output):
    accepted_df = serve.route_requests(
        make_requests_df(spark, [{"airline": " a "}]), output
    ).read("accepted")
    assert accepted_df.columns[1:5] == ["MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE"]
    assert accepted_df.first().AIRLINE == "A"


def test_error_responses_serialize_bounds_as_strings(spark, output):
    payloads = [body_text(), body_text(month=13, airline=5), "{"]
    serve.quarantine_rejected_bodies(
        table(spark, "request_bodies", bodies(payloads)), output
    )
    records = map(json.loads, read_output_lines(output, "replies.json"))
    responses = {record["body_id"]: record for record in records}
    assert set(responses) == {1, 2} and responses[1]["status_code"] == 422
    range_error, type_error = responses[1]["reply"]["details"]
    assert (range_error["loc"], range_error["ctx"]) == (["body", "month"], {"le": "12"})
    assert type_error["type"] == "wrong_type"
    assert responses[2]["reply"]["details"][0]["loc"] == ["body"]


def test_failed_requests_still_count_toward_anomalies(spark):
    overrides = [
        {"latency_ms": 1.5},
        {"fault": "predict_failed", "distance": 6000},
        {"fault": "model_missing"},
        {"fault": "unhandled", "distance": None},
        {"route": "/metrics"},
    ]
    row = counters.service_metrics(
        make_requests_df(spark, overrides), building.model(spark)
    ).first()
    assert [row[name] for name in counters.SERVICE_COUNTERS] == [5, 1, 1, 3, 1, 0]
    assert (row.last_latency_ms, row.distance_window_size) == (1.5, 3)


def test_each_request_logs_its_events_in_order(spark, tmp_path):
    overrides = [{"distance": 2000}] * 19 + [
        {"distance": 6000, "fault": "model_missing"},
        {"server_id": 2, "fault": "unhandled"},
        {"airline": "é"},
        {"route": "/été"},
        {"route": "/health"},
    ]
    tables = {
        "api_requests": [
            make_request(i, **override) for i, override in enumerate(overrides)
        ]
    }
    data_dir = write_tables(spark, str(tmp_path), tables | build_model_tables())
    events = sorted(write_event_log(spark, data_dir).collect())[18:]
    assert [
        (e.request_id, e.event_no, e.event, e.log_level, e.status_code) for e in events
    ] == [
        (18, 1, "prediction_success", "INFO", None),
        (19, 1, "point_anomaly_detected", "WARNING", None),
        (19, 2, "drift_detected", "WARNING", None),
        (19, 3, "http_error", "ERROR", 500),
        (20, 1, "internal_server_error", "ERROR", None),
        (21, 1, "validation_error", "WARNING", None),
        (22, 1, "http_error", "WARNING", 404),
    ]
    assert json.loads(events[2].event_json) == {
        "event": "drift_detected",
        "feature": "distance",
        "window_mean": 2200,
        "reference_mean": 800,
        "drift_score": 1.75,
        "log_level": "WARNING",
        "logged_at": "2024-12-02T00:19:00",
        "server_id": 1,
        "request_id": 19,
        "event_no": 2,
    }
    assert [e.probability is not None for e in events] == [True] + [False] * 6


def test_log_lines_are_readable_json_with_top_level_fields(spark, output):
    requests_df = make_requests_df(
        spark, [{"route": "/été\n"}, {"latency_ms": float("nan")}]
    )
    monitor.write_event_log(requests_df, building.model(spark), output)
    not_found_line, success_line = sorted(read_output_lines(output, EVENT_LOG))
    assert not_found_line.startswith(
        '{"event":"http_error","path":"/été\\n","status_code":404,'
    )
    assert json.loads(success_line)["latency_ms"] is None


def test_counters_can_be_rebuilt_from_event_log(spark, awkward_data, output):
    requests_df = read_table(spark, awkward_data, "api_requests")
    model = building.model(spark)
    lines_df = open_log(
        spark, monitor.write_event_log(requests_df, model, output).location
    )
    counter_names = ["predictions", "validation_errors", "anomalies", "drift_alerts"]
    actual_df = (
        logs.daily_report(lines_df).groupBy("server_id").agg(*map(F.sum, counter_names))
    )
    # Server 99 received only a health check, which is not logged.
    metrics_df = counters.service_metrics(requests_df, model).filter("server_id != 99")
    expected_df = metrics_df.select(
        "server_id", *[f"{name}_total" for name in counter_names]
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())
    logged_df = logs.parse_log_lines(lines_df, ["request_id"]).filter(
        "latency_ms IS NOT NULL"
    )
    stored_df = get_accepted_requests(requests_df).filter(
        "fault IS NULL AND abs(latency_ms) < 1e308"
    )
    assert_same_rows(
        *(
            deduplicate_calls(df, "latency_ms").collect()
            for df in (logged_df, stored_df)
        )
    )


def test_every_log_line_is_routed_to_events_or_other_lines(spark, awkward_data, output):
    lines_df = read_table(spark, awkward_data, "service_logs")
    monitor.parse_logs(lines_df, output)
    events_df = output.read("events").select("log_id")
    unmatched_df = lines_df.distinct().join(events_df, "log_id", "left_anti")
    assert_same_rows(output.read("other_lines").collect(), unmatched_df.collect())


def test_merge_run_records_is_order_independent_and_idempotent(
    spark, awkward_data, tmp_path
):
    records_df = read_table(spark, awkward_data, "tracked_runs")
    full_output, incremental_output = (
        Output(spark, str(tmp_path / name)) for name in "ab"
    )
    monitor.merge_run_records(records_df, full_output)
    for predicate in ("revision >= 100", "revision < 100", "revision < 100"):
        monitor.merge_run_records(records_df.filter(predicate), incremental_output)
    assert_same_rows(
        incremental_output.read("runs").collect(), full_output.read("runs").collect()
    )


def test_hourly_counters_do_not_depend_on_session_time_zone(spark):
    # 02:30 does not exist in New York on this day because of the DST transition.
    dst_gap = building.START_TIME.replace(month=3, day=10, hour=2, minute=30)
    requests_df = make_requests_df(
        spark, [{"received_at": dst_gap}, {"received_at": dst_gap.replace(hour=4)}]
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hourly_rows = sorted(counters.compute_hourly_counters(requests_df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(row.hour_start.hour, row.requests_total) for row in hourly_rows] == [
        (2, 1),
        (3, 1),
        (4, 2),
    ]


def test_hourly_counters_fill_long_gaps_without_duplicates(spark):
    timestamps = [building.START_TIME, building.START_TIME + timedelta(hours=2000)]
    hourly_df = counters.compute_hourly_counters(
        make_requests_df(spark, [{"received_at": ts} for ts in timestamps])
    )
    expected = [
        (building.START_TIME + timedelta(hours=i), 1 + i // 2000) for i in range(2001)
    ]
    assert (
        sorted(hourly_df.select("hour_start", "requests_total").collect()) == expected
    )
