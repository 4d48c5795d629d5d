"""Test queries on small synthetic tables against hand-calculated expected values."""

import json
from datetime import timedelta
from math import log

import pytest

from tests.building import (
    RAW_HEADER,
    START_TIME,
    make_request,
    csv_lines,
    make_flight,
    make_log_lines,
    make_raw_line,
    table,
)
from tests.comparing import assert_same_rows
from wheelsdown.columns import FEATURES
from wheelsdown.plans import all_queries
from wheelsdown.sources.tables import get_table_path

DAY_1 = START_TIME.date()
DAY_2 = START_TIME.date() + timedelta(days=1)
SET_HEADER = RAW_HEADER.replace("ARRIVAL_DELAY", "ARRIVAL_DELAYED")


def at_minute(minute):
    return START_TIME + timedelta(minutes=minute)


def make_term(model_id, feature, category, weight):
    columns = "model_id", "feature", "category", "weight", "center", "spread"
    return dict(zip(columns, (model_id, feature, category, weight, 0.0, 1.0)))


def run(run_id, revision, status, f1=None, class_weight="none"):
    record = {
        "run_id": run_id,
        "revision": revision,
        "run_status": status,
        "scores": {"f1": f1},
    }
    return record | {"max_iter": 10, "c_value": 1.0, "class_weight": class_weight}


def rejection(*errors):
    error_details = [
        {"type": error_type, "loc": location} for error_type, *location in errors
    ]
    return json.dumps({"event": "validation_error", "errors": error_details})


TABLES = {
    # Model 2 serves from minute 2. It predicts 3/4 for QA1, 1/4 for QB2 and 1/2 for other airlines.
    "stored_models": [
        {"model_id": 1, "stage": "candidate", "saved_at": at_minute(0)},
        {"model_id": 2, "stage": "published", "saved_at": at_minute(2)},
        {"model_id": 3, "stage": "candidate", "saved_at": at_minute(3)},
    ],
    "model_terms": [
        make_term(1, "intercept", "", -log(4)),
        make_term(2, "airline", "QA1", log(3)),
        make_term(2, "airline", "QB2", -log(3)),
        make_term(2, "origin_airport", "AAA", 0.0),
        make_term(2, "destination_airport", "BBB", 0.0),
        make_term(3, "intercept", "", log(4)),
    ],
    "flights": [
        make_flight(1),
        make_flight(2, arrival_delay=30.0),
        make_flight(3, airline="QB2", arrival_delay=16.0),
        make_flight(4, airline="QB2", distance=6000),
        make_flight(5, airline="QB2", origin_airport="aaa"),
        *[make_flight(row_id, scheduled_arrival=2400) for row_id in range(6, 11)],
        make_flight(11, cancelled=1, diverted=1),
        make_flight(12, arrival_delay=None),
    ],
    "train_flights": [
        make_flight(1, distance=600, arrival_delayed=0),
        make_flight(2, distance=1000, airline="QB2", arrival_delayed=1),
    ],
    "test_flights": [
        make_flight(1, arrival_delayed=1),
        make_flight(2, airline="ZZ", arrival_delayed=0),
    ],
    "api_requests": [
        make_request(1),
        make_request(1),
        make_request(2, airline="qb2", fault="predict_failed"),
        make_request(3, airline="ZZ", fault="unhandled"),
        make_request(4, distance=0),
        make_request(5, route="/metrics"),
        make_request(6, server_id=2, airline="ZZ", distance=1600),
        # On day 2, the last four window means for server 3 are 1100, 1150, 1100 and 1050.
        *[
            make_request(1500 + i, server_id=3, distance=distance)
            for i, distance in enumerate([1100] * 20 + [2100, 100, 100])
        ],
    ],
    "service_logs": make_log_lines(
        [
            rejection(
                ("missing", "body", "day"), ("missing", "body", "day"), ("odd", "body")
            ),
            rejection(("missing", "body", "day")),
            '{"event": "http_error", "status_code": 500.0}',
            '{"event": "http_error", "status_code": 500.5}',
            '{"event": "prediction_success", "prediction": 1e0, "probability": 1, "latency_ms": 2}',
            '{"event": "point_anomaly_detected", "reasons": [1, {"a": 2}]}',
            '{"event": "point_anomaly_detected", "reasons": []}',
            "GET /health 200",
        ]
    ),
    "tracked_runs": [
        run(1, 1, "RUNNING"),
        run(1, 2, "FINISHED", 0.25),
        run(2, 1, "FINISHED", 0.75, class_weight=""),
        run(3, 1, "FAILED", 0.9, class_weight=None),
    ],
    "csv_lines": csv_lines(
        {
            "raw/a": [
                "",
                RAW_HEADER,
                make_raw_line(),
                make_raw_line(distance="NA"),
                make_raw_line(distance="x"),
            ],
            "raw/b": [RAW_HEADER.replace("DAY,", "day,"), make_raw_line()],
            "raw/c": [None],
            "processed/x/train.csv": [SET_HEADER],
            "processed/x/test.csv": [
                SET_HEADER,
                *[make_raw_line(arrival_delay=label) for label in "0112"],
            ],
            "processed/y/train.csv": [SET_HEADER, make_raw_line()],
        }
    ),
}

# Test cases as (query name, row filter, expected rows).
EXAMPLES = [
    (
        "prepare_summary",
        "true",
        [("train", 0, 6, 0.75), ("train", 1, 2, 0.25), ("test", 0, 2, 1)],
    ),
    (
        "dataset_drop_reasons",
        "true",
        [
            (2024, 3, "kept_on_time", 8, 8 / 12),
            (2024, 3, "kept_delayed", 2, 2 / 12),
            (2024, 3, "cancelled", 1, 1 / 12),
            (2024, 3, "missing_delay", 1, 1 / 12),
        ],
    ),
    (
        "audit_flights_as_requests",
        "true",
        [("QA1", 7, 5, 0, 0, 5 / 7), ("QB2", 3, 0, 1, 1, 0.0)],
    ),
    (
        "delay_rate_by_feature",
        "feature = 'distance'",
        [
            ("distance", "750", 9, 2, 2 / 9, 10 / 9),
            ("distance", "6000", 1, 0, 0.0, 0.0),
        ],
    ),
    (
        "one_hot_encode",
        "feature != 'origin_airport'",
        [
            (1, "airline", "QA1", 0),
            *[(row_id, "destination_airport", "BBB", 3) for row_id in (1, 2)],
        ],
    ),
    (
        "assemble_features",
        "row_id = 2",
        [
            (
                "train",
                2,
                1,
                10,
                [1, 2, 3, 4, 5, 6, 7, 8, 9],
                [1, 1, 1, 0, 0, 0, 0, 0, 1],
            ),
            ("test", 2, 0, 10, [2, 3, 4, 5, 6, 7, 8, 9], [1, 1, 0, 0, 0, 0, 0, 0]),
        ],
    ),
    (
        "feature_importance",
        "true",
        [("airline", log(3) / 2, log(1.5) / 2, 1)]
        + [(feature, 0.0, 0.0, 0) for feature in FEATURES if feature != "airline"],
    ),
    ("calibration_bins", "true", [(2, 3, 1, 0.25, 1 / 3), (7, 7, 1, 0.75, 1 / 7)]),
    (
        "metrics_by_segment",
        "segment IN ('all', 'QB2')",
        [
            ("all", "all", 10, 1, 6, 1, 2, 0.3, 1 / 7, 0.5, 2 / 9),
            ("airline", "QB2", 3, 0, 0, 1, 2, 2 / 3, 0.0, 0.0, 0.0),
        ],
    ),
    (
        "top_risk_flights",
        "risk_rank >= 9",
        [
            (2024, 3, 9, 9, 12, "QA1", "AAA", "BBB", 0.75),
            (2024, 3, 9, 10, 3, "QB2", "AAA", "BBB", 0.25),
        ],
    ),
    ("validation_summary", "server_id = 1", [(DAY_1, 1, 4, 1, 0, 0, 3, 0.25)]),
    ("unseen_codes", "true", [("airline", "ZZ", 2, at_minute(3), at_minute(6))]),
    (
        "candidate_disagreement",
        "true",
        [(DAY_1, 4, 3, 0, 0.3, 0.55), (DAY_2, 23, 0, 0, 0.05, 0.05)],
    ),
    (
        "live_accuracy",
        "true",
        [
            (DAY_1, 4, 2, 1, 0, 1, 0, 0.5, 1.0, 0.5, 2 / 3),
            (DAY_2, 23, *[0] * 5, *[0.0] * 4),
        ],
    ),
    (
        "replay_loaded_models",
        "server_id < 3",
        [
            (1, 1, 1, 0.2, False),
            (2, 1, 1, 0.2, True),
            (3, 1, 1, 0.2, True),
            (6, 2, 2, 0.5, False),
        ],
    ),
    (
        "drift_episodes",
        "true",
        [(3, 1, 1519, at_minute(1519), at_minute(1521), 3, 0.4375, False)],
    ),
    (
        "outage_episodes",
        "true",
        [(1, 1, 2, at_minute(2), at_minute(3), 2, 0, 1, 1, True)],
    ),
    (
        "drift_setting_backtest",
        "window_size = 20 OR threshold_pct = 20",
        [(20, 20, 4, 4, 1), (20, 35, 4, 3, 1), (20, 50, 4, 0, 0)]
        + [(size, 20, 0, 0, 0) for size in (100, 500)],
    ),
    (
        "daily_feature_drift",
        "feature = 'distance'",
        [
            (DAY_1, "distance", 4, 1000.0, 800.0, None, False),
            (DAY_2, "distance", 23, 24300 / 23, 800.0, 59 / 184, False),
        ],
    ),
    (
        "daily_code_drift",
        "shifted_share > 0",
        [(DAY_1, "airline", 4, 0.5, 0.5), (DAY_2, "airline", 23, 0.5, 0.0)],
    ),
    (
        "metrics_readings",
        "true",
        [(5, 1, at_minute(5), 5, 1, 1, 3, 0, 0, 0.75, 5.0, 3, None, None, False)],
    ),
    (
        "logged_error_summary",
        "true",
        [
            ("day", "missing", 3, 2, 1, START_TIME, START_TIME),
            ("body", "odd", 1, 1, 1, START_TIME, START_TIME),
        ],
    ),
    ("daily_log_report", "true", [(DAY_1, 1, 1, 1, 2, 1, 1, 2, 0, 1, 1.0, 2.0)]),
    (
        "parse_service_logs",
        "event = 'point_anomaly_detected'",
        [
            (
                log_id,
                START_TIME,
                1,
                "point_anomaly_detected",
                *[None] * 7,
                reasons,
                None,
            )
            for log_id, reasons in [(5, None), (6, [])]
        ],
    ),
    ("run_setting_summary", "true", [(1.0, 10, None, 3, 2, 1, 0.5, 0.25, 0.75)]),
    (
        "profile_raw_csv",
        "missing_count + malformed_count > 0",
        [("raw/a", "DISTANCE", 3, 1, 1)],
    ),
    (
        "check_raw_files",
        "true",
        [
            ("raw/a", "ok", [], 3),
            ("raw/b", "missing_columns", ["DAY"], 1),
            ("raw/c", "empty", sorted(RAW_HEADER.split(",")), 0),
        ],
    ),
    (
        "check_processed_files",
        "true",
        [
            ("x", "train", "empty", [], 0, False),
            ("x", "test", "ok", [], 4, False),
            ("y", "train", "ok", [], 1, False),
            ("y", "test", "missing_file", [], 0, False),
        ],
    ),
    (
        "evaluate_processed_batches",
        "true",
        [("x", 1, 3, 2, 1, 0, 0, 2 / 3, 2 / 3, 1.0, 0.8)],
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("examples"))
    for name, rows in TABLES.items():
        table(spark, name, rows).write.parquet(get_table_path(path, name))
    return path


@pytest.mark.parametrize(
    "name, looked_at, expected", EXAMPLES, ids=[name for name, *_ in EXAMPLES]
)
def test_query_returns_expected_rows(spark, folder, name, looked_at, expected):
    assert_same_rows(
        all_queries()[name](spark, folder).filter(looked_at).collect(), expected
    )
