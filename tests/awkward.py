"""A synthetic dataset in which every table is skewed and full of edge cases."""

import json
import random
from datetime import datetime, timedelta

from tests import building
from tests.building import (
    RAW_HEADER,
    START_TIME,
    MODEL_TERMS,
    body_text,
    make_request,
    make_flight,
    make_raw_line,
)
from wheelsdown.columns import FEATURES
from wheelsdown.operators.scoring import TERM_COLUMNS
from wheelsdown.sources.tables import get_table_path

NAN = float("nan")
EDGE_CASE_CODES = [
    "",
    " ",
    "NA",
    "a,b",
    'q"t',
    " x1 ",
    "ß1",
    "x²y",
    "𠮷𠮷𠮷",
    "Ｑ７Ｘ",
    "a\nb",
    "L" * 300,
]
EDGE_CASE_NUMBERS = [-(2**31), -101, -1, 0, 13, 32, 260, 2400, 10001, 2**31 - 1]


def write_tables(spark, data_dir: str, tables: dict) -> str:
    for name, rows in tables.items():
        building.table(spark, name, rows).repartition(3).write.parquet(
            get_table_path(data_dir, name)
        )
    return data_dir


def build_edge_case_tables() -> dict:
    return {
        "flights": _flights(),
        "train_flights": _build_prepared_flights(300, seed=2),
        "test_flights": _build_prepared_flights(150, seed=3),
        "api_requests": _build_api_requests(),
        "request_bodies": _build_request_bodies(),
        "service_logs": _build_log_lines(),
        "csv_lines": _build_csv_lines(),
        "tracked_runs": _build_run_records(),
        **build_model_tables(),
    }


def build_model_tables() -> dict:
    """Build the ``stored_models`` and ``model_terms`` tables.

    Model 2 is published after model 4, model 5 has no terms and model 6 has only a subset.
    """
    stages = {
        1: "candidate",
        2: "published",
        4: "published",
        5: "candidate",
        6: "candidate",
    }
    hour_offsets = {1: 3, 2: 30, 4: 20, 5: 10, 6: 40}
    term_specs = {1: (1.0, 8), 2: (-0.5, 8), 4: (1.7, 8), 6: (2.0, 2)}
    return {
        "stored_models": [
            {
                "model_id": model_id,
                "stage": stage,
                "saved_at": START_TIME + timedelta(hours=hour_offsets[model_id]),
            }
            for model_id, stage in stages.items()
        ],
        "model_terms": [
            dict(zip(TERM_COLUMNS, term))
            | {"model_id": model_id, "weight": term[2] * factor}
            for model_id, (factor, count) in term_specs.items()
            for term in MODEL_TERMS[:count]
        ],
    }


def _edge_case_overrides() -> list[dict]:
    return [
        {name: value}
        for name, default in building.DEFAULT_FLIGHT.items()
        for value in (
            EDGE_CASE_CODES if isinstance(default, str) else EDGE_CASE_NUMBERS
        )
    ]


def _flights() -> list[dict]:
    overrides = _edge_case_overrides() + [
        {name: None} for name in make_flight(0) if name != "row_id"
    ]
    overrides += [
        {"arrival_delay": delay} for delay in (15.0, 15.5, NAN, float("inf"), -0.0)
    ]
    overrides += [{"cancelled": 2}, {"diverted": -1}, {"cancelled": 1, "airline": None}]
    overrides += [{"arrival_delay": 10.0 * (i % 4)} for i in range(200)]
    edge_cases = [
        make_flight(-5 + 2**40 * i, **override) for i, override in enumerate(overrides)
    ]
    return building.make_labelled_flights(300) + edge_cases


def _build_prepared_flights(count: int, seed: int) -> list[dict]:
    overrides = _edge_case_overrides()[seed % 2 :: 2] + [{}] * (count // 2)
    edge_cases = [
        make_flight(-1 - i, **override, arrival_delayed=i % 3 // 2)
        for i, override in enumerate(overrides)
    ]
    return [
        row | {"day_of_week": 3}
        for row in building.make_labelled_flights(count, seed) + edge_cases
    ]


def _build_api_requests() -> list[dict]:
    """Build requests with server skew, a same-timestamp burst, heavy duplication and long gaps."""
    rng = random.Random(4)
    overrides = _edge_case_overrides() + [{name: None} for name in FEATURES]
    overrides += [
        {"destination_airport": " aaa"},
        {"flight_month": 2, "flight_day": 30},
    ]
    overrides += [
        {"flight_month": 2, "flight_day": 29},
        {"route": "/health"},
        {"route": "/Predict"},
    ]
    overrides += [
        {"distance": 6000, "scheduled_departure": 2330},
        {"latency_ms": None},
    ] + [{}] * 40
    overrides += [{"route": "/metrics"}] * 60
    overrides += [building.random_features(rng) for _ in range(1100)]
    rng.shuffle(overrides)
    rows = []
    for request_id, override in enumerate(overrides):
        minutes = (
            700 if request_id % 3 == 0 else rng.choice([0, 2000]) + rng.randint(0, 1500)
        )
        received_at = START_TIME + timedelta(minutes=minutes)
        metadata = {
            "received_at": received_at,
            "stored_at": received_at
            + timedelta(minutes=rng.choice([0, 0, 10, 11, 3000])),
            "server_id": rng.choices([1, 2, -3, 4], [70, 25, 4, 1])[0],
            "fault": rng.choice(
                [None] * 9 + ["model_missing", "predict_failed", "unhandled", ""]
            ),
            "latency_ms": rng.choice([None, NAN] + [rng.randint(1, 9000) / 100] * 8),
        }
        rows.append(make_request(request_id, **metadata | override))
    health_check = make_request(-1, server_id=99, route="/health")
    return rows + [health_check] + rows[::50] + [make_request(5000)] * 600


def _build_request_bodies() -> list[dict]:
    values = [
        None,
        True,
        False,
        3.0,
        3.5,
        "3",
        " 03 ",
        "+3.0",
        "3.5",
        "",
        [3],
        {"n": 3},
        2**40,
    ]
    texts = [
        body_text(**{key: value}) for key in ("month", "airline") for value in values
    ]
    texts += [body_text(origin_airport=code) for code in EDGE_CASE_CODES]
    texts += [
        None,
        "",
        "{}",
        "[]",
        "null",
        body_text()[:-1],
        f"[{body_text()}]",
        body_text() + "x",
    ]
    texts += [body_text()[:-1] + ', "month": 13}', body_text(destination_airport="aaa")]
    return building.bodies(
        texts + [body_text(distance=miles) for miles in range(1, 3000, 40)]
    )


def _build_log_lines() -> list[dict]:
    errors = [{"type": "missing", "loc": ["body", "day"]}] * 2
    errors += [{"loc": ["body", 3]}, {"type": 1}, 7]
    entries = [
        {
            "event": "prediction_success",
            "prediction": 1,
            "probability": 1,
            "latency_ms": 2.5,
        },
        {
            "event": "prediction_success",
            "prediction": "1",
            "probability": "1",
            "latency_ms": None,
        },
        {"event": "prediction_success", "prediction": True, "probability": 1e-3},
        {"event": "http_error", "status_code": 500, "path": "/é"},
        {"event": "http_error", "status_code": "500", "path": 4},
        {"event": "validation_error", "errors": errors},
        {"event": "validation_error", "errors": {"type": "missing"}},
        {"event": "validation_error", "errors": []},
        {"event": "point_anomaly_detected", "reasons": ["b", "a"]},
        {"event": "point_anomaly_detected", "reasons": "a"},
        {"event": "point_anomaly_detected", "reasons": ["a", 1]},
        {"event": "http_error", "status_code": 503.0, "prediction": 0.5},
        {"event": "Drift_detected"},
        {"nested": {"event": "drift_detected"}},
    ]
    texts = [json.dumps(entry) for entry in entries]
    lines = building.make_log_lines(
        texts + [None, "", f"[{texts[0]}]", texts[0] + " ok", texts[0][:-3]]
    )
    return lines + [lines[5]] * 20


def _build_csv_lines() -> list[dict]:
    tokens = ["", "NA", '"NA"', " NA", "0930", " 930 ", "9.3e2"]
    tokens += ["3.5", "1e10", "0x10", "1d", '"1,2"']
    records = [
        make_raw_line(**{name: token})
        for name in ("airline", "distance", "arrival_delay")
        for token in tokens
    ]
    prepared_header = RAW_HEADER.replace(
        "ARRIVAL_DELAY,CANCELLED,DIVERTED", "ARRIVAL_DELAYED"
    )
    reversed_column_lines = [
        ",".join(reversed(line.split(","))) for line in (RAW_HEADER, make_raw_line())
    ]
    return building.csv_lines(
        {
            "raw/big.csv": [RAW_HEADER]
            + [make_raw_line(arrival_delay=delay) for delay in range(150)],
            "raw/odd.csv": [
                " \t",
                None,
                chr(0xFEFF) + RAW_HEADER,
                *records,
                "",
                "1,2",
                RAW_HEADER,
            ],
            "raw/a b+c/backwards.csv": reversed_column_lines,
            "raw/twice.csv": [f"{RAW_HEADER},DAY", make_raw_line() + ",junk,more"],
            "raw/lower.csv": [RAW_HEADER.lower(), make_raw_line()],
            "raw/blank.csv": [None],
            "processed/a/train.csv": [prepared_header],
            "processed/a/test.csv": [
                prepared_header,
                *records,
                make_raw_line(arrival_delay=1),
            ],
            "processed/b/test.csv": [prepared_header],
            "processed/c/train.csv": [None],
            "processed/c/d/test.csv": [prepared_header, make_raw_line()],
            "notes.txt": ["x"],
        }
    )


def _build_run_records() -> list[dict]:
    rng = random.Random(5)
    rows = []
    for run_id in range(60):
        for revision in rng.sample(
            range(200), 90 if run_id == 0 else rng.randint(1, 3)
        ):
            f1 = rng.choice([None, NAN, 0.25, 0.5, 0.5])
            rows.append(
                {
                    "run_id": run_id,
                    "revision": revision,
                    "recorded_at": datetime(2024, rng.randint(1, 12), 1),
                    "stored_at": datetime(2024, rng.randint(1, 12), 1),
                    "experiment": rng.choice([None, "a", "A"]),
                    "run_status": rng.choice(
                        ["RUNNING", "FINISHED", "FINISHED", "FAILED"]
                    ),
                    "max_iter": rng.choice([None, 500]),
                    "c_value": rng.choice([None, 0.1]),
                    "class_weight": rng.choice(
                        [None, "", "none", "None", "NONE", "balanced"]
                    ),
                    "scores": rng.choice([None] + [{"accuracy": 0.5, "f1": f1}] * 4),
                }
            )
    return rows + rows[::7]
