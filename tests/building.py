"""Builders for small test tables. All flights, requests, bodies and log lines are synthetic."""

import json
import random
from datetime import datetime, timedelta

from pyspark.sql.types import StructType

from wheelsdown.columns import FEATURES, LABEL, RAW_COLUMNS, TERM_SCHEMA, json_key
from wheelsdown.operators.scoring import Model
from wheelsdown.session import create_local_dataframe
from wheelsdown.sources.tables import SCHEMAS

START_TIME = datetime(2024, 12, 2)
DEFAULT_FLIGHT = dict(zip(FEATURES, (3, 9, 6, "QA1", "AAA", "BBB", 1015, 1240, 800)))
RAW_HEADER = (
    "MONTH,DAY,DAY_OF_WEEK,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT,"
    "SCHEDULED_DEPARTURE,SCHEDULED_ARRIVAL,DISTANCE,ARRIVAL_DELAY,CANCELLED,DIVERTED"
)
MODEL_TERMS = [
    ("intercept", "", -0.25, 0.0, 1.0),
    ("airline", "QA1", 0.5, 0.0, 1.0),
    ("airline", "QB2", -0.7, 0.0, 1.0),
    ("origin_airport", "AAA", 0.0, 0.0, 1.0),
    ("destination_airport", "BBB", 0.125, 0.0, 1.0),
    ("distance", "", 0.3, 800.0, 500.0),
    ("scheduled_departure", "", 0.4, 1300.0, 480.0),
    ("day_of_week", "", 0.01, 4.0, 0.0),
]


def table(spark, name, rows):
    """Create a DataFrame from dicts using the named table's schema. Missing columns are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    values = [[row.get(column) for column in columns] for row in rows]
    return create_local_dataframe(spark, values, SCHEMAS[name]).coalesce(2)


def model(spark, terms=MODEL_TERMS, model_id=7):
    return Model.from_terms(create_local_dataframe(spark, terms, TERM_SCHEMA), model_id)


def make_flight(row_id, **overrides):
    outcome = {"flight_year": 2024, "arrival_delay": 0.0, "cancelled": 0, "diverted": 0}
    return {"row_id": row_id} | DEFAULT_FLIGHT | outcome | overrides


def make_request(request_id, **overrides):
    received_at = overrides.get(
        "received_at", START_TIME + timedelta(minutes=request_id)
    )
    timing = {"received_at": received_at, "stored_at": received_at, "latency_ms": 5.0}
    return (
        {"request_id": request_id, "server_id": 1, "route": "/predict"}
        | timing
        | DEFAULT_FLIGHT
        | overrides
    )


def body_text(**overrides):
    return json.dumps(
        {json_key(name): value for name, value in DEFAULT_FLIGHT.items()} | overrides
    )


def bodies(texts):
    return [
        {
            "body_id": body_id,
            "received_at": START_TIME + timedelta(seconds=body_id),
            "body_text": text,
        }
        for body_id, text in enumerate(texts)
    ]


def make_log_lines(texts):
    return [
        {"log_id": log_id, "logged_at": START_TIME, "server_id": 1, "log_text": text}
        for log_id, text in enumerate(texts)
    ]


def csv_lines(files):
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_raw_line(**overrides):
    values = (
        DEFAULT_FLIGHT | {"arrival_delay": 0, "cancelled": 0, "diverted": 0} | overrides
    )
    return ",".join(str(values[name]) for name in RAW_COLUMNS)


def random_features(rng: random.Random):
    return {
        "flight_month": rng.randint(1, 12),
        "flight_day": rng.randint(1, 28),
        "day_of_week": rng.randint(1, 7),
        "airline": rng.choices(["QA1", "QB2", "QC3", "qa1", " Q4"], [50, 30, 15, 3, 2])[
            0
        ],
        "origin_airport": rng.choices(["AAA", "CCC", "007", "É1X"], [60, 30, 9, 1])[0],
        "destination_airport": rng.choice(["BBB", "DDD", "1E5"]),
        "scheduled_departure": 100 * rng.randint(0, 23) + rng.randint(0, 59),
        "scheduled_arrival": 100 * rng.randint(0, 23) + rng.randint(0, 59),
        "distance": rng.randint(100, 1800),
    }


def make_labelled_flights(count, seed=1):
    """Generate labelled flights with a higher delay rate for later departures and airline QA1."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(count):
        features = random_features(rng)
        delay_prob = features["scheduled_departure"] / 6000 + 0.25 * (
            features["airline"] == "QA1"
        )
        delayed = int(rng.random() < delay_prob)
        rows.append(
            make_flight(row_id, **features, arrival_delay=40.0 * delayed)
            | {LABEL: delayed}
        )
    return rows
