"""Tests that streaming jobs match batch results across restarts, replays and failures."""

import os
import threading
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import building
from tests.awkward import build_edge_case_tables
from tests.building import (
    RAW_HEADER,
    START_TIME,
    bodies,
    body_text,
    make_request,
    make_labelled_flights,
    make_raw_line,
    table,
)
from tests.comparing import assert_same_rows
from wheelsdown.jobs import monitor, serve
from wheelsdown.operators import counters
from wheelsdown.operators.dataset import MONTH, label_flights
from wheelsdown.operators.evaluation import quality
from wheelsdown.sources import files
from wheelsdown.sources.event_files import read_event_log
from wheelsdown.sources.outputs import COMMITTED_MARKER, Output
from wheelsdown.sources.raw_flights import FlightTableSource
from wheelsdown.sources.registry import ModelRegistry
from wheelsdown.sources.tables import read_stream_with_schema
from wheelsdown.streaming import figures, retraining
from wheelsdown.streaming.batches import CURRENT_TABLE
from wheelsdown.streaming.ingest import (
    read_recorded_hidden_files,
    ingest_raw_files,
    summarise_ingestion,
)
from wheelsdown.streaming.retraining import AdaptiveScoringStream, RetrainingPolicy
from wheelsdown.streaming.scoring import read_body_outcomes, score_stream, serve_bodies

API_REQUESTS = build_edge_case_tables()["api_requests"]


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends rows to a landing directory and returns a stream over it."""

    def append_rows(rows, table_name="api_requests"):
        landing_dir = str(tmp_path / "landing")
        table(spark, table_name, rows).write.mode("append").parquet(landing_dir)
        return read_stream_with_schema(spark, landing_dir, table_name)

    return append_rows


def run_crashing_job(monkeypatch, start_query, after_commit):
    """Run a streaming job, injecting a failure just before or just after its batch commit."""
    original_write_text = files.write_text

    def failing_write_text(spark, location, text):
        if after_commit or not location.endswith(COMMITTED_MARKER):
            original_write_text(spark, location, text)
        if location.endswith(COMMITTED_MARKER):
            raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(files, "write_text", failing_write_text)
        start_query().awaitTermination()


def test_streaming_responses_match_batch_job(
    spark, land, output, tmp_path, monkeypatch
):
    model = building.model(spark)
    sorted_requests = sorted(
        API_REQUESTS, key=lambda row: (row["received_at"], row["request_id"])
    )
    batches = [
        sorted_requests[:7],
        sorted_requests[7:500],
        sorted_requests[500:] + sorted_requests[:50],
    ]
    for batch_index, rows in enumerate(batches):
        stream = land(rows)
        if batch_index:
            run_crashing_job(
                monkeypatch,
                lambda: score_stream(stream, model, output),
                batch_index == 2,
            )
        score_stream(stream, model, output).awaitTermination()

    requests_df = table(spark, "api_requests", API_REQUESTS)
    batch_output = serve.answer_requests(
        requests_df, model, Output(spark, str(tmp_path / "batch"))
    )
    alerts_output = monitor.write_alerts(
        requests_df, Output(spark, str(tmp_path / "alerts"))
    )
    responses_df = output.read_all("responses").drop("server_id")
    assert_same_rows(responses_df.collect(), batch_output.read("responses").collect())
    assert_same_rows(
        output.read_all("quarantine").collect(),
        batch_output.read("quarantine").collect(),
    )
    assert_same_rows(
        output.read_all("alerts").collect(), alerts_output.read("alerts").collect()
    )
    log_output = monitor.write_event_log(
        requests_df, model, Output(spark, str(tmp_path / "log"))
    )
    assert_same_rows(
        read_event_log(output).collect(), read_event_log(log_output).collect()
    )


def test_raw_bodies_are_served_and_logged_exactly_once(
    spark, land, output, monkeypatch
):
    payloads = [body_text(distance=1100)] * 19 + [
        "{",
        None,
        body_text(month=13, airline=5),
    ]
    body_rows = bodies([*payloads, body_text(distance=6000)])
    model = building.model(spark)
    serve_bodies(
        land(body_rows[:20], "request_bodies"), model, output
    ).awaitTermination()
    stream = land(body_rows[18:], "request_bodies")
    run_crashing_job(
        monkeypatch, lambda: serve_bodies(stream, model, output), after_commit=False
    )
    serve_bodies(stream, model, output).awaitTermination()

    *warmup, truncated, missing, invalid, last = sorted(
        read_body_outcomes(output).collect()
    )
    assert [(r.status_code, r.events) for r in warmup] == [
        (200, ["prediction_success"])
    ] * 19
    assert (
        truncated[1:]
        == missing[1:]
        == (422, ["body"], *[None] * 6, ["validation_error"])
    )
    assert (invalid.error_fields, last.error_fields) == (["month", "airline"], [])
    assert last.events == [
        "point_anomaly_detected",
        "drift_detected",
        "prediction_success",
    ]
    assert last.distance_drift_score == pytest.approx(545 / 800)
    assert {row.body_text for row in output.read_all("quarantine").collect()} == set(
        payloads[19:]
    )


def test_late_arriving_request_is_still_scored(spark, land, output):
    model = building.model(spark)
    for rows in (
        [make_request(i) for i in range(1, 30)],
        [make_request(0, distance=2400)],
        [make_request(30)],
    ):
        score_stream(land(rows), model, output).awaitTermination()
    responses = output.read_all("responses").collect()
    scores = {row.request_id: row.distance_drift_score for row in responses}
    assert len(scores) == 31 and (scores[29], scores[0], scores[30]) == (0, 0.1, 0.1)


def test_counters_and_windows_do_not_depend_on_arrival_order(
    spark, land, tmp_path, monkeypatch
):
    totals, windows = (
        Output(spark, str(tmp_path / name)) for name in ("totals", "windows")
    )
    for batch_index in range(3):
        stream = land(API_REQUESTS[batch_index::3])
        if batch_index:
            run_crashing_job(
                monkeypatch,
                lambda: figures.start_counters_stream(stream, totals),
                batch_index == 1,
            )
        figures.start_counters_stream(stream, totals).awaitTermination()
        figures.start_drift_windows_stream(stream, windows).awaitTermination()

    metrics_df = counters.service_metrics(
        table(spark, "api_requests", API_REQUESTS), building.model(spark)
    )
    counters_df = totals.read(CURRENT_TABLE).drop("failed_requests")
    assert_same_rows(
        counters_df.collect(), metrics_df.select(counters_df.columns).collect()
    )
    gauge_columns = [
        "server_id",
        "distance_window_size",
        "distance_window_mean",
        "drift_detected",
    ]
    assert_same_rows(
        windows.read(CURRENT_TABLE)
        .select([name.removeprefix("distance_") for name in gauge_columns])
        .collect(),
        metrics_df.filter("distance_window_size > 0").select(gauge_columns).collect(),
    )
    state_sizes_df = windows.read("requests").groupBy("server_id").count()
    assert max(size for _, size in state_sizes_df.collect()) == 20


def test_backdated_files_and_late_requests_are_counted_exactly_once(
    spark, land, tmp_path
):
    totals, windows = (
        Output(spark, str(tmp_path / name)) for name in ("totals", "windows")
    )
    late_request = make_request(
        3,
        received_at=START_TIME - timedelta(days=9),
        fault="predict_failed",
        distance=300,
    )
    on_time_requests = [make_request(1)] * 5000 + [
        make_request(2, distance=200, latency_ms=7.0)
    ]
    for rows in (on_time_requests, [late_request], [late_request, make_request(1)]):
        existing_files = set((tmp_path / "landing").glob("*.parquet"))
        stream = land(rows)
        for path in (
            set((tmp_path / "landing").glob("*.parquet")) - existing_files
            if existing_files
            else []
        ):
            os.utime(path, (86_400, 86_400))
        figures.start_counters_stream(stream, totals).awaitTermination()
    figures.start_drift_windows_stream(stream, windows).awaitTermination()
    assert totals.read(CURRENT_TABLE).collect() == [(1, 3, 2, 0, 1, 2, 0, 7.0)]
    assert totals.read("changed").collect() == [] and len(totals.versions()) == 3
    assert windows.read(CURRENT_TABLE).collect() == [
        (1, 3, [300, 800, 200], 2, None, None, False)
    ]


def test_late_requests_update_past_hours_without_scanning_other_id_partitions(
    spark, land, output
):
    pre_epoch_request = make_request(-7, received_at=START_TIME.replace(year=1969))
    sorted_requests = sorted(
        [*API_REQUESTS, pre_epoch_request], key=lambda row: row["stored_at"]
    )
    for rows in (
        sorted_requests[:400],
        sorted_requests[1100:],
        sorted_requests[400:1100] + sorted_requests[1:30],
    ):
        query = figures.start_hourly_traffic_stream(land(rows), output)
        query.awaitTermination()
        # Corrupt the file on purpose: no later batch touches that day, so its ID partition must be pruned.
        (ids_file,) = Path(output.location).glob("ids/day=-*/*.parquet")
        ids_file.write_text("unreadable")
    expected_df = counters.build_hourly_traffic_aggregation().of_table(
        table(spark, "api_requests", sorted_requests)
    )
    assert_same_rows(output.read(CURRENT_TABLE).collect(), expected_df.collect())
    assert not query.lastProgress.stateOperators


def test_model_quality_is_aggregated_by_month_including_null_years(spark, land, output):
    model = building.model(spark)
    years = [None, 2024]
    flights = [
        row | {"flight_year": years[row["row_id"] % 2]}
        for row in make_labelled_flights(90)
    ]
    for rows in (flights[:80], flights[80:]):
        figures.start_model_quality_stream(
            land(rows, "flights"), model, output
        ).awaitTermination()
    scored_df = model.score(
        label_flights(table(spark, "flights", flights), ["flight_year"])
    )
    assert_same_rows(
        output.read(CURRENT_TABLE).collect(), quality(scored_df, *MONTH).collect()
    )


def test_each_landed_file_is_ingested_exactly_once(
    spark, output, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "raw files"
    landing_dir.mkdir()
    lines = [
        RAW_HEADER,
        make_raw_line(arrival_delay=16),
        make_raw_line(cancelled=1),
        make_raw_line(distance="?"),
    ]
    (landing_dir / "a [1].csv").write_text("\n".join(lines))
    (landing_dir / "b.csv").write_text("MONTH\n1\n")
    (landing_dir / "_SUCCESS").touch()
    (landing_dir / "0.csv").touch()
    run_crashing_job(
        monkeypatch,
        lambda: ingest_raw_files(str(landing_dir), output),
        after_commit=True,
    )
    (landing_dir / "_b.csv").write_text("\n".join(lines))
    ingest_raw_files(str(landing_dir), output).awaitTermination()
    (landing_dir / "c.csv").touch()
    (landing_dir / "d.csv").write_text(
        f"{RAW_HEADER}\n{make_raw_line()}\n{make_raw_line()}\n"
    )
    ingest_raw_files(str(landing_dir), output, files_per_batch=1).awaitTermination()
    assert sorted(summarise_ingestion(output).collect()) == [
        ("0.csv", False, 0, 0, 0, 0),
        ("_b.csv", False, 0, 0, 0, 0),
        ("a [1].csv", True, 3, 1, 1, 1),
        ("b.csv", False, 0, 0, 0, 0),
        ("c.csv", False, 0, 0, 0, 0),
        ("d.csv", True, 2, 0, 2, 0),
    ]
    quarantined = output.read_all("incomplete_files").collect()
    assert sorted(row.file_name for row in quarantined) == ["0.csv", "b.csv", "c.csv"]
    assert read_recorded_hidden_files(output).collect() == [("_b.csv",)]


def run_adaptive(spark, land, root_dir, models_dir, flights, batches):
    """Score each batch with a new job. Return the model ID used per batch and the last job."""
    next_id, model_ids = 0, []
    for day, distances in batches:
        job = AdaptiveScoringStream(
            ModelRegistry.from_tables(spark, models_dir),
            lambda: FlightTableSource(
                "test flights", lambda: table(spark, "flights", flights)
            ),
            str(root_dir),
            RetrainingPolicy(streak=5, pause=timedelta(days=2)),
        )
        received_at = START_TIME + timedelta(days=day)
        rows = [
            make_request(next_id + i, received_at=received_at, distance=d)
            for i, d in enumerate(distances)
        ]
        job.start(land(rows)).awaitTermination()
        job.await_training()
        next_id += len(rows)
        (model_id,) = {row.model_id for row in job.answers.read("responses").collect()}
        model_ids.append(model_id)
    responses = job.answers.read_all("responses").collect()
    assert sorted(row.request_id for row in responses) == list(range(next_id))
    return model_ids, job


def test_only_persistent_drift_triggers_retraining(spark, land, tmp_path, awkward_data):
    batches = [(0, [2000] * 23), (0, [2000]), (1, [2000] * 9)]
    model_ids, job = run_adaptive(
        spark, land, tmp_path, awkward_data, make_labelled_flights(80), batches
    )
    assert model_ids == [4, 4, 7] and len(job.attempts.versions()) == 1


def test_failed_retraining_keeps_model_and_retries_after_cooldown(
    spark, land, tmp_path, awkward_data
):
    batches = [(0, [2000] * 30), (1, [2000]), (2, [2000])]
    model_ids, job = run_adaptive(spark, land, tmp_path, awkward_data, [], batches)
    assert model_ids == [4, 4, 4] and len(job.attempts.versions()) == 2


def test_scoring_continues_during_training_and_after_publish_failure(
    spark, land, tmp_path, awkward_data, monkeypatch
):
    training_allowed = threading.Event()

    def blocking_flight_source():
        assert training_allowed.wait(300)
        return FlightTableSource(
            "test flights", lambda: table(spark, "flights", make_labelled_flights(80))
        )

    def failing_publish(*args):
        raise OSError("made-up failure")

    monkeypatch.setattr(retraining, "publish", failing_publish)
    registry = ModelRegistry.from_tables(spark, awkward_data)
    job = AdaptiveScoringStream(
        registry, blocking_flight_source, str(tmp_path), RetrainingPolicy(streak=2)
    )
    try:
        job.start(
            land([make_request(i, distance=2000) for i in range(25)])
        ).awaitTermination()
        job.start(land([make_request(25)])).awaitTermination()
        assert (
            job.answers.read_all("responses").count() == 26
            and not job.attempts.exists()
        )
    finally:
        training_allowed.set()
    job.await_training()
    job.start(land([make_request(26)])).awaitTermination()
    (response,) = job.answers.read("responses").collect()
    assert (response.request_id, response.model_id) == (26, 4)
    outcome = files.read_json(
        spark, f"{job.attempts.current()}/{retraining.OUTCOME_FILE}"
    )
    assert "made-up failure" in outcome["error"]
