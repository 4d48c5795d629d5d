"""Tests for the training, tracking, evaluation and publishing jobs and their validation gates."""

from datetime import UTC, datetime

import pytest

from tests import building
from tests.building import make_flight, make_labelled_flights, table
from tests.optimum import ReferenceModel, load_pandas_splits
from wheelsdown.errors import DataError
from wheelsdown.functions.metrics import METRICS
from wheelsdown.jobs import training_run
from wheelsdown.jobs.evaluate import read_report
from wheelsdown.jobs.publish import publish, publish_if_better
from wheelsdown.jobs.train import train_candidate, train_grid
from wheelsdown.jobs.training_run import GatedRun, first_failure
from wheelsdown.operators.runs import get_best_runs
from wheelsdown.plans.training import queries
from wheelsdown.settings import STANDARD_GRID
from wheelsdown.sources import files
from wheelsdown.sources.raw_flights import FlightTableSource, open_raw_source
from wheelsdown.sources.registry import CANDIDATE
from wheelsdown.sources.tables import read_table
from wheelsdown.sources.workspace import MODEL_CARD_FILE, Workspace


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def sets(spark):
    return [
        table(spark, "train_flights", make_labelled_flights(300, seed))
        for seed in (1, 2)
    ]


def source(spark, rows, without=()):
    return FlightTableSource(
        "test flights", lambda: table(spark, "flights", rows).drop(*without)
    )


def test_each_run_is_tracked_with_its_own_model(spark, workspace, sets):
    train_df, test_df = sets
    with pytest.raises(DataError):
        train_candidate(
            train_df.where("arrival_delayed = 0"),
            test_df,
            workspace,
            run_name="hopeless",
        )
    runs = {run.name: run for run in train_grid(train_df, test_df, workspace)}

    records_df = workspace.runs.records()
    final_records = {
        row.run_name: row for row in records_df.where("revision = 2").collect()
    }
    assert records_df.select("run_id").distinct().count() == 4
    assert final_records.pop("hopeless").run_status == "FAILED"
    assert list(runs) == list(STANDARD_GRID) and set(final_records) == set(runs)
    for name, record in final_records.items():
        scores = {metric: runs[name].quality[metric] for metric in METRICS}
        assert (record.run_status, record.c_value) == (
            "FINISHED",
            STANDARD_GRID[name].c_value,
        )
        assert (
            record.scores.asDict()
            == files.read_json(spark, record.metrics_path)
            == scores
        )
        saved_model = workspace.registry().require(record.model_id)
        assert sorted(saved_model.terms.collect()) == sorted(
            runs[name].fit.model.terms.collect()
        )
    assert get_best_runs(records_df).count() == 3


def test_serving_uses_published_model_or_falls_back_to_latest_candidate(
    spark, workspace
):
    with pytest.raises(FileNotFoundError, match="published.*candidate"):
        workspace.registry()
    with workspace.saving(
        building.model(spark, model_id=None), CANDIDATE
    ) as first_candidate:
        assert not workspace.candidate.exists()
    assert workspace.registry().serving().model_id == first_candidate.model_id

    published = publish(
        workspace.registry().newest_candidate(), workspace, "some flights"
    )
    with workspace.saving(
        building.model(spark, building.MODEL_TERMS[:2]), CANDIDATE
    ) as second_candidate:
        assert second_candidate.model_id > published.model_id > first_candidate.model_id
    assert workspace.registry().serving().model_id == published.model_id
    with pytest.raises(FileNotFoundError):
        workspace.registry().require(999)

    published_at = datetime(2025, 1, 2, 12, tzinfo=UTC)
    latest_published = publish(
        workspace.registry().newest_candidate(),
        workspace,
        "other flights",
        published_at,
    )
    assert sorted(workspace.registry().serving().terms.collect()) == sorted(
        building.MODEL_TERMS[:2]
    )
    model_card = files.read_text(
        spark, f"{workspace.published.current()}/{MODEL_CARD_FILE}"
    )
    for expected_text in (
        "2025-01-02T12:00:00+00:00",
        "above 15 minutes",
        "other flights",
        latest_published.folder,
    ):
        assert expected_text in model_card


def test_publishing_requires_a_candidate(spark, workspace):
    publish(building.model(spark), workspace, "some flights")
    with pytest.raises(FileNotFoundError, match=workspace.candidate.location):
        workspace.registry().newest_candidate()


def test_retrained_model_is_published_only_if_strictly_better(spark, workspace, sets):
    always_negative_model = building.model(spark, [("intercept", "", -9.0, 0.0, 1.0)])
    improved_result = publish_if_better(
        *sets, always_negative_model, workspace, "some flights"
    )
    assert improved_result.retrained.f1 > improved_result.serving.f1 == 0

    tied_result = publish_if_better(
        *sets, workspace.registry().serving(), workspace, "some flights"
    )
    assert (
        tied_result.retrained.f1 == tied_result.serving.f1
        and tied_result.published is None
    )
    assert workspace.registry().serving().model_id == improved_result.published.model_id


def test_worse_challenger_is_not_served_even_without_published_model(
    spark, workspace, sets
):
    train_df, test_df = sets
    champion_id = train_candidate(train_df, test_df, workspace).saved.model_id
    mislabelled_df = train_df.withColumn(
        "arrival_delayed", 1 - train_df.arrival_delayed
    )
    result = publish_if_better(
        mislabelled_df, test_df, workspace.registry().serving(), workspace, "some"
    )
    assert result.retrained.f1 < result.serving.f1 and result.published is None
    registry = workspace.registry()
    assert (
        registry.serving().model_id
        == champion_id
        < registry.newest_candidate().model_id
    )


def test_failed_gate_invalidates_outputs_of_previous_run(spark, workspace, tmp_path):
    rows = make_labelled_flights(101) + [make_flight(-1, cancelled=1)]
    successful_run = GatedRun(source(spark, rows), workspace).run()
    assert {result.status for result in successful_run} == {"success"}
    assert [result.row_count for result in successful_run[1::2]] == [
        102,
        101,
        80,
        21,
        None,
    ]
    assert f"f1: {successful_run[7].f1:.4f}" in read_report(workspace.report)
    assert workspace.published.exists()

    failed_run = GatedRun(
        source(spark, rows, without=["flight_day", "airline"]), workspace
    ).run()
    assert [result.status for result in failed_run] == ["success"] * 2 + ["failed"] + [
        "skipped"
    ] * 7
    assert first_failure(failed_run).error.columns == ["AIRLINE", "DAY"]
    for output in (
        workspace.sets,
        workspace.candidate,
        workspace.published,
        workspace.report,
    ):
        assert not output.exists()
    assert workspace.runs.records().count() == 2
    remaining_files = {path.name for path in tmp_path.glob("workspace/*/*/[!.]*")}
    assert remaining_files == {"_WITHDRAWN"}


@pytest.mark.parametrize(
    "delays, step",
    [
        ([], "check_raw_data_exists"),
        ([None], "prepare_data"),
        ([0] * 5, "prepare_data"),
        ([0] * 9 + [60], "prepare_data"),
        ([0] * 6, "train_model"),
    ],
)
def test_run_fails_on_insufficient_data(spark, workspace, delays, step):
    rows = [
        make_flight(row_id, arrival_delay=delay) for row_id, delay in enumerate(delays)
    ]
    assert first_failure(GatedRun(source(spark, rows), workspace).run()).step == step
    assert not workspace.published.exists()


@pytest.mark.parametrize("name", ["absent.parquet", "absent.csv", "empty.csv"])
def test_run_fails_on_missing_or_empty_source(spark, workspace, tmp_path, name):
    (tmp_path / "empty.csv").touch()
    results = GatedRun(open_raw_source(spark, str(tmp_path / name)), workspace).run()
    assert first_failure(results).step == "check_raw_data_exists"


def test_nothing_is_published_without_a_report(spark, workspace, monkeypatch):
    monkeypatch.setattr(training_run, "read_report", lambda output: "")
    results = GatedRun(source(spark, make_labelled_flights(60)), workspace).run()
    assert [result.status for result in results[-2:]] == ["failed", "skipped"]
    assert workspace.candidate.exists() and not workspace.published.exists()


def test_tracked_run_metrics_match_reference_model(spark, small_data):
    train_pdf, test_pdf = load_pandas_splits(small_data)
    rows = [*queries.train_model(spark, small_data).collect()]
    rows += queries.run_experiments(spark, small_data).collect()
    assert [row.class_weight for row in rows] == [
        "balanced",
        "balanced",
        "balanced",
        None,
    ]
    for row in rows:
        ReferenceModel(train_pdf, row.c_value, row.class_weight).assert_counts(
            row, test_pdf
        )


def test_retrain_and_publish_selects_exactly_one_model(spark, small_data):
    serving, retrained = queries.retrain_and_publish(spark, small_data).collect()
    assert retrained.serves_next == (retrained.f1 > serving.f1) != serving.serves_next
    train_pdf, test_pdf = load_pandas_splits(small_data)
    ReferenceModel(train_pdf).assert_counts(retrained, test_pdf)


def test_end_to_end_run_scores_holdout_set(spark, small_data):
    flights_df = read_table(spark, small_data, "flights")
    results_pdf = (
        queries.prepare_train_evaluate(spark, small_data)
        .join(flights_df, "row_id")
        .toPandas()
    )
    train_pdf = results_pdf[results_pdf.split == "train"]
    test_pdf = results_pdf[results_pdf.split == "test"]
    assert (
        len(test_pdf) == -(-len(results_pdf) // 5)
        and train_pdf.probability.isna().all()
    )
    assert list(test_pdf.probability) == pytest.approx(
        ReferenceModel(train_pdf).probabilities(test_pdf), abs=1e-4
    )

    steps = queries.gated_training_run(spark, small_data).collect()
    expected_counts = [
        flights_df.count(),
        len(results_pdf),
        len(train_pdf),
        len(test_pdf),
    ]
    assert [step.row_count for step in steps if step.row_count] == expected_counts
    true_positives = (test_pdf.prediction * test_pdf.arrival_delayed).sum()
    assert steps[7].f1 == pytest.approx(
        2 * true_positives / (test_pdf.prediction + test_pdf.arrival_delayed).sum()
    )
