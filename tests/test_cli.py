"""Test the CLI end to end, from raw CSV ingestion to request scoring."""

import pytest

from tests.building import RAW_HEADER, make_labelled_flights, make_raw_line
from wheelsdown.cli import COMMANDS, main
from wheelsdown.sources import files
from wheelsdown.sources.outputs import Output
from wheelsdown.sources.tables import get_table_path


@pytest.fixture
def run(spark, capsys):
    def invoke(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return invoke


@pytest.fixture
def raw(tmp_path):
    path = tmp_path / "landing" / "flights.csv"
    path.parent.mkdir()
    path.write_text(
        "\n".join(
            [RAW_HEADER] + [make_raw_line(**row) for row in make_labelled_flights(120)]
        )
    )
    return path


def test_pipeline_stages_run_individually(spark, run, raw, tmp_path, awkward_data):
    workspace = tmp_path / "workspace"
    output_dir = tmp_path / "answers"
    run("prepare-data", raw, workspace, "--sample-size", 100, "--file-format", "csv")
    assert run("train-model", workspace, "--class-weight", "none").startswith(
        "model 1: accuracy"
    )
    assert "FINISHED" in run("list-runs", workspace)
    assert run("evaluate-model", workspace).endswith(" 20\n")
    run("publish-model", workspace)
    committed_dir = run(
        "score-requests",
        get_table_path(awkward_data, "api_requests"),
        workspace,
        output_dir,
    )
    assert committed_dir == run("current", output_dir)
    assert (
        spark.read.parquet(f"{committed_dir.strip()}/responses").first().model_id == 2
    )
    assert "retrained: accuracy" in run("retrain", workspace)
    assert "QA1" in run("train-per-airline", workspace, tmp_path / "airlines")


def test_failed_validation_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit, match="check_raw_data_exists"):
        run("gated-run", tmp_path / "absent.csv", tmp_path / "workspace")


def test_validation_reports_file_with_missing_columns(run, raw, tmp_path):
    (raw.parent / "short.csv").write_text(RAW_HEADER.replace("DISTANCE", "MILES"))
    with pytest.raises(SystemExit, match=r"short\.csv.*\['DISTANCE'\]"):
        run("gated-run", raw.parent, tmp_path / "workspace")


def test_writes_to_explicit_paths_and_cleans_up_staging(
    spark, run, raw, tmp_path, awkward_data, own_shared_folder
):
    def list_staging_paths():
        return files.glob_paths(spark, f"{own_shared_folder}/{{job,lines,records}}-*")

    (raw.parent / "_more.csv").write_text(raw.read_text())
    workspace, test_set, report = (
        tmp_path / name for name in ("workspace", "t.csv", "report.txt")
    )
    paths_before = list_staging_paths()
    datasets_dir = run(
        "prepare-data", raw.parent, workspace, "--test-set", test_set
    ).strip()
    assert spark.read.parquet(f"{datasets_dir}/hidden_files").collect() == [
        ("_more.csv",)
    ]
    options = "--test-set", test_set, "--models", awkward_data, "--report-file", report
    assert run("evaluate-model", workspace, *options) == report.read_text()
    assert report.read_text().endswith(" 24\n") and list_staging_paths() == paths_before
    assert own_shared_folder.exists()
    with pytest.raises(SystemExit, match="in use"):
        run("evaluate-model", workspace, *options)


@pytest.mark.parametrize(
    "name, source",
    [
        ("score-flights", "flights"),
        ("score-requests", "api_requests"),
        ("stream-quality", "flights"),
    ],
)
def test_missing_column_is_reported_and_nothing_is_committed(
    spark, run, tmp_path, awkward_data, name, source
):
    df = spark.read.parquet(get_table_path(awkward_data, source))
    landing_dir = str(tmp_path / "in put")
    df.write.parquet(landing_dir)
    df.drop("distance").limit(1).write.parquet(landing_dir, mode="append")
    with pytest.raises(SystemExit, match=r"lacks the columns \['distance'\]"):
        run(name, landing_dir, awkward_data, tmp_path / "output")
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    "value, complaint", [("0 AS miles", "lacks"), ("int(NULL) AS distance", "without")]
)
def test_evaluation_writes_no_report_when_distance_is_missing_or_null(
    spark, run, tmp_path, awkward_data, value, complaint
):
    test_df = spark.read.parquet(get_table_path(awkward_data, "test_flights")).drop(
        "distance"
    )
    test_df.selectExpr("*", value).write.parquet(str(tmp_path / "set"))
    with pytest.raises(SystemExit, match=complaint):
        run(
            "evaluate-model",
            tmp_path,
            "--test-set",
            tmp_path / "set",
            "--models",
            awkward_data,
        )
    assert not (tmp_path / "report").exists()


def test_missing_model_is_reported_in_one_line(run, tmp_path):
    with pytest.raises(SystemExit, match="no model in .*published or .*candidate"):
        run("publish-model", tmp_path)


@pytest.mark.parametrize(
    "name, inputs",
    [
        ("export-csv", ["train_flights", "test_flights"]),
        ("route-requests", ["api_requests"]),
        ("score-bodies", ["request_bodies", "models"]),
        ("explain-rejections", ["request_bodies"]),
        ("score-flights", ["flights", "models"]),
        ("write-alerts", ["api_requests"]),
        ("write-event-log", ["api_requests", "models"]),
        ("parse-logs", ["service_logs"]),
        ("report-logs", ["service_logs"]),
        ("calibrate", ["flights", "models"]),
        ("stream-bodies", ["request_bodies", "models"]),
        ("merge-runs", ["tracked_runs"]),
        ("stream-answers", ["api_requests", "models"]),
        ("stream-with-retraining", ["api_requests", "models", "flights"]),
        ("stream-counters", ["api_requests"]),
        ("stream-traffic", ["api_requests"]),
        ("stream-drift", ["api_requests"]),
        ("stream-quality", ["flights", "models"]),
    ],
)
def test_job_commits_output(run, tmp_path, awkward_data, name, inputs):
    paths = [
        awkward_data if source == "models" else get_table_path(awkward_data, source)
        for source in inputs
    ]
    run(name, *paths, tmp_path)
    assert list(tmp_path.rglob("_COMMITTED"))


def test_queries_run_by_name(spark, run, tmp_path, small_data):
    assert "class_weights: " in run("list-queries")
    run("query", "class_weights", small_data, "--output", tmp_path)
    assert Output(spark, str(tmp_path)).read("class_weights").count() == 2
    with pytest.raises(SystemExit, match="no query"):
        run("query", "nothing", small_data)


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out
