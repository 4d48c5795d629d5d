"""Prepare flight data, train and publish the arrival delay model, and score and monitor requests.

MODELS is a workspace or a data directory containing the stored_models and model_terms tables.
Other inputs are Parquet unless stated otherwise. Paths may be any URI that Spark can access.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from wheelsdown.columns import SPLITS
from wheelsdown.errors import DataError
from wheelsdown.functions.metrics import METRICS
from wheelsdown.jobs import delivered_batches, monitor, serve, training_run
from wheelsdown.jobs.calibrate import fit_calibration
from wheelsdown.jobs.evaluate import evaluate, read_report
from wheelsdown.jobs.prepare import prepare_splits
from wheelsdown.jobs.publish import publish, publish_if_better
from wheelsdown.jobs.train import train_candidate, train_grid, train_per_group
from wheelsdown.operators.dataset import label_flights
from wheelsdown.operators.runs import get_latest_run_records, flatten_run_records
from wheelsdown.plans import all_queries
from wheelsdown.session import releasing_scratch, create_session_builder
from wheelsdown.settings import FitSettings, SplitSettings
from wheelsdown.sources import files
from wheelsdown.sources.event_files import open_log
from wheelsdown.sources.outputs import Output
from wheelsdown.sources.prepared import PreparedSets, read_dataset, write_dataset
from wheelsdown.sources.raw_flights import open_raw_source
from wheelsdown.sources.tables import read_with_schema, read_stream_with_schema
from wheelsdown.sources.workspace import Workspace, open_registry
from wheelsdown.streaming import figures, ingest, scoring
from wheelsdown.streaming.retraining import AdaptiveScoringStream, RetrainingPolicy

COMMANDS: dict[str, Callable] = {}
REQUESTS_TABLE = "api_requests"


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand. Parameters with defaults become options."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def prepare_data(
    spark: SparkSession,
    raw: str,
    workspace: str,
    sample_size: int | None = None,
    test_share: float = SplitSettings.test_share,
    seed: int = SplitSettings.seed,
    file_format: str = "csv",
    train_set: str | None = None,
    test_set: str | None = None,
) -> None:
    """Split raw flights (CSV or .parquet) into labelled train/test sets; optionally export them."""
    datasets = Workspace(spark, workspace).sets
    export_paths = {
        name: path for name, path in zip(SPLITS, (train_set, test_set)) if path
    }
    files.require_paths_absent(spark, *export_paths.values())
    split_settings = SplitSettings(test_share, seed)
    with releasing_scratch(spark):
        prepare_splits(
            open_raw_source(spark, raw),
            datasets,
            sample_size,
            split_settings,
            file_format,
        )
    for name, path in export_paths.items():
        write_dataset(datasets.load(name), path, file_format)
    print(datasets.current())


@command
def export_csv(spark: SparkSession, train_set: str, test_set: str, output: str) -> None:
    """Export a training set and a test set as CSV."""
    datasets = PreparedSets(spark, output)
    with releasing_scratch(spark):
        datasets.write(
            read_dataset(spark, train_set), read_dataset(spark, test_set), "csv"
        )
    print(datasets.current())


@command
def train_model(
    spark: SparkSession,
    workspace: str,
    max_iter: int = FitSettings.max_iter,
    c_value: float = FitSettings.c_value,
    class_weight: str = FitSettings.class_weight,
    run_name: str | None = None,
    train_set: str | None = None,
    test_set: str | None = None,
) -> None:
    """Train, save and track a candidate model on the given datasets (default: the workspace's)."""
    ws = Workspace(spark, workspace)
    settings = FitSettings(max_iter, c_value, class_weight)
    with releasing_scratch(spark):
        train_df = (
            read_dataset(spark, train_set) if train_set else ws.sets.load("train")
        )
        test_df = read_dataset(spark, test_set) if test_set else ws.sets.load("test")
        run = train_candidate(train_df, test_df, ws, settings, run_name)
    print(f"model {run.saved.model_id}: {_format_metrics(run.quality)}")


@command
def train_from_batches(
    spark: SparkSession,
    landing: str,
    workspace: str,
    train_set: str,
    test_set: str,
    model: str,
    metrics: str,
    report: str,
) -> None:
    """Train from every BATCH/train.csv and test.csv in a directory; write results to new paths."""
    paths = delivered_batches.Deliverables(train_set, test_set, model, metrics, report)
    result = delivered_batches.train_from_batches(
        landing, paths, Workspace(spark, workspace)
    )
    print(_format_metrics(result))


@command
def run_experiments(spark: SparkSession, workspace: str) -> None:
    """Train, save and track models over the default hyperparameter grid on workspace datasets."""
    ws = Workspace(spark, workspace)
    for run in train_grid(*map(ws.sets.load, SPLITS), ws):
        print(
            f"model {run.saved.model_id} ({run.name}): {_format_metrics(run.quality)}"
        )


@command
def list_runs(spark: SparkSession, workspace: str, newest: int = 20) -> None:
    """Show the current state of the workspace's most recent training runs."""
    records_df = Workspace(spark, workspace).runs.records()
    runs_df = get_latest_run_records(
        flatten_run_records(records_df, "converged", "model_id")
    )
    runs_df.orderBy("run_id", ascending=False).show(newest, truncate=False)


@command
def train_per_airline(spark: SparkSession, workspace: str, output: str) -> None:
    """Train and save one model per airline on the workspace datasets."""
    datasets = map(Workspace(spark, workspace).sets.load, SPLITS)
    metrics_df = train_per_group(*datasets, "airline", Output(spark, output))
    metrics_df.orderBy("train_rows", ascending=False).show()


@command
def evaluate_model(
    spark: SparkSession,
    workspace: str,
    test_set: str | None = None,
    models: str | None = None,
    report: str | None = None,
    report_file: str | None = None,
) -> None:
    """Evaluate the latest candidate. Test set, models and report paths default to the workspace."""
    ws = Workspace(spark, workspace)
    output = Output(spark, report) if report else ws.report
    files.require_paths_absent(spark, *filter(None, [report_file]))
    with releasing_scratch(spark):
        test_df = read_dataset(spark, test_set) if test_set else ws.sets.load("test")
        evaluate(
            test_df,
            open_registry(spark, models or workspace).newest_candidate(),
            output,
        )
    if report_file:
        files.write_text(spark, report_file, read_report(output))
    print(read_report(output), end="")


@command
def calibrate(spark: SparkSession, flights: str, models: str, output: str) -> None:
    """Fit and save a probability calibration for the serving model from raw flights."""
    labelled_df = label_flights(read_with_schema(spark, flights, "flights"))
    target = Output(spark, output)
    fit_calibration(labelled_df, open_registry(spark, models).serving(), target)
    print(target.current())


@command
def publish_model(
    spark: SparkSession,
    workspace: str,
    models: str | None = None,
    model_id: int | None = None,
    data_set: str | None = None,
) -> None:
    """Publish the latest candidate, or the model with the given ID, with a model card."""
    registry_path = models or workspace
    registry = open_registry(spark, registry_path)
    model = (
        registry.newest_candidate() if model_id is None else registry.require(model_id)
    )
    print(publish(model, Workspace(spark, workspace), data_set or registry_path).folder)


@command
def retrain(spark: SparkSession, workspace: str) -> None:
    """Train a candidate and publish it only if its F1 score exceeds the serving model's."""
    ws = Workspace(spark, workspace)
    datasets = map(ws.sets.load, SPLITS)
    comparison = publish_if_better(
        *datasets, ws.registry().serving(), ws, ws.sets.current()
    )
    print(
        f"serving: {_format_metrics(comparison.serving)}\nretrained: {_format_metrics(comparison.retrained)}"
    )
    print(
        comparison.published.folder
        if comparison.published
        else "The serving model stays."
    )


@command
def run(
    spark: SparkSession, raw: str, workspace: str, sample_size: int | None = None
) -> None:
    """Run data preparation, training and evaluation end to end."""
    ws = Workspace(spark, workspace)
    training_run.prepare_train_evaluate(
        open_raw_source(spark, raw), ws, sample_size=sample_size
    )
    print(read_report(ws.report), end="")


@command
def gated_run(
    spark: SparkSession, raw: str, workspace: str, sample_size: int | None = None
) -> None:
    """Prepare, train, evaluate and publish with quality gates. Exit with status 1 if one fails."""
    job = training_run.GatedRun(
        open_raw_source(spark, raw),
        Workspace(spark, workspace),
        sample_size=sample_size,
    )
    results = job.run()
    training_run.step_results_to_df(spark, results).show(truncate=False)
    if failure := training_run.first_failure(results):
        raise SystemExit(f"{failure.step} failed: {failure.error}")


@command
def route_requests(spark: SparkSession, calls: str, output: str) -> None:
    """Route prediction requests to an accepted table or a quarantine table."""
    print(
        serve.route_requests(
            read_with_schema(spark, calls, REQUESTS_TABLE), Output(spark, output)
        ).current()
    )


@command
def score_requests(spark: SparkSession, calls: str, models: str, output: str) -> None:
    """Score a table of prediction requests with the serving model."""
    requests_df = read_with_schema(spark, calls, REQUESTS_TABLE)
    model = open_registry(spark, models).serving()
    print(serve.answer_requests(requests_df, model, Output(spark, output)).current())


@command
def score_bodies(spark: SparkSession, bodies: str, models: str, output: str) -> None:
    """Score a table of raw JSON request bodies with the serving model."""
    bodies_df = read_with_schema(spark, bodies, "request_bodies")
    model = open_registry(spark, models).serving()
    print(serve.answer_bodies(bodies_df, model, Output(spark, output)).current())


@command
def explain_rejections(spark: SparkSession, bodies: str, output: str) -> None:
    """Write a JSON error response for each raw request body that fails validation."""
    bodies_df = read_with_schema(spark, bodies, "request_bodies")
    print(serve.quarantine_rejected_bodies(bodies_df, Output(spark, output)).current())


@command
def score_flights(spark: SparkSession, flights: str, models: str, output: str) -> None:
    """Score a table of raw flights with the serving model."""
    optional_columns = "flight_year", "arrival_delay", "cancelled", "diverted"
    flights_df = read_with_schema(spark, flights, "flights", optional=optional_columns)
    model = open_registry(spark, models).serving()
    print(serve.score_flights(flights_df, model, Output(spark, output)).current())


@command
def write_alerts(spark: SparkSession, calls: str, output: str) -> None:
    """Write anomaly and drift alerts for a table of API requests."""
    print(
        monitor.write_alerts(
            read_with_schema(spark, calls, REQUESTS_TABLE), Output(spark, output)
        ).current()
    )


@command
def write_event_log(spark: SparkSession, calls: str, models: str, output: str) -> None:
    """Write the event log for a table of API requests as JSON Lines."""
    requests_df = read_with_schema(spark, calls, REQUESTS_TABLE)
    model = open_registry(spark, models).serving()
    print(monitor.write_event_log(requests_df, model, Output(spark, output)).current())


@command
def parse_logs(spark: SparkSession, lines: str, output: str) -> None:
    """Parse a log table or a job's event log into typed events and unparsed lines."""
    print(monitor.parse_logs(open_log(spark, lines), Output(spark, output)).current())


@command
def report_logs(spark: SparkSession, lines: str, output: str) -> None:
    """Aggregate a log table or a job's event log by day and by validation error."""
    print(
        monitor.write_log_reports(
            open_log(spark, lines), Output(spark, output)
        ).current()
    )


@command
def merge_runs(spark: SparkSession, records: str, output: str) -> None:
    """Upsert training run records into a table holding the latest state of each run."""
    records_df = read_with_schema(spark, records, "tracked_runs")
    print(monitor.merge_run_records(records_df, Output(spark, output)).current())


@command
def stream_raw_files(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> None:
    """Ingest and label raw CSV files from a landing directory, each exactly once."""
    ingest.ingest_raw_files(
        landing, Output(spark, output), interval=interval
    ).awaitTermination()


@command
def stream_answers(
    spark: SparkSession,
    landing: str,
    models: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Score and log prediction requests from a landing directory, each exactly once."""
    requests_df = read_stream_with_schema(spark, landing, REQUESTS_TABLE)
    model = open_registry(spark, models).serving()
    scoring.score_stream(
        requests_df, model, Output(spark, output), interval=interval
    ).awaitTermination()


@command
def stream_bodies(
    spark: SparkSession,
    landing: str,
    models: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Respond to and log raw JSON request bodies from a landing directory, each exactly once."""
    bodies_df = read_stream_with_schema(spark, landing, "request_bodies")
    model = open_registry(spark, models).serving()
    scoring.serve_bodies(
        bodies_df, model, Output(spark, output), interval=interval
    ).awaitTermination()


@command
def stream_with_retraining(
    spark: SparkSession,
    landing: str,
    models: str,
    raw: str,
    output: str,
    streak: int = RetrainingPolicy.streak,
    pause_days: float = RetrainingPolicy.pause.days,
    interval: str | None = None,
) -> None:
    """Score streaming requests; on sustained drift, retrain on raw flights and switch models."""
    policy = RetrainingPolicy(streak, timedelta(days=pause_days))
    registry = open_registry(spark, models)
    job = AdaptiveScoringStream(
        registry, lambda: open_raw_source(spark, raw), output, policy
    )
    job.start(
        read_stream_with_schema(spark, landing, REQUESTS_TABLE), interval
    ).awaitTermination()
    job.await_training()


@command
def stream_counters(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> None:
    """Update per-server counters as API requests arrive in a landing directory."""
    requests_df = read_stream_with_schema(spark, landing, REQUESTS_TABLE)
    figures.start_counters_stream(
        requests_df, Output(spark, output), interval
    ).awaitTermination()


@command
def stream_traffic(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> None:
    """Update hourly traffic metrics as API requests arrive in a landing directory."""
    requests_df = read_stream_with_schema(spark, landing, REQUESTS_TABLE)
    target = Output(spark, output)
    figures.start_hourly_traffic_stream(
        requests_df, target, interval
    ).awaitTermination()


@command
def stream_drift(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> None:
    """Update per-server drift windows as API requests arrive in a landing directory."""
    requests_df = read_stream_with_schema(spark, landing, REQUESTS_TABLE)
    figures.start_drift_windows_stream(
        requests_df, Output(spark, output), interval=interval
    ).awaitTermination()


@command
def stream_quality(
    spark: SparkSession,
    landing: str,
    models: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Update the serving model's monthly metrics as flights arrive in a landing directory."""
    flights_df = read_stream_with_schema(spark, landing, "flights")
    model = open_registry(spark, models).serving()
    figures.start_model_quality_stream(
        flights_df, model, Output(spark, output), interval
    ).awaitTermination()


@command
def current(spark: SparkSession, output: str) -> None:
    """Print the directory containing the current version of an output."""
    print(Output(spark, output).current())


@command
def list_queries(spark: SparkSession) -> None:
    """List the built-in queries."""
    for name, function in all_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


@command
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in query on a data directory and write the result or show its first rows."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"There is no query {name!r}; list-queries names them all.")
    result_df = queries[name](spark, data_dir)
    if output:
        print(Output(spark, output).replace({name: result_df}).current())
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wheelsdown", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            arg_type = (
                typing.get_args(parameter.annotation) or [parameter.annotation]
            )[0]
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, type=arg_type, metavar=parameter.name.upper()
                )
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    name = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wheelsdown").setLevel(logging.INFO)
    try:
        COMMANDS[name](
            create_session_builder(f"wheelsdown {name}").getOrCreate(), **args
        )
    except (DataError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"{name}: {error}") from error


def _format_metrics(metrics) -> str:
    return ", ".join(f"{name} {metrics[name]:.4f}" for name in METRICS)
