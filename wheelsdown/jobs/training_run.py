"""End-to-end training pipelines from raw flights to a model, with or without data-quality gates."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession

from wheelsdown.columns import SPLITS
from wheelsdown.errors import DataError, MissingColumnsError
from wheelsdown.jobs.evaluate import evaluate, read_report
from wheelsdown.jobs.prepare import prepare_splits
from wheelsdown.jobs.publish import publish
from wheelsdown.jobs.train import train_candidate
from wheelsdown.session import releasing_scratch, create_local_dataframe
from wheelsdown.settings import FitSettings
from wheelsdown.sources.raw_flights import RawFlightSource
from wheelsdown.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# With fewer flights, a 20% test split cannot contain both classes.
MIN_USABLE_FLIGHTS = 6


def prepare_train_evaluate(
    source: RawFlightSource,
    workspace: Workspace,
    settings: FitSettings = FitSettings(),
    sample_size: int | None = None,
) -> Row:
    """Write the training and test sets, train a candidate and evaluate the saved model."""
    with releasing_scratch(workspace.spark):
        # Use a copy so the caller's source does not cache references to tables staged here.
        prepare_splits(replace(source), workspace.sets, sample_size)
    train_df, test_df = map(workspace.sets.load, SPLITS)
    run = train_candidate(train_df, test_df, workspace, settings)
    return evaluate(
        test_df, workspace.registry().load(run.saved.model_id), workspace.report
    )


@dataclass(frozen=True)
class StepResult:
    step: str
    status: str
    row_count: int | None = None
    f1: float | None = None
    error: Exception | None = None


class GatedRun:
    """Prepare, train, evaluate and publish, validating each stage's output before the next.

    Stages exchange data only through the workspace. Previous outputs are invalidated first, so
    stale data from an earlier run can never pass a quality gate. Failed steps are not retried.
    """

    def __init__(
        self,
        source: RawFlightSource,
        workspace: Workspace,
        settings: FitSettings = FitSettings(),
        sample_size: int | None = None,
    ):
        self.source = source
        self.workspace = workspace
        self.settings = settings
        self.sample_size = sample_size
        self._checked_model = None

    def run(self) -> list[StepResult]:
        """Run the steps in order. After a failure, the remaining steps are marked 'skipped'."""
        original_source, self.source = self.source, replace(self.source)
        try:
            with releasing_scratch(self.workspace.spark):
                return self._run_steps()
        finally:
            # Restore the original, since the copy references staged tables that are now deleted.
            self.source = original_source

    def _run_steps(self) -> list[StepResult]:
        steps = [
            self.clean_previous_outputs,
            self.check_raw_data_exists,
            self.check_raw_data_format,
            self.prepare_data,
            self.check_processed_data_format,
            self.train_model,
            self.check_model_artifact,
            self.evaluate_model,
            self.check_metrics_artifact,
            self.save_model,
        ]
        results = []
        for step in steps:
            try:
                results.append(StepResult(step.__name__, "success", **(step() or {})))
            except Exception as error:
                is_unexpected = not isinstance(error, DataError)
                logger.error(
                    "Step %s failed: %s", step.__name__, error, exc_info=is_unexpected
                )
                results.append(StepResult(step.__name__, "failed", error=error))
                break
        return results + [
            StepResult(step.__name__, "skipped") for step in steps[len(results) :]
        ]

    def clean_previous_outputs(self) -> None:
        self.workspace.withdraw_outputs()

    def check_raw_data_exists(self) -> dict:
        row_count = self.source.row_count()
        if row_count == 0:
            raise DataError(f"{self.source.name} holds no flights")
        return {"row_count": row_count}

    def check_raw_data_format(self) -> None:
        self.source.require_columns()

    def prepare_data(self) -> dict:
        prepare_splits(self.source, self.workspace.sets, self.sample_size)
        train_df, test_df = map(self.workspace.sets.load, SPLITS)
        row_count = train_df.union(test_df).count()
        if row_count < MIN_USABLE_FLIGHTS:
            raise DataError(f"{self.source.name} holds only {row_count} usable flights")
        return {"row_count": row_count}

    def check_processed_data_format(self) -> None:
        for split in SPLITS:
            if missing := self.workspace.sets.missing_columns(split):
                raise MissingColumnsError(f"The {split} set", missing)
            if self.workspace.sets.load(split).isEmpty():
                raise DataError(f"The {split} set is empty")

    def train_model(self) -> dict:
        train_df, test_df = map(self.workspace.sets.load, SPLITS)
        run = train_candidate(
            train_df, test_df, self.workspace, self.settings, run_name="gated"
        )
        return {"row_count": run.fit.train_rows}

    def check_model_artifact(self) -> None:
        model = self.workspace.registry().newest_candidate()
        if model.size_bytes == 0:
            raise DataError(
                f"The model in {self.workspace.candidate.location} has no terms"
            )
        self._checked_model = model

    def evaluate_model(self) -> dict:
        test_df = self.workspace.sets.load("test")
        result = evaluate(test_df, self._checked_model, self.workspace.report)
        return {"row_count": result.test_rows, "f1": result.f1}

    def check_metrics_artifact(self) -> None:
        if not read_report(self.workspace.report):
            raise DataError(f"The report in {self.workspace.report.location} is empty")

    def save_model(self) -> None:
        publish(self._checked_model, self.workspace, self.source.name)


def first_failure(results: list[StepResult]) -> StepResult | None:
    return next((result for result in results if result.status == "failed"), None)


def step_results_to_df(spark: SparkSession, results: list[StepResult]) -> DataFrame:
    rows = [
        (step_no, r.step, r.status, r.row_count, r.f1)
        for step_no, r in enumerate(results, start=1)
    ]
    schema = "step_no int, step string, status string, row_count bigint, f1 double"
    return create_local_dataframe(spark, rows, schema)


def run_attempts(sources: Sequence[RawFlightSource], workspace: Workspace) -> DataFrame:
    """Run the gated pipeline on each source in order and summarize each attempt and its outputs."""
    rows = []
    for attempt, source in enumerate(sources, start=1):
        failure = first_failure(GatedRun(source, workspace).run())
        has_missing_columns = failure is not None and isinstance(
            failure.error, MissingColumnsError
        )
        datasets = workspace.sets
        rows.append(
            (
                attempt,
                failure and failure.step,
                failure.error.columns if has_missing_columns else [],
                *[
                    datasets.load(split).count() if datasets.exists() else None
                    for split in SPLITS
                ],
                workspace.report.exists(),
                workspace.published.exists(),
            )
        )
    schema = (
        "attempt int, failed_step string, missing_columns array<string>, train_rows bigint, "
        "test_rows bigint, report_present boolean, model_published boolean"
    )
    return create_local_dataframe(workspace.spark, rows, schema)
