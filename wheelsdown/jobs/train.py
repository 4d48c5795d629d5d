"""Train and evaluate models, save them as candidates and track each as a run."""

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from wheelsdown.functions.metrics import METRICS
from wheelsdown.operators.evaluation import quality
from wheelsdown.operators.fitting import FitResult, fit_models
from wheelsdown.operators.group_models import (
    fit_groups,
    evaluate_groups,
    get_trainable_groups,
)
from wheelsdown.session import run_concurrently
from wheelsdown.settings import STANDARD_GRID, FitSettings
from wheelsdown.sources import files
from wheelsdown.sources.outputs import Output
from wheelsdown.sources.registry import CANDIDATE
from wheelsdown.sources.workspace import (
    METRICS_FILE,
    TERMS_TABLE,
    SavedModel,
    Workspace,
)


@dataclass(frozen=True)
class TrainedRun:
    name: str | None
    fit: FitResult
    quality: Row
    saved: SavedModel


def train_candidate(
    train_df: DataFrame,
    test_df: DataFrame,
    workspace: Workspace,
    settings: FitSettings = FitSettings(),
    run_name: str | None = None,
    baseline_f1: float | None = None,
) -> TrainedRun:
    return train_grid(train_df, test_df, workspace, {run_name: settings}, baseline_f1)[
        0
    ]


def train_grid(
    train_df: DataFrame,
    test_df: DataFrame,
    workspace: Workspace,
    grid: Mapping[str | None, FitSettings] = STANDARD_GRID,
    baseline_f1: float | None = None,
) -> list[TrainedRun]:
    """Train, track and save one model per ``grid`` entry. The last becomes the latest candidate.

    A candidate whose F1 does not exceed ``baseline_f1`` is marked as rejected and is never served
    unless explicitly published.
    """
    spark = workspace.spark
    runs = []
    with ExitStack() as stack:
        records = [
            stack.enter_context(workspace.runs.track(*entry)) for entry in grid.items()
        ]
        fits = fit_models(train_df, list(grid.values()))
        results = run_concurrently(
            spark, lambda fit: quality(fit.model.score(test_df)).first(), fits
        )
        for name, record, fit, result in zip(grid, records, fits, results):
            scores = {metric: result[metric] for metric in METRICS}
            is_rejected = baseline_f1 is not None and result.f1 <= baseline_f1
            with workspace.saving(fit.model, CANDIDATE, is_rejected) as saved_model:
                metrics_path = f"{saved_model.folder}/{METRICS_FILE}"
                files.write_json(spark, metrics_path, scores, indent=4)
            record.update(
                scores=scores,
                iterations=fit.iterations,
                converged=fit.converged,
                model_id=saved_model.model_id,
                model_path=saved_model.folder,
                metrics_path=metrics_path,
            )
            runs.append(TrainedRun(name, fit, result, saved_model))
    return runs


def train_per_group(
    train_df: DataFrame,
    test_df: DataFrame,
    group_column: str,
    output: Output,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Train one model per group, save them in a single terms table and evaluate the saved models."""
    groups = get_trainable_groups(train_df, group_column)
    output.replace({TERMS_TABLE: fit_groups(train_df, groups, settings)})
    return evaluate_groups(test_df, groups, output.read(TERMS_TABLE))
