"""Promote a candidate model to serving."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row

from wheelsdown.columns import LABEL, header_name
from wheelsdown.jobs.train import train_candidate
from wheelsdown.operators.evaluation import quality
from wheelsdown.operators.scoring import Model
from wheelsdown.settings import DELAY_THRESHOLD_MINUTES, FitSettings
from wheelsdown.sources import files
from wheelsdown.sources.registry import PUBLISHED
from wheelsdown.sources.workspace import MODEL_CARD_FILE, SavedModel, Workspace


@dataclass(frozen=True)
class PublishResult:
    serving: Row
    retrained: Row
    published: SavedModel | None


def publish(
    candidate: Model, workspace: Workspace, data_set: str, now: datetime | None = None
) -> SavedModel:
    """Save the candidate to ``workspace`` as the published model and write its model card."""
    published_at = (now or datetime.now(UTC)).astimezone(UTC)
    with workspace.saving(candidate, PUBLISHED) as saved_model:
        card_lines = [
            "Arrival delay model",
            f"Published at: {published_at.isoformat()}",
            f"Target: {header_name(LABEL)} is 1 for an ARRIVAL_DELAY above "
            f"{DELAY_THRESHOLD_MINUTES} minutes",
            f"Data set: {data_set}",
            f"Model location: {saved_model.folder}",
        ]
        files.write_text(
            workspace.spark,
            f"{saved_model.folder}/{MODEL_CARD_FILE}",
            "\n".join(card_lines) + "\n",
        )
    return saved_model


def publish_if_better(
    train_df: DataFrame,
    test_df: DataFrame,
    serving_model: Model,
    workspace: Workspace,
    data_set: str,
    settings: FitSettings = FitSettings(),
) -> PublishResult:
    """Train a candidate and publish it only if its F1 on ``test_df`` beats the serving model's."""
    baseline_metrics = quality(serving_model.score(test_df)).first()
    run = train_candidate(
        train_df, test_df, workspace, settings, "retrain", baseline_metrics.f1
    )
    published = None
    if run.quality.f1 > baseline_metrics.f1:
        published = publish(
            workspace.registry().load(run.saved.model_id), workspace, data_set
        )
    return PublishResult(baseline_metrics, run.quality, published)
