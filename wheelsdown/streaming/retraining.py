"""Score continuously, retrain on persistent drift, and swap in the new model between batches."""

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wheelsdown.jobs.publish import publish
from wheelsdown.jobs.training_run import GatedRun, first_failure
from wheelsdown.operators.drift import detect_persistent_drift
from wheelsdown.operators.validation import with_validation_result
from wheelsdown.settings import DriftSettings
from wheelsdown.sources import files
from wheelsdown.sources.outputs import Output
from wheelsdown.sources.raw_flights import RawFlightSource
from wheelsdown.sources.registry import ModelRegistry
from wheelsdown.sources.workspace import Workspace
from wheelsdown.streaming.batches import start
from wheelsdown.streaming.scoring import ARRIVAL_ORDER, BatchScorer

logger = logging.getLogger(__name__)

OUTCOME_FILE = "outcome.json"


@dataclass(frozen=True)
class RetrainingPolicy:
    """Triggers retraining when ``streak`` consecutive requests on one server show drift.

    ``pause`` is the cooldown after an attempt, successful or not: requests received within it
    cannot trigger another.
    """

    streak: int = 20
    pause: timedelta = timedelta(days=30)


class AdaptiveScoringStream:
    """A scoring stream that automatically retrains its model.

    Training runs on a background thread while the current model keeps serving requests. It uses
    a separate workspace: only a model that passes all quality gates is published to ``serving``,
    and a failed or interrupted attempt does not affect the stream.
    """

    def __init__(
        self,
        registry: ModelRegistry,
        flight_source_factory: Callable[[], RawFlightSource],
        root: str,
        policy: RetrainingPolicy = RetrainingPolicy(),
        drift: DriftSettings = DriftSettings(),
    ):
        self.spark = registry.catalog.sparkSession
        self.answers = Output(self.spark, f"{root}/answers")
        self.attempts = Output(self.spark, f"{root}/attempts")
        self.training = Workspace(self.spark, f"{root}/training")
        self.serving = Workspace(
            self.spark, f"{root}/serving", ids_above=registry.highest_id()
        )
        self._model = registry.serving()
        self._open_flights = flight_source_factory
        self._policy = policy
        self._scorer = BatchScorer(drift, history=policy.streak)
        self._trainer = ThreadPoolExecutor(1)
        self._attempt: Future | None = None

    def start(self, calls: DataFrame, interval: str | None = None) -> StreamingQuery:
        validated = with_validation_result(calls)
        return start(
            validated, self.answers, self._answer, interval, once_per="request_id"
        )

    def await_training(self) -> None:
        if self._attempt:
            self._attempt.result()

    def _answer(
        self, batch: DataFrame, batch_dir: str, previous_dir: str | None
    ) -> None:
        published_id = self.serving.published.last_number()
        if published_id and published_id != self._model.model_id:
            self._model = self.serving.registry().load(published_id)
        request_history = self._scorer.answer_calls(
            batch, self._model, batch_dir, previous_dir
        )
        if self._attempt is None or self._attempt.done():
            if self._attempt and (error := self._attempt.exception()):
                logger.error(
                    "The outcome of a retraining could not be recorded", exc_info=error
                )
            self._attempt = None
            if trigger_request := self._cause(request_history):
                self._attempt = self._trainer.submit(self._retrain, trigger_request)

    def _cause(self, request_history: DataFrame) -> Row | None:
        """Return the batch's first request with persistent drift outside the cooldown, if any."""
        candidates = detect_persistent_drift(
            request_history, self._policy.streak, ARRIVAL_ORDER, self._scorer.drift
        )
        if self.attempts.exists():
            last_outcome = files.read_json(
                self.spark, f"{self.attempts.current()}/{OUTCOME_FILE}"
            )
            resume_at = (
                datetime.fromisoformat(last_outcome["received_at"]) + self._policy.pause
            )
            candidates = candidates.filter(
                f"received_at >= TIMESTAMP_NTZ '{resume_at}'"
            )
        return candidates.filter(col("turn") == 0).orderBy(*ARRIVAL_ORDER).first()

    def _retrain(self, trigger_request: Row) -> None:
        logger.info(
            "Drift persists on server %s; retraining", trigger_request.server_id
        )
        outcome = {
            "request_id": trigger_request.request_id,
            "server_id": trigger_request.server_id,
            "received_at": trigger_request.received_at.isoformat(),
        }
        try:
            outcome |= self._train_and_publish()
        except Exception as error:
            logger.exception("Retraining failed; the serving model stays")
            outcome["error"] = repr(error)
        with self.attempts.new_version() as version_dir:
            files.write_json(self.spark, f"{version_dir}/{OUTCOME_FILE}", outcome)

    def _train_and_publish(self) -> dict:
        source = self._open_flights()
        if failure := first_failure(GatedRun(source, self.training).run()):
            return {"failed_step": failure.step}
        published_model = publish(
            self.training.registry().serving(), self.serving, source.name
        )
        return {"model_id": published_model.model_id}
