"""Append-only log of training runs, based on the ``tracked_runs`` table schema."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.settings import FitSettings
from wheelsdown.sources import files
from wheelsdown.sources.tables import SCHEMAS

DEFAULT_EXPERIMENT = "arrival-delay"
RECORD_SCHEMA = (
    f"{SCHEMAS['tracked_runs']}, iterations int, converged boolean, "
    "model_id bigint, model_path string, metrics_path string"
)


def utc_now() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="milliseconds")


@dataclass(frozen=True)
class RunLog:
    """A run log that stores each record in its own JSON file to allow concurrent writers."""

    spark: SparkSession
    location: str
    experiment: str = DEFAULT_EXPERIMENT

    @contextmanager
    def track(self, run_name: str | None, settings: FitSettings) -> Iterator[dict]:
        """Log a run as RUNNING on entry, then as FINISHED or FAILED on exit.

        Fields added to the yielded dict are included in the final record.
        """
        run = {
            "run_id": time.time_ns() // 1000,
            "experiment": self.experiment,
            "run_name": run_name,
            **asdict(settings),
        }
        self._append(run, 1, "RUNNING")
        status = "FAILED"
        try:
            yield run
            status = "FINISHED"
        finally:
            self._append(run, 2, status)

    def records(self) -> DataFrame:
        return self.spark.read.json(self.location, RECORD_SCHEMA, mode="FAILFAST")

    def _append(self, run: dict, revision: int, status: str) -> None:
        now = utc_now()
        update = {
            "revision": revision,
            "run_status": status,
            "recorded_at": now,
            "stored_at": now,
        }
        path = f"{self.location}/{run['run_id']}-{revision}.json"
        files.write_json(self.spark, path, run | update)
