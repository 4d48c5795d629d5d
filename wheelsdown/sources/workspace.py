"""The workspace folder where training jobs store datasets, models, reports and run records."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from wheelsdown.operators.scoring import Model
from wheelsdown.session import make_scratch_path
from wheelsdown.sources import files
from wheelsdown.sources.outputs import Output
from wheelsdown.sources.prepared import PreparedSets
from wheelsdown.sources.registry import CANDIDATE, PUBLISHED, ModelRegistry
from wheelsdown.sources.run_log import RunLog, utc_now
from wheelsdown.sources.tables import SCHEMAS, get_table_path

TERMS_TABLE = "terms"
MODEL_INFO_FILE = "model.json"
METRICS_FILE = "metrics.json"
MODEL_CARD_FILE = "model_card.txt"
REPORT_FILE = "report.txt"

_INFO_SCHEMA = f"{SCHEMAS['stored_models']}, source_model_id bigint, rejected boolean"


@dataclass(frozen=True)
class SavedModel:
    model_id: int
    folder: str


class Workspace:
    """Storage for training artifacts.

    New model ids are greater than ``ids_above`` to avoid collisions with ids used elsewhere.
    """

    def __init__(self, spark: SparkSession, root: str, ids_above: int = 0):
        root = files.get_qualified_uri(spark, root)
        self.spark = spark
        self.ids_above = ids_above
        self.sets = PreparedSets(spark, f"{root}/sets")
        self.candidate = Output(spark, f"{root}/{CANDIDATE}")
        self.published = Output(spark, f"{root}/{PUBLISHED}")
        self.report = Output(spark, f"{root}/report")
        self.rejects = Output(spark, f"{root}/rejects")
        self.runs = RunLog(spark, f"{root}/runs")

    def withdraw_outputs(self) -> None:
        """Withdraw all datasets, models, metrics, reports and model cards, keeping run records."""
        for output in (self.published, self.report, self.candidate, self.sets):
            output.withdraw()

    @contextmanager
    def saving(
        self, model: Model, stage: str, rejected: bool = False
    ) -> Iterator[SavedModel]:
        """Save a model under a new id, committing it on exit with any files added to its folder."""
        output = {CANDIDATE: self.candidate, PUBLISHED: self.published}[stage]
        used_ids = [
            self.candidate.last_number(),
            self.published.last_number(),
            model.model_id or 0,
        ]
        model_id = max(self.ids_above, *used_ids) + 1
        with output.new_version(model_id) as folder:
            terms_df = model.terms.withColumn("model_id", lit(model_id).cast("bigint"))
            terms_df.write.parquet(f"{folder}/{TERMS_TABLE}")
            metadata = {
                "model_id": model_id,
                "stage": stage,
                "saved_at": utc_now(),
                "source_model_id": model.model_id,
                "rejected": rejected,
            }
            files.write_json(self.spark, f"{folder}/{MODEL_INFO_FILE}", metadata)
            yield SavedModel(model_id, folder)

    def registry(self) -> ModelRegistry:
        folders = self.published.versions() + self.candidate.versions()
        location_label = f"{self.published.location} or {self.candidate.location}"
        if not folders:
            raise FileNotFoundError(f"There is no model in {location_label}")
        catalog_reader = self.spark.read.schema(_INFO_SCHEMA)
        terms_reader = self.spark.read.schema(SCHEMAS["model_terms"])
        return ModelRegistry(
            location_label,
            catalog_reader.json([f"{folder}/{MODEL_INFO_FILE}" for folder in folders]),
            terms_reader.parquet(*[f"{folder}/{TERMS_TABLE}" for folder in folders]),
        )


def create_scratch_workspace(spark: SparkSession, ids_above: int = 0) -> Workspace:
    return Workspace(spark, make_scratch_path(spark, "workspace"), ids_above)


def open_registry(spark: SparkSession, location: str) -> ModelRegistry:
    """Open a registry from a data folder's two model tables, falling back to a workspace."""
    if files.exists(spark, get_table_path(location, "stored_models")):
        return ModelRegistry.from_tables(spark, location)
    return Workspace(spark, location).registry()
