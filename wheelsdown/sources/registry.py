"""Model registry: a catalog of model ids and stages, plus one table of all model terms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, collect_list, desc, explode, lit

from wheelsdown.operators.scoring import Model, score_by_key
from wheelsdown.session import spread
from wheelsdown.sources.tables import read_table, get_table_path

PUBLISHED = "published"
CANDIDATE = "candidate"


@dataclass(frozen=True)
class ModelRegistry:
    """A registry of saved models. A higher ``model_id`` means a newer model."""

    location: str
    catalog: DataFrame
    terms: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "ModelRegistry":
        tables = [
            read_table(spark, data_dir, name)
            for name in ("stored_models", "model_terms")
        ]
        return cls(data_dir, *tables)

    def serving(self) -> Model:
        """Return the latest published model, falling back to the latest non-rejected candidate."""
        eligible_df = self.catalog
        if "rejected" in eligible_df.columns:
            eligible_df = eligible_df.filter("rejected IS NOT TRUE")
        return self._newest(eligible_df, PUBLISHED, CANDIDATE)

    def newest_candidate(self) -> Model:
        return self._newest(self.catalog, CANDIDATE)

    def load(self, model_id: int) -> Model:
        return Model.from_terms(
            self.terms.filter(col("model_id") == model_id), model_id
        )

    def require(self, model_id: int) -> Model:
        """Load a model, raising ``FileNotFoundError`` if its id is not in the catalog."""
        if self.catalog.filter(col("model_id") == model_id).isEmpty():
            raise FileNotFoundError(f"There is no model {model_id} in {self.location}")
        return self.load(model_id)

    def highest_id(self) -> int:
        return self.catalog.agg(F.max("model_id")).first()[0] or 0

    def export(self, model_id: int, folder: str) -> None:
        """Write one model as the two tables that ``from_tables`` reads."""
        for name, df in (("model_terms", self.terms), ("stored_models", self.catalog)):
            df.filter(col("model_id") == model_id).write.parquet(
                get_table_path(folder, name)
            )

    def score_with_all(self, flights_df: DataFrame) -> DataFrame:
        """Score flights with every saved model, returning one row per flight and ``model_id``."""
        model_ids = self.catalog.agg(collect_list("model_id")).scalar()
        per_model_df = spread(flights_df).withColumn("model_id", model_ids)
        per_model_df = per_model_df.withColumn("model_id", explode("model_id"))
        return score_by_key(per_model_df, self.terms, "model_id")

    def _newest(self, catalog_df: DataFrame, *stages: str) -> Model:
        """Return the latest model from the first non-empty stage in ``stages``."""
        stage_rank = array_position(lit(list(stages)), col("stage"))
        latest_row = (
            catalog_df.filter(stage_rank > 0)
            .orderBy(stage_rank, desc("model_id"))
            .first()
        )
        if latest_row is None:
            description = " and no ".join(f"{stage} model" for stage in stages)
            raise FileNotFoundError(f"There is no {description} in {self.location}")
        return self.load(latest_row.model_id)
