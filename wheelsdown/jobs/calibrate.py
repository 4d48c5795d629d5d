"""Calibrate predicted probabilities, which class weighting inflates, against observed outcomes."""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from wheelsdown.columns import LABEL
from wheelsdown.errors import DataError
from wheelsdown.operators.scoring import Model
from wheelsdown.session import checkpoint
from wheelsdown.sources import files
from wheelsdown.sources.outputs import Output

CURVE = "curve"
INFO_FILE = "calibration.json"


def fit_calibration(labelled_df: DataFrame, model: Model, output: Output) -> None:
    """Fit and save a calibration curve for the model using isotonic regression.

    Flights are pre-aggregated by predicted probability, so heavily duplicated flights do not
    cause task skew. The model itself is not modified.
    """
    delay_rates = model.score(labelled_df).groupBy("probability")
    delay_rates = checkpoint(
        delay_rates.agg(avg(LABEL).alias("rate"), count("*").alias("flights"))
    )
    if delay_rates.isEmpty():
        raise DataError("There is no usable flight to learn a correction from")
    regression = IsotonicRegression(
        featuresCol="probability",
        labelCol="rate",
        weightCol="flights",
        predictionCol="calibrated_probability",
    )
    with output.new_version() as version_dir:
        regression.fit(delay_rates).save(f"{version_dir}/{CURVE}")
        files.write_json(
            output.spark, f"{version_dir}/{INFO_FILE}", {"model_id": model.model_id}
        )


@dataclass(frozen=True)
class Correction:
    """A saved calibration curve, piecewise linear in the fitted range and constant outside it."""

    model_id: int | None
    curve: IsotonicRegressionModel

    @classmethod
    def load(cls, output: Output) -> "Correction":
        version_dir = output.current()
        model_id = files.read_json(output.spark, f"{version_dir}/{INFO_FILE}")[
            "model_id"
        ]
        return cls(model_id, IsotonicRegressionModel.load(f"{version_dir}/{CURVE}"))

    def score(self, flights_df: DataFrame, model: Model) -> DataFrame:
        """Score flights with ``model`` and add a ``calibrated_probability`` column.

        Raises ``DataError`` if the calibration was fitted for a different model.
        """
        if model.model_id != self.model_id:
            raise DataError(
                f"The correction is for model {self.model_id}, not {model.model_id}"
            )
        return self.curve.transform(model.score(flights_df))
