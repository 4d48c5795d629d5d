"""Evaluate saved models on labelled flights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from wheelsdown.columns import LABEL
from wheelsdown.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    metric_columns,
)
from wheelsdown.jobs.calibrate import Correction, fit_calibration
from wheelsdown.jobs.evaluate import evaluate, read_report
from wheelsdown.operators import evaluation
from wheelsdown.operators.dataset import label_flights
from wheelsdown.session import create_local_dataframe
from wheelsdown.sources.outputs import create_scratch_output
from wheelsdown.sources.registry import ModelRegistry
from wheelsdown.sources.tables import read_table


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest candidate's test set report; return its confusion counts and metrics."""
    model = ModelRegistry.from_tables(spark, data_dir).newest_candidate()
    test = read_table(spark, data_dir, "test_flights")
    result = evaluate(test, model, create_scratch_output(spark, "report"))
    schema = f"model_id bigint, {evaluation.QUALITY_SCHEMA}"
    return create_local_dataframe(spark, [(model.model_id, *result)], schema)


def report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest candidate's test set report; return its numbered lines."""
    model = ModelRegistry.from_tables(spark, data_dir).newest_candidate()
    report = create_scratch_output(spark, "report")
    evaluate(read_table(spark, data_dir, "test_flights"), model, report)
    lines = enumerate(read_report(report).splitlines(), start=1)
    return create_local_dataframe(spark, lines, "line_no int, line_text string")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest candidate's per-class precision, recall, F1 and support, with averages."""
    model = ModelRegistry.from_tables(spark, data_dir).newest_candidate()
    scored = model.score(read_table(spark, data_dir, "test_flights"))
    return evaluation.class_report(scored.agg(*confusion_counts()))


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by test F1, scoring in a single pass; ties go to the newer model."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    scored = registry.score_with_all(read_table(spark, data_dir, "test_flights"))
    rank_window = Window.orderBy(desc("f1"), desc("model_id"))
    return (
        registry.catalog.select("model_id", "stage")
        .join(scored.groupBy("model_id").agg(*confusion_counts()), "model_id", "left")
        .fillna(0, list(CONFUSION_COLUMNS))
        .withColumns(metric_columns())
        .withColumn("f1_rank", row_number().over(rank_window))
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's exact ROC AUC and log loss on the test set."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    scored = registry.score_with_all(read_table(spark, data_dir, "test_flights"))
    return (
        registry.catalog.select("model_id")
        .join(
            evaluation.ranking_quality(scored, "model_id", "row_id"), "model_id", "left"
        )
        .fillna(0, ["positives", "negatives"])
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the serving model on the test set at decision thresholds from 5% to 95%."""
    model = ModelRegistry.from_tables(spark, data_dir).serving()
    return evaluation.threshold_sweep(
        model.score(read_table(spark, data_dir, "test_flights"))
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's feature importance on the test set."""
    model = ModelRegistry.from_tables(spark, data_dir).serving()
    return evaluation.feature_importance(
        model.score(read_table(spark, data_dir, "test_flights"))
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the serving model by airline, origin and month to find underperforming segments."""
    dimensions = ["airline", "origin_airport", "flight_month"]
    return evaluation.evaluate_by_segment(
        _score_historical_flights(spark, data_dir), dimensions
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving model's predicted probabilities with observed delay rates per bin."""
    return evaluation.calibration(_score_historical_flights(spark, data_dir))


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the serving model's test set probabilities with a curve fitted on all flights."""
    model = ModelRegistry.from_tables(spark, data_dir).serving()
    output = create_scratch_output(spark, "calibration")
    fit_calibration(
        label_flights(read_table(spark, data_dir, "flights")), model, output
    )
    scored = Correction.load(output).score(
        read_table(spark, data_dir, "test_flights"), model
    )
    probability_columns = "probability", "calibrated_probability"
    return scored.select("row_id", LABEL, model.id_column(), *probability_columns)


def _score_historical_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    model = ModelRegistry.from_tables(spark, data_dir).serving()
    return model.score(label_flights(read_table(spark, data_dir, "flights")))
