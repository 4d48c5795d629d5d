"""Fit, compare and publish models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wheelsdown.columns import LABEL, SPLITS
from wheelsdown.jobs import training_run
from wheelsdown.jobs.publish import publish, publish_if_better
from wheelsdown.jobs.train import train_candidate, train_grid, train_per_group
from wheelsdown.operators import model_selection
from wheelsdown.operators.dataset import label_flights
from wheelsdown.operators.evaluation import QUALITY_SCHEMA
from wheelsdown.operators.fitting import fit_model
from wheelsdown.session import create_local_dataframe
from wheelsdown.settings import STANDARD_GRID, FitSettings
from wheelsdown.sources.outputs import create_scratch_output
from wheelsdown.sources.raw_flights import open_raw_source
from wheelsdown.sources.registry import CANDIDATE, ModelRegistry
from wheelsdown.sources.tables import read_train_test_sets, read_table, get_table_path
from wheelsdown.sources.workspace import create_scratch_workspace

REGULARISATION_PATH_C_VALUES = (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression on the training set and return its terms."""
    return fit_model(read_table(spark, data_dir, "train_flights")).model.terms


def train_model(
    spark: SparkSession, data_dir: str, settings: FitSettings = FitSettings()
) -> DataFrame:
    """Fit, save and track a candidate model; return its hyperparameters and test metrics."""
    run = train_candidate(
        *read_train_test_sets(spark, data_dir),
        create_scratch_workspace(spark),
        settings,
    )
    hyperparameters = (settings.max_iter, settings.c_value, settings.class_weight)
    schema = f"max_iter int, c_value double, class_weight string, train_rows bigint, {QUALITY_SCHEMA}"
    return create_local_dataframe(
        spark, [(*hyperparameters, run.fit.train_rows, *run.quality)], schema
    )


def run_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and track models for the standard hyperparameter grid; return one row per run."""
    runs = train_grid(
        *read_train_test_sets(spark, data_dir),
        create_scratch_workspace(spark),
        STANDARD_GRID,
    )
    rows = [
        (name, settings.c_value, settings.max_iter, settings.class_weight, *run.quality)
        for (name, settings), run in zip(STANDARD_GRID.items(), runs)
    ]
    schema = f"run_name string, c_value double, max_iter int, class_weight string, {QUALITY_SCHEMA}"
    return create_local_dataframe(spark, rows, schema)


def predict_test_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a model; return each test flight's predicted probability and class."""
    train, test = read_train_test_sets(spark, data_dir)
    workspace = create_scratch_workspace(spark)
    with workspace.saving(fit_model(train).model, CANDIDATE) as saved:
        model_id = saved.model_id
    scored = workspace.registry().load(model_id).score(test)
    return scored.select("row_id", LABEL, "probability", "prediction")


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training fit and test loss across values of the regularisation parameter C."""
    return model_selection.compute_regularisation_path(
        *read_train_test_sets(spark, data_dir), REGULARISATION_PATH_C_VALUES
    )


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation over the standard grid, using only the training set."""
    train = read_table(spark, data_dir, "train_flights")
    return model_selection.cross_validate(train, list(STANDARD_GRID.values()))


def backtest_by_quarter(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Backtest each quarter of ``year`` with a model trained only on earlier flights."""
    labelled = label_flights(read_table(spark, data_dir, "flights"), ["flight_year"])
    return model_selection.backtest_quarters(labelled, year)


def fit_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model per airline, and evaluate each on that airline's test flights."""
    output = create_scratch_output(spark, "airline-models")
    return train_per_group(*read_train_test_sets(spark, data_dir), "airline", output)


def retrain_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and publish if better; return both models' test metrics and which one serves next."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    comparison = publish_if_better(
        *read_train_test_sets(spark, data_dir),
        registry.serving(),
        create_scratch_workspace(spark, ids_above=registry.highest_id()),
        data_set=get_table_path(data_dir, "train_flights"),
    )
    is_published = comparison.published is not None
    rows = [
        ("serving", *comparison.serving, not is_published),
        ("retrained", *comparison.retrained, is_published),
    ]
    return create_local_dataframe(
        spark, rows, f"contender string, {QUALITY_SCHEMA}, serves_next boolean"
    )


def publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest candidate, reload it from the registry and return its terms."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    candidate = registry.newest_candidate()
    workspace = create_scratch_workspace(spark, ids_above=registry.highest_id())
    published = publish(candidate, workspace, data_set=data_dir)
    terms = workspace.registry().load(published.model_id).terms
    return terms.select(candidate.id_column().alias("source_model_id"), "*")


def prepare_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on the raw flights; return each flight's split and test prediction."""
    workspace = create_scratch_workspace(spark)
    training_run.prepare_train_evaluate(
        open_raw_source(spark, get_table_path(data_dir, "flights")), workspace
    )
    train, test = (
        workspace.sets.load(split).withColumn("split", lit(split)) for split in SPLITS
    )
    scored = workspace.registry().newest_candidate().score(test)
    return train.unionByName(scored, allowMissingColumns=True).select(
        "row_id", LABEL, "split", "probability", "prediction"
    )


def gated_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model from raw flights with quality gates; return one row per step."""
    source = open_raw_source(spark, get_table_path(data_dir, "flights"))
    results = training_run.GatedRun(source, create_scratch_workspace(spark)).run()
    return training_run.step_results_to_df(spark, results)
