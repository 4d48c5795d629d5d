"""Fit and evaluate models for hyperparameter tuning and backtesting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, pmod

from wheelsdown.columns import LABEL, PREPARED_COLUMNS
from wheelsdown.functions.metrics import log_loss
from wheelsdown.operators.evaluation import QUALITY_SCHEMA, quality
from wheelsdown.operators.fitting import FitResult, fit_model, fit_models
from wheelsdown.session import (
    run_concurrently,
    releasing_scratch,
    create_local_dataframe,
    stage,
)
from wheelsdown.settings import FitSettings


def compute_regularisation_path(
    train: DataFrame, test: DataFrame, c_values: Sequence[float]
) -> DataFrame:
    """Compute the mean training objective and the test log loss for each value of C."""
    spark = train.sparkSession

    def evaluate_fit(fit: FitResult) -> tuple:
        test_loss = fit.model.score(test).agg(avg(log_loss())).first()[0]
        return fit.settings.c_value, fit.mean_objective, test_loss, fit.iterations

    fits = fit_models(train, [FitSettings(c_value=c_value) for c_value in c_values])
    schema = (
        "c_value double, mean_objective double, test_log_loss double, iterations int"
    )
    return create_local_dataframe(
        spark, run_concurrently(spark, evaluate_fit, fits), schema
    )


def cross_validate(
    labelled: DataFrame, param_grid: Sequence[FitSettings], num_folds: int = 3
) -> DataFrame:
    """Run k-fold cross-validation for each entry in ``param_grid``.

    Categories, scaling and weights are learned from the training folds only.
    """
    spark = labelled.sparkSession
    fold_expr = pmod("row_id", lit(num_folds))

    def evaluate_fold(fold: int) -> list[tuple]:
        def evaluate_fit(fit: FitResult) -> tuple:
            metrics = quality(
                fit.model.score(labelled.filter(fold_expr == fold))
            ).first()
            return (
                fit.settings.c_value,
                fold,
                fit.settings.class_weight,
                fit.train_rows,
                *metrics,
            )

        return run_concurrently(
            spark,
            evaluate_fit,
            fit_models(labelled.filter(fold_expr != fold), param_grid),
        )

    rows = [
        row
        for fold_rows in run_concurrently(spark, evaluate_fold, range(num_folds))
        for row in fold_rows
    ]
    schema = f"c_value double, fold int, class_weight string, train_rows bigint, {QUALITY_SCHEMA}"
    return create_local_dataframe(spark, rows, schema)


def backtest_quarters(
    labelled: DataFrame, year: int, settings: FitSettings = FitSettings()
) -> DataFrame:
    """Backtest each quarter of ``year`` with a model trained on all earlier flights.

    A quarter is skipped if it has no flights or its training data is missing a class.
    """
    # Quarter 0 holds all earlier years. Staging by quarter lets each fit prune unused partitions.
    quarter = expr(f"if(flight_year < {year}, 0, int(ceil(flight_month / 3)))")
    flights = labelled.filter(
        f"flight_year <= {year} AND flight_month BETWEEN 1 AND 12"
    )
    flights = flights.select(*PREPARED_COLUMNS, quarter.alias("quarter"))
    with releasing_scratch(labelled.sparkSession):
        return _run_backtests(stage(flights, "quarters", "quarter"), settings)


def _run_backtests(flights: DataFrame, settings: FitSettings) -> DataFrame:
    spark = flights.sparkSession
    quarter_labels = flights.select("quarter", LABEL).distinct().collect()

    def has_both_training_classes(quarter: int) -> bool:
        return {row[LABEL] for row in quarter_labels if row.quarter < quarter} == {0, 1}

    def backtest_quarter(quarter: int) -> tuple:
        fit = fit_model(flights.filter(col("quarter") < quarter), settings)
        scored = fit.model.score(flights.filter(col("quarter") == quarter))
        return quarter, fit.train_rows, *quality(scored).first()

    test_quarters = sorted(
        filter(has_both_training_classes, {row.quarter for row in quarter_labels})
    )
    schema = f"test_quarter int, train_rows bigint, {QUALITY_SCHEMA}"
    return create_local_dataframe(
        spark, run_concurrently(spark, backtest_quarter, test_quarters), schema
    )
