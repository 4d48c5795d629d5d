"""Fit L2-penalised logistic regression models and convert their coefficients to term tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wheelsdown.columns import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PREPARED_COLUMNS,
    TERM_SCHEMA,
)
from wheelsdown.errors import DataError
from wheelsdown.functions.expressions import case_when_sql
from wheelsdown.operators.encoding import Encoder, compute_balanced_weights
from wheelsdown.operators.lookup import join_lookup
from wheelsdown.operators.scoring import INTERCEPT, Model
from wheelsdown.operators.solver import (
    MIN_ROWS_PER_TASK,
    L2Prior,
    in_solver_shares,
    fit_logistic_regression,
)
from wheelsdown.session import checkpoint, run_concurrently, create_local_dataframe
from wheelsdown.settings import FitSettings

# Appended to every feature vector: 0 for each categorical feature's baseline, 1 for the intercept.
_UNPENALISED_VALUES = (*[0.0] * len(CATEGORICAL_FEATURES), 1.0)


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its diagnostics. ``mean_objective`` is objective / (C * train_rows)."""

    model: Model
    settings: FitSettings
    train_rows: int
    iterations: int
    converged: bool
    mean_objective: float


def fit_model(train: DataFrame, settings: FitSettings = FitSettings()) -> FitResult:
    return fit_models(train, [settings])[0]


def fit_models(train: DataFrame, grid: Sequence[FitSettings]) -> list[FitResult]:
    """Fit one model per entry in ``grid`` concurrently, encoding the features only once."""
    spark = train.sparkSession
    preprocessing_steps = [
        Encoder.learn,
        lambda rows: compute_balanced_weights(rows).collect(),
    ]
    encoder, class_stats = run_concurrently(
        spark, lambda step: step(train), preprocessing_steps
    )
    balanced_weights = {row[LABEL]: row.class_weight for row in class_stats}
    if set(balanced_weights) != {0, 1}:
        raise DataError(
            f"Training needs rows of the classes 0 and 1, but found {list(balanced_weights)}"
        )
    n_rows = sum(row.class_rows for row in class_stats)
    flights = train.select(*PREPARED_COLUMNS)
    repartition = partial(in_solver_shares, count=n_rows)
    vectors = checkpoint(
        encoder.training_vectors(flights, [LABEL], _UNPENALISED_VALUES, repartition)
    )

    def fit(settings: FitSettings) -> FitResult:
        class_weights = (
            [balanced_weights[0], balanced_weights[1]]
            if settings.class_weight
            else [1.0, 1.0]
        )
        weight = lit(class_weights)[col(LABEL)]
        prior = L2Prior(encoder.width, settings.c_value)
        penalty_rows = prior.rows(
            _get_penalised_positions(encoder), encoder.width + len(_UNPENALISED_VALUES)
        )
        weighted = vectors.select("features", LABEL, weight.alias("weight")).union(
            penalty_rows
        )
        # Sample weights sum to the row count, with or without class balancing.
        solution = fit_logistic_regression(
            weighted, n_rows + prior.total_weight, n_rows, settings.max_iter
        )
        weights, intercept = _recover_weights_and_intercept(
            solution.coefficients, encoder
        )
        loss = solution.loss - prior.loss(weights)
        objective = float(loss + weights @ weights / (2 * settings.c_value))
        model = Model.from_terms(checkpoint(_build_terms(weights, intercept, encoder)))
        return FitResult(
            model,
            settings,
            n_rows,
            solution.iterations,
            solution.converged,
            objective / n_rows,
        )

    return run_concurrently(spark, fit, grid)


def _get_penalised_positions(encoder: Encoder) -> DataFrame:
    """Return each encoded position and, for categories, its baseline's position (``level``)."""
    end_offsets = np.cumsum(list(encoder.dictionary.sizes.values()))
    baseline_sql = case_when_sql(
        (f"id < {end}", encoder.width + i) for i, end in enumerate(end_offsets)
    )
    n_partitions = 1 + 2 * encoder.width // MIN_ROWS_PER_TASK
    positions = encoder.dictionary.entries.sparkSession.range(
        encoder.width, numPartitions=n_partitions
    )
    return positions.selectExpr("id AS position", f"{baseline_sql} AS level")


def _recover_weights_and_intercept(
    coefficients: np.ndarray, encoder: Encoder
) -> tuple[np.ndarray, float]:
    """Return the feature weights and the intercept, moving the baselines into the intercept."""
    raw_weights, baselines, (intercept,) = np.split(coefficients, [encoder.width, -1])
    category_baselines = np.repeat(baselines, list(encoder.dictionary.sizes.values()))
    return (
        raw_weights - np.pad(category_baselines, (0, len(NUMERIC_FEATURES))),
        intercept + baselines.sum(),
    )


def _build_terms(weights: np.ndarray, intercept: float, encoder: Encoder) -> DataFrame:
    dictionary = encoder.dictionary
    scaler = encoder.scaler
    spark = dictionary.entries.sparkSession
    category_weights, numeric_weights = np.split(weights, [dictionary.width])
    column_indices = np.arange(len(category_weights), dtype=np.int32)
    weights_df = spark.createDataFrame(
        pa.table({"column_index": column_indices, "weight": category_weights})
    )
    category_terms = join_lookup(
        dictionary.entries, weights_df, ["column_index"], dictionary.size_bytes
    )
    numeric_terms = [
        (name, "", weight, scaler.centers[name], scaler.spreads[name])
        for name, weight in zip(NUMERIC_FEATURES, numeric_weights)
    ]
    other_terms = create_local_dataframe(
        spark, [(INTERCEPT, "", intercept, 0.0, 1.0), *numeric_terms], TERM_SCHEMA
    )
    return other_terms.coalesce(1).union(
        category_terms.selectExpr("feature", "category", "weight", "0D", "1D")
    )
