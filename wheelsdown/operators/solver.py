"""Minimise ``0.5 * |w|^2 + C * sum(row weight * log loss)`` with Spark ML, intercepts unpenalised.

Passing the L2 penalty as ``regParam`` takes hundreds of passes over the data, and more on larger
tables. Raising all weights of one feature while lowering the intercept leaves scores unchanged,
so only the comparatively tiny penalty drives convergence in that direction. To avoid this:

* The penalty is encoded as two pseudo-observations per weight (a data augmentation prior, see
  Greenland and Mansournia, Statistics in Medicine 34, 2015). Spark ML scales the optimisation by
  the feature variances, which then reflect the full objective.
* Each categorical feature gets an unpenalised baseline (its *level*), and its category weights
  shrink towards that baseline instead of zero. Subtracting the baselines afterwards, and adding
  them to the intercept, gives the same optimum.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from wheelsdown.columns import LABEL
from wheelsdown.session import spread

logger = logging.getLogger(__name__)

# Convergence tolerance, relative to the loss of the training rows.
TOLERANCE = 1e-8
# Each pass launches one task per partition; smaller partitions are not worth the overhead.
MIN_ROWS_PER_TASK = 50_000
# Spark ML caches about 140 bytes per row, and each pass reads a whole partition in one task.
MAX_ROWS_PER_TASK = 500_000


def in_solver_shares(rows: DataFrame, count: int) -> DataFrame:
    """Repartition the ``count`` rows to at most about ``MAX_ROWS_PER_TASK`` per partition.

    Scans are split by Parquet size, where a flight takes only a few bytes, so an input partition
    can grow to gigabytes in the solver. Round-robin partitioning also spreads out identical rows.
    """
    max_tasks = 1 + count // MIN_ROWS_PER_TASK
    if count <= MAX_ROWS_PER_TASK:
        return spread(rows, max_tasks)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(count / (cores * MAX_ROWS_PER_TASK))
    return rows.repartition(min(cores * tasks_per_core, max_tasks))


def build_sparse_vector_struct(size: int, indices: Column, values: Column) -> Column:
    """Build a struct that Spark's JSON and Parquet readers can deserialise as a sparse vector.

    No built-in function creates a sparse vector directly.
    """
    fields = {"type": lit(0).cast("byte"), "size": lit(size)}
    fields |= {
        "indices": indices.cast("array<int>"),
        "values": values.cast("array<double>"),
    }
    return struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "features"
    )


@dataclass(frozen=True)
class L2Prior:
    """An L2 penalty on ``weights`` coefficients, encoded as pseudo-observations.

    One row per class with margin ``step * w`` adds ``w^2 / (2 * C)`` to the loss, up to an
    additive constant and a relative error of ``(step * w)^2 / 24``.
    """

    weights: int
    c_value: float

    @property
    def step(self) -> float:
        """The feature value used in the pseudo-observations.

        A strong penalty keeps weights small, which allows a larger step and so a smaller constant
        in the loss.
        """
        return 0.01 / self.c_value**0.25

    @property
    def row_weight(self) -> float:
        return 2 / (self.c_value * self.step**2)

    @property
    def total_weight(self) -> float:
        return 2 * self.weights * self.row_weight

    def loss(self, weights: np.ndarray) -> float:
        margins = self.step * weights
        return self.row_weight * np.sum(
            np.logaddexp(0, margins) + np.logaddexp(0, -margins)
        )

    def rows(self, penalised_terms: DataFrame, num_features: int) -> DataFrame:
        """Build the pseudo-observations for the prior.

        They shrink the coefficient at each ``position`` towards the one at ``level``, which must
        be a higher index, or towards zero if ``level`` is null.
        """
        indices = array_compact(array("position", "level"))
        values = F.slice(lit([self.step, -self.step]), 1, F.size(indices))
        vector_json = to_json(
            struct(build_sparse_vector_struct(num_features, indices, values))
        )
        vector = from_json(vector_json, StructType().add("features", VectorUDT()))[
            "features"
        ]
        vectors = penalised_terms.select(vector.alias("features"))
        return vectors.select("features", explode(lit([0, 1])), lit(self.row_weight))


@dataclass(frozen=True)
class SolverResult:
    """Solver output. ``loss`` is the weighted log loss of all rows, including the prior's."""

    coefficients: np.ndarray
    loss: float
    iterations: int
    converged: bool


def fit_logistic_regression(
    rows: DataFrame, total_weight: float, min_train_rows: int, max_iter: int
) -> SolverResult:
    """Fit a logistic regression on the ``features``, label and ``weight`` columns.

    The convergence tolerance is scaled to suit a model trained on ``min_train_rows`` rows.
    """
    model = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        family="binomial",
        fitIntercept=False,
        maxIter=max_iter,
        tol=TOLERANCE * min_train_rows / total_weight,
    ).fit(rows)
    summary = model.summary
    iterations = summary.totalIterations
    loss = summary.objectiveHistory[-1] * total_weight
    if iterations >= max_iter:
        logger.warning(
            "The fit was stopped at max_iter=%d before it had converged", max_iter
        )
    return SolverResult(
        model.coefficients.toArray(), loss, iterations, iterations < max_iter
    )
