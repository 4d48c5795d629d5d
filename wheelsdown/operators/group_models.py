"""Fit a separate model for each group of flights, regardless of group count or skew.

All models are trained in one Spark ML fit in which each group has its own feature columns. The
design matrix is block-diagonal, so the objective is the sum of the per-group objectives and has the
same optima. Rows are never co-located by group, so groups of any size use the same code path.

The feature vector starts with one position per group and category. Each group then has a block
holding its standardised numeric features, its three categorical baselines, and its intercept.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

from wheelsdown.columns import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PREPARED_COLUMNS,
    TERM_SCHEMA,
)
from wheelsdown.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    metric_columns,
)
from wheelsdown.operators.encoding import (
    unpivot_categories,
    build_stddev_sql,
    standardise,
)
from wheelsdown.operators.lookup import join_lookup, build_table_size_expr
from wheelsdown.operators.ordering import with_global_row_number
from wheelsdown.operators.scoring import INTERCEPT, score_by_key
from wheelsdown.operators.solver import (
    L2Prior,
    in_solver_shares,
    fit_logistic_regression,
    build_sparse_vector_struct,
)
from wheelsdown.session import (
    checkpoint,
    releasing_scratch,
    make_scratch_path,
    create_local_dataframe,
)
from wheelsdown.settings import FitSettings

_LEVEL_OFFSET = len(NUMERIC_FEATURES)
_BLOCK_SIZE = len(NUMERIC_FEATURES) + len(CATEGORICAL_FEATURES) + 1


def get_trainable_groups(train: DataFrame, group_column: str) -> DataFrame:
    """Return groups that have both classes, with ``group_no``, row counts and scaling stats."""
    statistics = train.filter(col(group_column).isNotNull()).groupBy(group_column)
    statistics = statistics.agg(
        count("*").alias("train_rows"),
        F.sum(LABEL).alias("delayed_rows"),
        *[avg(feature).alias(f"{feature}_center") for feature in NUMERIC_FEATURES],
        *[
            expr(build_stddev_sql(feature)).alias(f"{feature}_spread")
            for feature in NUMERIC_FEATURES
        ],
    )
    trainable = statistics.filter("delayed_rows BETWEEN 1 AND train_rows - 1")
    return with_global_row_number(trainable, [group_column], "group_no")


def fit_groups(
    train: DataFrame, groups: DataFrame, settings: FitSettings = FitSettings()
) -> DataFrame:
    """Fit each group from ``get_trainable_groups`` on its own rows and return the model terms."""
    spark, (group_column, group_type) = train.sparkSession, groups.dtypes[0]
    aggregates = (
        count("*"),
        F.sum("train_rows"),
        F.min("train_rows"),
        build_table_size_expr(groups),
    )
    n_groups, n_rows, min_group_rows, group_bytes = groups.agg(*aggregates).first()
    if not n_groups:
        return create_local_dataframe(
            spark, [], f"{group_column} {group_type}, {TERM_SCHEMA}"
        )
    train = train.select(*dict.fromkeys([group_column, *PREPARED_COLUMNS]))
    rows = join_lookup(train, groups, [group_column], group_bytes, "inner")
    categories = _index_categories(rows)
    n_categories, category_bytes = categories.agg(
        count("*"), build_table_size_expr(categories)
    ).first()
    vector_size = n_categories + _BLOCK_SIZE * n_groups
    block_start = n_categories + _BLOCK_SIZE * (col("group_no") - 1)

    prior = L2Prior(n_categories + len(NUMERIC_FEATURES) * n_groups, settings.c_value)
    numeric_positions = groups.select(
        explode(sequence(block_start, block_start + len(NUMERIC_FEATURES) - 1)),
        lit(None),
    )
    penalised_positions = categories.select(
        "position", (block_start + col("level")).alias("level")
    ).union(numeric_positions)
    with releasing_scratch(spark):
        vectors = _materialise_feature_vectors(
            _with_feature_indices(rows, categories, category_bytes),
            vector_size,
            block_start,
            settings,
        )
        vectors = checkpoint(in_solver_shares(vectors, n_rows))
        weighted = vectors.union(prior.rows(penalised_positions, vector_size))
        solution = fit_logistic_regression(
            weighted, n_rows + prior.total_weight, min_group_rows, settings.max_iter
        )
    return _build_terms(
        *np.split(solution.coefficients, [n_categories]), categories, groups
    )


def evaluate_groups(test: DataFrame, groups: DataFrame, terms: DataFrame) -> DataFrame:
    """Evaluate each group's model on its own test rows, including groups with no test rows."""
    group_column = groups.columns[0]
    counts = score_by_key(test, terms, group_column).groupBy(group_column)
    counts = counts.agg(count("*").alias("test_rows"), *confusion_counts())
    group_counts = groups.select(group_column, "train_rows").join(
        counts, group_column, "left"
    )
    return group_counts.fillna(0, ["test_rows", *CONFUSION_COLUMNS]).withColumns(
        metric_columns()
    )


def _index_categories(rows: DataFrame) -> DataFrame:
    """Assign each group's categories a ``position`` and an in-block baseline offset (``level``)."""
    baseline_offset = (
        _LEVEL_OFFSET
        - 1
        + array_position(lit(list(CATEGORICAL_FEATURES)), col("feature")).cast("int")
    )
    categories = (
        unpivot_categories(rows, "group_no")
        .distinct()
        .withColumn("level", baseline_offset)
    )
    numbered = with_global_row_number(
        categories, ["group_no", "level", "category"], "position"
    )
    return numbered.withColumn("position", col("position") - 1)


def _with_feature_indices(
    rows: DataFrame, categories: DataFrame, category_bytes: int
) -> DataFrame:
    for feature in CATEGORICAL_FEATURES:
        lookup = categories.filter(col("feature") == feature)
        lookup = lookup.selectExpr(
            "group_no", f"category AS {feature}", f"position AS {feature}_position"
        )
        rows = join_lookup(rows, lookup, ["group_no", feature], category_bytes)
    return rows


def _materialise_feature_vectors(
    rows: DataFrame, vector_size: int, block_start: Column, settings: FitSettings
) -> DataFrame:
    """Materialise the solver's input as Parquet so that iterations do not recompute the joins."""
    entries = [
        (col(f"{feature}_position"), lit(1.0)) for feature in CATEGORICAL_FEATURES
    ]
    for offset, feature in enumerate(NUMERIC_FEATURES):
        scaled = standardise(
            feature, col(f"{feature}_center"), col(f"{feature}_spread")
        )
        entries.append((block_start + offset, scaled))
    entries.append((block_start + _BLOCK_SIZE - 1, lit(1.0)))
    indices, values = (array(*columns) for columns in zip(*entries))
    balanced_weight_sql = (
        f"train_rows / 2 / if({LABEL} = 1, delayed_rows, train_rows - delayed_rows)"
    )
    weight = expr(balanced_weight_sql if settings.class_weight else "1D").alias(
        "weight"
    )
    scratch_path = make_scratch_path(rows.sparkSession, "vectors")
    rows.select(
        build_sparse_vector_struct(vector_size, indices, values), LABEL, weight
    ).write.parquet(scratch_path)
    schema = StructType().add("features", VectorUDT()).add(rows.schema[LABEL])
    schema = schema.add("weight", "double")
    return rows.sparkSession.read.schema(schema).parquet(scratch_path)


def _build_terms(
    category_weights: np.ndarray,
    block_weights: np.ndarray,
    categories: DataFrame,
    groups: DataFrame,
) -> DataFrame:
    spark = groups.sparkSession
    group_column = groups.columns[0]
    weights_table = pa.table(
        {"position": np.arange(len(category_weights)), "raised": category_weights}
    )
    raw_weights = spark.createDataFrame(weights_table)
    blocks = pa.ListArray.from_arrays(
        np.arange(0, len(block_weights) + 1, _BLOCK_SIZE), block_weights
    )
    blocks = pa.table({"group_no": np.arange(1, len(blocks) + 1), "block": blocks})
    fitted_groups = groups.join(spark.createDataFrame(blocks), "group_no")
    category_terms = categories.join(raw_weights, "position").join(
        fitted_groups, "group_no"
    )
    category_terms = category_terms.withColumn(
        "weight", col("raised") - get("block", "level")
    )
    intercept_sql = " + ".join(
        f"block[{offset}]" for offset in range(_LEVEL_OFFSET, _BLOCK_SIZE)
    )
    other_terms = [f"'{INTERCEPT}', '', {intercept_sql}, 0D, 1D"]
    other_terms += [
        f"'{name}', '', block[{offset}], {name}_center, {name}_spread"
        for offset, name in enumerate(NUMERIC_FEATURES)
    ]
    return category_terms.selectExpr(
        group_column, "feature", "category", "weight", "0D AS center", "1D AS spread"
    ).union(
        fitted_groups.selectExpr(
            group_column, f"stack({len(other_terms)}, {', '.join(other_terms)})"
        )
    )
