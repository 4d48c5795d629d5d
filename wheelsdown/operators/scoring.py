"""Score flights with logistic regression models stored as tables of terms.

A term has a ``feature``, a ``category``, a ``weight``, a ``center`` and a ``spread``. A flight's
logit ``z`` is the sum of the intercept, its category weights and its weighted, standardised
numeric features. Missing terms contribute zero. Scoring needs only three lookup joins and
arithmetic, so the same code handles batch and streaming input without a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from wheelsdown.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wheelsdown.operators.lookup import (
    join_lookup,
    estimate_size_bytes,
    build_table_size_expr,
)

INTERCEPT = "intercept"
TERM_COLUMNS = ("feature", "category", "weight", "center", "spread")
_CATEGORY_WEIGHT_COLUMNS = tuple(
    f"_{feature}_weight" for feature in CATEGORICAL_FEATURES
)


@dataclass(frozen=True)
class Model:
    """A logistic regression model. ``model_id`` is None until the model is saved."""

    model_id: int | None
    terms: DataFrame
    constants: Mapping[str, float]
    size_bytes: int

    @classmethod
    def from_terms(cls, terms: DataFrame, model_id: int | None = None) -> "Model":
        terms = terms.select(*TERM_COLUMNS)
        summary: Row = terms.agg(
            build_table_size_expr(terms).alias("size"),
            *_build_numeric_term_aggregates(),
        ).first()
        constants = summary.asDict()
        return cls(model_id, terms, constants, constants.pop("size"))

    def score(self, flights: DataFrame) -> DataFrame:
        """Add ``z``, ``probability``, ``prediction`` and the number of ``unknown_codes``.

        ``contributions`` holds each feature's contribution to the logit ``z``.
        """
        constant_exprs = {
            name: f"double('{value!r}')" for name, value in self.constants.items()
        }
        return _score(
            _with_category_weights(flights, self.terms, [], self.size_bytes),
            constant_exprs,
        )

    def id_column(self) -> Column:
        return lit(self.model_id).cast("bigint").alias("model_id")


def score_by_key(flights: DataFrame, terms: DataFrame, key: str) -> DataFrame:
    """Score each flight as in ``Model.score``, using the model terms that match its ``key``."""
    size_bytes = estimate_size_bytes(terms)
    terms = terms.withColumnRenamed(key, "_model")
    constants = terms.groupBy("_model").agg(*_build_numeric_term_aggregates())
    with_weights = _with_category_weights(
        flights.withColumn("_model", col(key)), terms, ["_model"], size_bytes
    )
    joined = join_lookup(with_weights, constants, ["_model"], size_bytes)
    constant_columns = constants.columns[1:]
    constant_exprs = {name: f"nvl({name}, 0D)" for name in constant_columns}
    return _score(joined, constant_exprs).drop("_model", *constant_columns)


def _build_numeric_term_aggregates() -> list[Column]:
    """Build aggregates that pivot the intercept and numeric feature terms into one row."""
    term_fields = [(INTERCEPT, "weight")]
    term_fields += [
        (name, field)
        for name in NUMERIC_FEATURES
        for field in ("weight", "center", "spread")
    ]
    return [
        expr(
            f"nvl(max(if(feature = '{feature}', {field}, NULL)), 0D) AS _{feature}_{field}"
        )
        for feature, field in term_fields
    ]


def _with_category_weights(
    flights: DataFrame, terms: DataFrame, join_keys: list[str], size_bytes: int
) -> DataFrame:
    for feature, weight_column in zip(CATEGORICAL_FEATURES, _CATEGORY_WEIGHT_COLUMNS):
        category_weights = terms.filter(f"feature = '{feature}'").selectExpr(
            *join_keys, f"category AS {feature}", f"weight AS {weight_column}"
        )
        flights = join_lookup(
            flights, category_weights, [*join_keys, feature], size_bytes
        )
    return flights


def _score(flights: DataFrame, constant_exprs: Mapping[str, str]) -> DataFrame:
    """Add the score columns. ``constant_exprs`` maps each model constant to a SQL expression."""
    contributions = {
        column: f"nvl({weight}, 0D)"
        for column, weight in zip(CATEGORICAL_FEATURES, _CATEGORY_WEIGHT_COLUMNS)
    }
    for numeric_feature in NUMERIC_FEATURES:
        weight, center, scale = (
            constant_exprs[f"_{numeric_feature}_{field}"] for field in TERM_COLUMNS[2:]
        )
        contributions[numeric_feature] = (
            f"{weight} * ({numeric_feature} - {center}) / if({scale} = 0, 1D, {scale})"
        )
    struct_fields = ", ".join(
        f"{contribution} AS {feature}"
        for feature, contribution in contributions.items()
    )
    score_exprs = {
        "z": " + ".join(
            [constant_exprs[f"_{INTERCEPT}_weight"], *contributions.values()]
        ),
        "contributions": f"struct({struct_fields})",
        "unknown_codes": " + ".join(
            f"int({weight} IS NULL)" for weight in _CATEGORY_WEIGHT_COLUMNS
        ),
    }
    return (
        flights.withColumns({name: expr(sql) for name, sql in score_exprs.items()})
        .withColumn("probability", expr("1 / (1 + exp(-z))"))
        .withColumn("prediction", expr("int(probability > 0.5D)"))
        .drop(*_CATEGORY_WEIGHT_COLUMNS)
    )
