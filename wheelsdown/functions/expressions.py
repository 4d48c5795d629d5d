"""Expression helpers shared by the row-level rules."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def case_when_sql(cases: Iterable[tuple[str, str]]) -> str:
    """Build a SQL CASE expression from (condition, value) pairs, defaulting to null."""
    return (
        "CASE "
        + " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
        + " END"
    )


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true, in input order.

    Avoids ``filter`` because a lambda would disable whole-stage code generation.
    """
    parts = (
        f"if({condition}, array({quoted(name)}), array())"
        for name, condition in conditions.items()
    )
    return expr(f"concat({', '.join(parts)})")


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, however often downstream filters use them.

    Predicate pushdown inlines a projected expression into the filter, which would parse or
    validate each row again for every reference. Spark never does this for generator output.
    """
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(struct_col)))


def hour_start(timestamp_col: str) -> Column:
    """Truncate a TIMESTAMP_NTZ column to the hour, regardless of the session time zone."""
    return expr(
        f"timestampadd(HOUR, hour({timestamp_col}), date({timestamp_col})::timestamp_ntz)"
    )


def is_number(column: str) -> Column:
    """Return true if a floating-point column is neither null nor NaN."""
    return expr(f"{column} IS NOT NULL AND NOT isnan({column})")
