"""Shared classification metric definitions, with class 1 (delayed) as the positive class."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wheelsdown.columns import LABEL

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# Metric name -> (numerator, denominator) SQL expressions.
METRIC_RATIOS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
METRICS = tuple(METRIC_RATIOS)


def confusion_counts(weight: str = "1") -> list[Column]:
    """Return confusion matrix aggregates, ignoring rows with a null ``prediction`` or label."""
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    return [
        expr(
            f"coalesce(sum(if(prediction = {predicted} AND {LABEL} = {actual}, {weight}, 0)), 0)"
        ).alias(name)
        for name, (predicted, actual) in cells.items()
    ]


def metric_columns() -> dict[str, Column]:
    """Compute the four metrics from ``CONFUSION_COLUMNS``. A zero denominator gives 0."""
    return {
        name: expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")
        for name, (numerator, denominator) in METRIC_RATIOS.items()
    }


def log_loss() -> Column:
    """Compute numerically stable per-row log loss (natural log) from the logit ``z``."""
    return expr(f"greatest(if({LABEL} = 1, -z, z), 0D) + log1p(exp(-abs(z)))")
