"""Expressions for detecting point anomalies in requests and drift in feature means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from wheelsdown.functions.expressions import matching_condition_names
from wheelsdown.settings import AnomalyLimits, DriftSettings


def _anomaly_conditions(limits: AnomalyLimits) -> list[str]:
    """Return the SQL anomaly conditions. Each string is also used as the reported reason."""
    return [
        f"distance>{limits.max_distance}",
        f"scheduled_departure<{limits.earliest_departure}",
        f"scheduled_departure>{limits.latest_departure}",
    ]


def anomaly_reasons(limits: AnomalyLimits = AnomalyLimits()) -> Column:
    return matching_condition_names(
        {condition: condition for condition in _anomaly_conditions(limits)}
    )


def is_anomalous(limits: AnomalyLimits = AnomalyLimits()) -> Column:
    return expr(" OR ".join(_anomaly_conditions(limits)))


def drift_score(mean: Column, baseline: Column | float) -> Column:
    """Return the absolute relative deviation from the baseline, or null if the baseline is 0."""
    return try_divide(F.abs(mean - baseline), F.abs(lit(baseline)))


def is_drifting(score: Column, settings: DriftSettings = DriftSettings()) -> Column:
    return coalesce(score >= settings.threshold, lit(False))


def window_drift(
    row_count: Column, distance_sum: Column, settings: DriftSettings
) -> dict[str, Column]:
    """Compute a window's drift columns from its row count and sum of distances.

    An incomplete window has a null mean and is never flagged as drifting.
    """
    mean = when(row_count >= settings.window_size, distance_sum / settings.window_size)
    score = drift_score(mean, settings.expected_distance)
    return {
        "window_size": row_count,
        "window_mean": mean,
        "drift_score": score,
        "drift_detected": is_drifting(score, settings),
    }
