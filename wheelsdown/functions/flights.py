"""Expressions for filtering raw flights for training and labelling them as delayed."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from wheelsdown.columns import FEATURES
from wheelsdown.functions.expressions import case_when_sql, quoted
from wheelsdown.settings import DELAY_THRESHOLD_MINUTES

# Conditions a usable flight must satisfy, keyed by the drop reason reported on failure.
USABILITY_CONDITIONS = {
    "cancelled": "cancelled = 0",
    "diverted": "diverted = 0",
    "missing_feature": " AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES),
    "missing_delay": "arrival_delay IS NOT NULL AND NOT isnan(arrival_delay)",
}


def is_usable() -> Column:
    return expr(" AND ".join(USABILITY_CONDITIONS.values()))


def drop_reason() -> Column:
    """Return the drop reason for the first failed condition, or null for a usable flight."""
    cases = (
        (f"({condition}) IS NOT TRUE", quoted(reason))
        for reason, condition in USABILITY_CONDITIONS.items()
    )
    return expr(case_when_sql(cases))


def is_delayed(threshold_minutes: float = DELAY_THRESHOLD_MINUTES) -> Column:
    return col("arrival_delay") > threshold_minutes
