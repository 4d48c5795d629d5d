"""Summary statistics for profiling flight data and service latency."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    xxhash64,
)

from wheelsdown.columns import FEATURES, LABEL
from wheelsdown.functions.expressions import is_number
from wheelsdown.functions.flights import is_delayed, is_usable
from wheelsdown.operators.calls import (
    get_accepted_requests,
    call_date,
    deduplicate_calls,
)
from wheelsdown.session import checkpoint

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2000
# Theta sketches of 2**14 hashes: exact up to that many values, then a standard error of 0.8%.
SKETCH_BITS = 14

# Bucket times by hour and distances into 250-mile intervals.
FEATURE_BUCKETS = {
    "scheduled_departure": "floor(scheduled_departure / 100)",
    "scheduled_arrival": "floor(scheduled_arrival / 100)",
    "distance": "floor(distance / 250) * 250",
}
DISTINCT_COUNTS = {
    "airlines": ["airline"],
    "origins": ["origin_airport"],
    "destinations": ["destination_airport"],
    "routes": ["origin_airport", "destination_airport"],
    "feature_rows": FEATURES,
}


def compute_delay_rates(labelled: DataFrame) -> DataFrame:
    """Compute the delay rate for each feature value and its ``lift`` over the overall rate."""
    stack_args = ", ".join(
        f"'{name}', string({FEATURE_BUCKETS.get(name, name)})" for name in FEATURES
    )
    unpivoted = labelled.selectExpr(
        f"stack({len(FEATURES)}, {stack_args}) AS (feature, feature_value)", LABEL
    )
    rates = checkpoint(
        unpivoted.groupBy("feature", "feature_value").agg(
            count("*").alias("flight_count"), F.sum(LABEL).alias("delayed_count")
        )
    ).withColumn("delay_rate", expr("delayed_count / flight_count"))
    overall_rate = rates.selectExpr("sum(delayed_count) / sum(flight_count)").scalar()
    return rates.withColumn("lift", try_divide("delay_rate", overall_rate))


def estimate_delay_quantiles(flights: DataFrame, group_column: str) -> DataFrame:
    """Compute the delay rate and approximate delay quantiles for each group of usable flights."""
    quantiles = {
        "p50_delay": 0.5,
        "p75_delay": 0.75,
        "p90_delay": 0.9,
        "p99_delay": 0.99,
    }
    return (
        flights.filter(is_usable())
        .groupBy(group_column)
        .agg(
            count("*").alias("flight_count"),
            avg(is_delayed().cast("int")).alias("delayed_share"),
            *_build_quantile_columns("arrival_delay", quantiles),
        )
    )


def estimate_latency_quantiles(calls: DataFrame) -> DataFrame:
    """Compute approximate latency quantiles and maximum latency of successful predictions per day."""
    calls_with_latency = calls.filter(col("fault").isNull() & is_number("latency_ms"))
    return (
        deduplicate_calls(
            get_accepted_requests(calls_with_latency), call_date(), "latency_ms"
        )
        .groupBy("call_date")
        .agg(
            count("*").alias("request_count"),
            *_build_quantile_columns(
                "latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def estimate_feature_cardinality(
    labelled: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Estimate the number of distinct categories and feature combinations per group.

    A theta sketch keeps the smallest hashes, so the estimate depends only on the set of values,
    not on row order, duplicates or partitioning.
    """
    estimates = [
        theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), SKETCH_BITS)).alias(
            name
        )
        for name, columns in DISTINCT_COUNTS.items()
    ]
    return labelled.groupBy(*group_columns).agg(
        count("*").alias("flight_count"), *estimates
    )


def _build_quantile_columns(
    column: str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Build one column per quantile from a single mergeable sketch."""
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
