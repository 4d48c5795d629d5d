"""Find episodes: runs of consecutive requests on one server affected by drift or an outage."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lag, lit, when

from wheelsdown.operators.calls import CALL_ORDER
from wheelsdown.operators.drift import SERVER_KEYS, measure_windows
from wheelsdown.operators.ordering import (
    RANGE_POSITION_COLUMN,
    RANGE_ID_COLUMN,
    apply_lookback_window,
    with_running_totals,
)
from wheelsdown.settings import DriftSettings

# An aggregate function and its input. The function must also merge its own partial results.
AggregateSpec = tuple[Callable[[Column | str], Column], Column]


def drift_episodes(
    requests: DataFrame, settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """Return runs of consecutive requests with drift detected in either direction."""

    def flag_drift(rows: DataFrame, window: WindowSpec) -> DataFrame:
        drift_df = measure_windows(rows, window, settings)
        return drift_df.withColumnRenamed("drift_detected", "flagged")

    peak_score = {"peak_score": (F.max, col("drift_score"))}
    return _find_episodes(requests, flag_drift, settings.window_size - 1, peak_score)


def outage_episodes(requests: DataFrame) -> DataFrame:
    """Return runs of consecutive valid requests with no prediction, with counts by fault type."""

    def flag_faults(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumn("flagged", col("fault").isNotNull())

    faults = ("model_missing", "predict_failed", "unhandled")
    fault_counts = {
        fault: (F.sum, (col("fault") == fault).cast("int")) for fault in faults
    }
    return _find_episodes(requests, flag_faults, 0, fault_counts)


def _find_episodes(
    requests: DataFrame,
    add_flag: Callable[[DataFrame, WindowSpec], DataFrame],
    lookback_rows: int,
    extra_aggregates: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Return one row per run of consecutive ``flagged`` requests (gaps and islands).

    ``add_flag`` sets ``flagged`` and can read ``lookback_rows`` preceding rows. A ``stretch`` is
    an episode plus the unflagged requests that follow it. Stretches are partially aggregated
    within each range partition, then merged using a running count of episode starts.
    """

    def mark_starts(rows: DataFrame, window: WindowSpec) -> DataFrame:
        is_start = col("flagged") & ~lag("flagged", 1, False).over(window)
        marked = add_flag(rows, window).withColumn("start", is_start.cast("int"))
        return marked.withColumn("stretch", F.sum("start").over(window))

    aggregates: dict[str, AggregateSpec] = {
        "first_request_id": (F.max, expr("if(start = 1, request_id, NULL)")),
        "started_at": (F.min, col("received_at")),
        "ended_at": (F.max, col("received_at")),
        "request_count": (F.sum, lit(1)),
        **extra_aggregates,
    }
    flagged_aggregates = [
        aggregate(when(col("flagged"), value)).alias(name)
        for name, (aggregate, value) in aggregates.items()
    ]
    partial_episodes = (
        apply_lookback_window(
            requests, SERVER_KEYS, CALL_ORDER, lookback_rows + 1, mark_starts
        )
        .groupBy("server_id", RANGE_ID_COLUMN, "stretch")
        .agg(
            F.min(RANGE_POSITION_COLUMN).alias(RANGE_POSITION_COLUMN),
            F.max("start").alias("start"),
            bool_and("flagged").alias("unbroken"),
            *flagged_aggregates,
        )
    )
    numbered = with_running_totals(
        partial_episodes.drop(RANGE_ID_COLUMN),
        SERVER_KEYS,
        [RANGE_POSITION_COLUMN],
        {"starts": "start"},
    )
    return (
        numbered.filter("starts > 0")
        .groupBy("server_id", col("starts").cast("int").alias("episode_no"))
        .agg(
            *[
                aggregate(name).alias(name)
                for name, (aggregate, _) in aggregates.items()
            ],
            bool_and("unbroken").alias("still_open"),
        )
    )
