"""Detect drift in requested distance over sliding windows of the most recent valid requests."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    least,
    lit,
    map_from_arrays,
    min_by,
    row_number,
    when,
)

from wheelsdown.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wheelsdown.functions.monitors import drift_score, is_drifting, window_drift
from wheelsdown.operators.calls import CALL_ORDER
from wheelsdown.operators.encoding import CodeDictionary, Scaler, unpivot_categories
from wheelsdown.operators.lookup import join_lookup, estimate_size_bytes
from wheelsdown.operators.ordering import (
    RANGE_ID_COLUMN,
    apply_lookback_window,
    get_top_n_per_key,
)
from wheelsdown.session import checkpoint
from wheelsdown.settings import DriftSettings

SERVER_KEYS = ("server_id",)
WINDOW_COLUMNS = ("server_id", "received_at", "distance")


def with_drift(
    requests: DataFrame,
    keys: Sequence[str] = SERVER_KEYS,
    order: Sequence[str] = CALL_ORDER,
    settings: DriftSettings = DriftSettings(),
    position: str | None = None,
) -> DataFrame:
    """Add each request's ``window_size``, ``window_mean``, ``drift_score``, ``drift_detected``.

    If ``keys`` is empty, the window is global. ``position`` names an optional row number column.
    ``RANGE_POSITION_COLUMN`` is retained because it is the cheapest way to compare request order.
    """
    add_drift_columns = partial(measure_windows, settings=settings)
    return apply_lookback_window(
        requests, keys, order, settings.window_size - 1, add_drift_columns, position
    ).drop(RANGE_ID_COLUMN)


def measure_windows(
    rows: DataFrame, window: WindowSpec, settings: DriftSettings
) -> DataFrame:
    """Add the drift columns using the ordered ``window`` from ``apply_lookback_window``."""
    window_size = least("_seen", lit(settings.window_size))
    drift_columns = window_drift(window_size, col("_window_sum"), settings)
    return (
        _with_running_sum(rows, window)
        .withColumn("_window_sum", _window_sum(window, settings.window_size))
        .withColumns(drift_columns)
        .drop("_seen", "_sum", "_window_sum")
    )


def detect_persistent_drift(
    requests: DataFrame,
    min_streak: int,
    order: Sequence[str] = CALL_ORDER,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Return requests that end a run of at least ``min_streak`` drifting requests on a server."""

    def count_streak(rows: DataFrame, window: WindowSpec) -> DataFrame:
        drift_count = count_if("drift_detected").over(
            window.rowsBetween(1 - min_streak, 0)
        )
        return measure_windows(rows, window, settings).withColumn(
            "_streak", drift_count
        )

    streaks = apply_lookback_window(
        requests, SERVER_KEYS, order, settings.window_size + min_streak, count_streak
    )
    return streaks.filter(col("_streak") == min_streak).drop("_streak", RANGE_ID_COLUMN)


def backtest_settings(
    requests: DataFrame,
    window_sizes: Sequence[int],
    threshold_percents: Sequence[int],
    expected_distance: int = DriftSettings.expected_distance,
) -> DataFrame:
    """Count alerts for each window size and threshold in one pass, using integer arithmetic."""

    def add_deviations(rows: DataFrame, window: WindowSpec) -> DataFrame:
        deviations = {
            f"gap_{size}": when(
                col("_seen") >= size,
                F.abs(_window_sum(window, size) - size * expected_distance),
            )
            for size in window_sizes
        }
        previous_deviations = {
            f"previous_{name}": lag(name).over(window) for name in deviations
        }
        return (
            _with_running_sum(rows, window)
            .withColumns(deviations)
            .withColumns(previous_deviations)
        )

    def build_summary_sql(size: int, percent: int) -> str:
        threshold = percent * size * expected_distance
        is_alert, was_alert = (
            f"100 * {prefix}_{size} >= {threshold}"
            for prefix in ("gap", "previous_gap")
        )
        return f"""struct(
            {size} AS window_size, {percent} AS threshold_pct, count(gap_{size}) AS window_count,
            count_if({is_alert}) AS alert_count,
            count_if({is_alert} AND ({was_alert}) IS NOT TRUE) AS episode_count)"""

    deviations_df = apply_lookback_window(
        requests, SERVER_KEYS, CALL_ORDER, max(window_sizes), add_deviations
    )
    summary_exprs = [
        build_summary_sql(size, percent)
        for size in window_sizes
        for percent in threshold_percents
    ]
    return deviations_df.selectExpr(f"inline(array({', '.join(summary_exprs)}))")


def get_latest_requests(
    requests: DataFrame, n: int, order: Sequence[str] = CALL_ORDER
) -> DataFrame:
    """Return the latest ``n`` requests per server, ranked by ``age`` (1 is the newest)."""
    return get_top_n_per_key(
        requests, SERVER_KEYS, [desc(column) for column in order], n, "age"
    )


def build_current_windows(
    latest_requests: DataFrame, settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """Aggregate ``get_latest_requests`` output to one row per server, distances oldest first."""
    windows = latest_requests.groupBy("server_id").agg(
        expr(
            "sort_array(collect_list(struct(age, distance)), false).distance AS distances"
        ),
        min_by("request_id", "age").alias("last_request_id"),
        F.sum("distance").alias("total"),
    )
    drift_columns = window_drift(F.size("distances"), col("total"), settings)
    return windows.withColumns(drift_columns).select(
        "server_id",
        "window_size",
        "distances",
        "last_request_id",
        "window_mean",
        "drift_score",
        "drift_detected",
    )


def daily_feature_drift(
    requests: DataFrame, scaler: Scaler, settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """Compare each numeric feature's mean per ``call_date`` with its training mean.

    The score is null for days with fewer than ``settings.window_size`` requests.
    """
    daily_means = requests.groupBy("call_date").agg(
        count("*").alias("request_count"),
        *[avg(name).alias(name) for name in NUMERIC_FEATURES],
    )
    reference_means = map_from_arrays(
        lit(list(scaler.centers)),
        lit(list(scaler.centers.values())).cast("array<double>"),
    )
    score = when(
        col("request_count") >= settings.window_size,
        drift_score(col("day_mean"), col("reference_mean")),
    )
    return (
        daily_means.unpivot(
            ["call_date", "request_count"],
            list(NUMERIC_FEATURES),
            "feature",
            "day_mean",
        )
        .select("call_date", "feature", "request_count", "day_mean")
        .withColumn("reference_mean", reference_means[col("feature")])
        .withColumns(
            {"drift_score": score, "drift_detected": is_drifting(score, settings)}
        )
    )


def daily_code_drift(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Compare the airline and airport distributions per ``call_date`` with the training set's.

    ``shifted_share`` is the total variation distance: the fraction of requests that would have to
    change category for the distributions to match. ``unseen_share`` is the fraction whose category
    was not seen in training.
    """
    join_keys = ["feature", "category"]
    dictionary = CodeDictionary.learn(train)
    train_rows = dictionary.entries.selectExpr(
        f"sum(row_count) / {len(CATEGORICAL_FEATURES)}"
    ).scalar()
    reference_shares = dictionary.entries.select(
        *join_keys, (col("row_count") / train_rows).alias("usual_share")
    )
    daily_counts = checkpoint(
        unpivot_categories(requests, "call_date")
        .groupBy("call_date", *join_keys)
        .count()
    )
    daily_totals = daily_counts.groupBy("call_date", "feature").agg(
        F.sum("count").alias("request_count")
    )
    joined = join_lookup(
        daily_counts, reference_shares, join_keys, dictionary.size_bytes
    )
    return (
        join_lookup(
            joined,
            daily_totals,
            ["call_date", "feature"],
            estimate_size_bytes(daily_totals),
            "inner",
        )
        .groupBy("call_date", "feature", "request_count")
        .agg(
            expr(
                "sum(greatest(count / request_count - nvl(usual_share, 0), 0)) shifted_share"
            ),
            expr("sum(if(usual_share IS NULL, count / request_count, 0)) unseen_share"),
        )
    )


def _with_running_sum(rows: DataFrame, window: WindowSpec) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns(
        {
            "_seen": row_number().over(cumulative_window),
            "_sum": F.sum("distance").over(cumulative_window),
        }
    )


def _window_sum(window: WindowSpec, size: int) -> Column:
    """Subtract running sums to get the window sum, avoiding a sliding frame's re-sum per row."""
    return col("_sum") - lag("_sum", size, 0).over(window)
