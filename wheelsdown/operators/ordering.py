"""Exact, skew-resistant row numbering and window computations.

A standard window sends all rows of a key, or of the whole table, to one task. These operators
range-partition on the full sort order instead, so a skewed key spans several partitions and each
partition receives only the state it needs from preceding ones. The order columns must be unique
within a key.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from wheelsdown.session import checkpoint

RANGE_ID_COLUMN = "_range"
RANGE_POSITION_COLUMN = "_place"
_ROWS_AFTER_COLUMN = "_rows_after"

# Number of IDs that monotonically_increasing_id() reserves for each partition.
IDS_PER_PARTITION = 2**33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global, 1-based row number in the given sort order."""
    return _number_partitioned_rows(
        _partition_by_range(df, order_by), output_column
    ).drop(RANGE_ID_COLUMN, _ROWS_AFTER_COLUMN)


def apply_lookback_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    row_number_column: str | None = None,
) -> DataFrame:
    """Evaluate window functions that read at most ``lookback`` preceding rows per key.

    ``window_fn`` takes a DataFrame and an ordered window, and adds its columns. The trailing rows
    of each range partition are temporarily replicated to the following partitions. Every range is
    non-empty, so a row with ``n`` rows after it in its own partition is needed by at most
    ``lookback - n`` further partitions.

    The result has two extra columns: ``RANGE_ID_COLUMN``, by which it is partitioned, and
    ``RANGE_POSITION_COLUMN``, a bigint that increases, with gaps, in the order of ``keys`` and
    ``order_by``. If ``row_number_column`` is set, a 1-based row number in that order is also added.
    """
    num_partitions = _get_max_range_partitions(df.sparkSession)
    partitioned = _partition_by_range(df, [*keys, *order_by], num_partitions)
    if row_number_column:
        partitioned = _number_partitioned_rows(partitioned, row_number_column)
    last_range_id = f"least({RANGE_ID_COLUMN} + int(greatest({lookback} - {_ROWS_AFTER_COLUMN}, 0)), {num_partitions - 1})"
    replicated = (
        partitioned.withColumn(
            RANGE_POSITION_COLUMN,
            expr(
                f"({RANGE_ID_COLUMN} + 1) * {IDS_PER_PARTITION} - 1 - {_ROWS_AFTER_COLUMN}"
            ),
        )
        .withColumn(
            RANGE_ID_COLUMN,
            explode(expr(f"sequence({RANGE_ID_COLUMN}, {last_range_id})")),
        )
        .drop(_ROWS_AFTER_COLUMN)
        .repartitionById(num_partitions, RANGE_ID_COLUMN)
    )
    windowed = window_fn(
        replicated,
        Window.partitionBy(*keys, RANGE_ID_COLUMN).orderBy(RANGE_POSITION_COLUMN),
    )
    return windowed.filter(
        f"{RANGE_ID_COLUMN} = {RANGE_POSITION_COLUMN} div {IDS_PER_PARTITION}"
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Mapping[str, str],
    max_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima per non-null key.

    ``sum_columns`` and ``max_columns`` map each output column to its source column.
    """
    aggregations = {name: (F.sum, source) for name, source in sum_columns.items()}
    aggregations |= {
        name: (F.max, source) for name, source in (max_columns or {}).items()
    }
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        )
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only one key can span a partition boundary, so this table has at most one row per partition.
    prefix_aggregates = (
        partitioned.groupBy(*keys, RANGE_ID_COLUMN)
        .agg(
            *[
                agg_fn(agg_fn(source)).over(prefix_window).alias(f"_{target}")
                for target, (agg_fn, source) in aggregations.items()
            ]
        )
        .dropna(how="all", subset=[f"_{name}" for name in aggregations])
    )
    running_window = (
        Window.partitionBy(*keys, RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_running_aggregate(name: str) -> Column:
        agg_fn, source = aggregations[name]
        local_value = agg_fn(source).over(running_window)
        prefix_column = f"_{name}"
        return (
            local_value + zeroifnull(prefix_column)
            if name in sum_columns
            else greatest(local_value, prefix_column)
        )

    return (
        partitioned.repartitionById(
            _get_max_range_partitions(df.sparkSession), RANGE_ID_COLUMN
        )
        .join(broadcast(prefix_aggregates), [*keys, RANGE_ID_COLUMN], "left")
        .withColumns({name: build_running_aggregate(name) for name in aggregations})
        .drop(RANGE_ID_COLUMN, *[f"_{name}" for name in aggregations])
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows per key, with their row number in ``rank_column``.

    Spark applies the limit before the shuffle, so even a skewed key shuffles at most ``n`` rows
    per input partition.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= n)


def _partition_by_range(
    df: DataFrame, order_by: Sequence[str], count: int | None = None
) -> DataFrame:
    """Range-partition ``df``, adding each row's partition ID and offset from the partition's end.

    If ``count`` is omitted, the number of partitions is determined at execution time.
    """
    rows_after = monotonically_increasing_id() % IDS_PER_PARTITION
    return (
        df.repartitionByRange(*filter(None, [count]), *order_by)
        .sortWithinPartitions(*order_by, ascending=False)
        .withColumns(
            {RANGE_ID_COLUMN: spark_partition_id(), _ROWS_AFTER_COLUMN: rows_after}
        )
    )


def _number_partitioned_rows(partitioned: DataFrame, output_column: str) -> DataFrame:
    """Add a global row number to range-partitioned rows.

    Range boundaries are sampled, so the partitions are checkpointed before they are counted.
    """
    partitioned = checkpoint(partitioned)
    partition_sizes = dict(partitioned.groupBy(RANGE_ID_COLUMN).count().collect())
    end_offsets = accumulate(
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    )
    last_row_number = (
        f"array({', '.join(f'{end}L' for end in end_offsets)})[{RANGE_ID_COLUMN}]"
    )
    return partitioned.withColumn(
        output_column, expr(f"{last_row_number} - {_ROWS_AFTER_COLUMN}")
    )


def _get_max_range_partitions(spark: SparkSession) -> int:
    """Return the maximum number of partitions a shuffle can produce in this session."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(initial_partitions or 0),
    )
