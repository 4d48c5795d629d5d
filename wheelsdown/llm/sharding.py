"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, with no hash ring or lookup table.
A newly added shard takes an equal share of rows from each existing shard, and no other rows move.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, struct, when, xxhash64
from pyspark.sql.types import IntegralType

from wheelsdown.llm.columns import unpack_row, pack_row
from wheelsdown.llm.ranges import Ranges
from wheelsdown.llm.tasks import materialize, ship_library

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key, which is its last jump target below ``num_shards``."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active):
        states = states * _MULTIPLIER + 1
        next_shards = (shard_ids[active] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        in_range = next_shards < num_shards
        active = active[in_range]
        states = states[in_range]
        shard_ids[active] = next_shards[in_range]
    return shard_ids


def with_shard(
    df: DataFrame, key: str, num_shards: int, output_col: str = "shard"
) -> DataFrame:
    """Add or replace ``output_col`` with each row's shard id, from 0 to ``num_shards - 1``.

    Integer keys are used directly, for compatibility with other jump hash implementations; other
    types are hashed with ``xxhash64`` first. Rows with the same key share a shard, and null keys go
    to shard 0. Only the key is sent to Python, and no shuffle is required.
    """
    return df.withColumn(output_col, _shard_id(df, key, num_shards))


def count_shard_moves(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Count the rows moved by resharding, as ``n_rows`` per ``source`` and ``target`` shard."""
    source = _shard_id(df, key, num_shards)
    target = _shard_id(df, key, new_num_shards)
    assignments = df.select(source.alias("source"), target.alias("target"))
    counts = assignments.groupBy("source", "target").agg(count("*").alias("n_rows"))
    return counts.filter("source != target")


def with_slot(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add or replace ``slot`` with a contiguous, zero-based row number within each ``shard``.

    Rows are ordered by ``sort_cols``, nulls first; ties get consecutive slots. To avoid sorting a
    whole shard in one task, rows are range-partitioned and each range is offset by the row count
    of the preceding ranges.
    """
    keyed = df.select(pack_row(), "shard", struct(*sort_cols).alias("key"))
    ranges = Ranges.over(keyed, col("key"))
    with_range = keyed.withColumn("range", ranges.of(col("key")))
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("range"))
    range_counts = with_range.groupBy("shard", "range").count()
    offsets = range_counts.select(
        "shard", "range", (running_count - col("count")).alias("first")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("key")
    )
    with_offset = with_range.join(
        materialize(offsets, "first-slots"), ["shard", "range"], "left"
    )
    return unpack_row(with_offset, slot=col("first") + row_number - 1)


def write_shards(df: DataFrame, key: str, num_shards: int, output_dir: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new directory, splitting large shards across tasks."""
    with_shard(df, key, num_shards).hint("rebalance", "shard").write.parquet(
        output_dir, partitionBy="shard"
    )


def _shard_id(df: DataFrame, key: str, num_shards: int) -> Column:
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.fill_null(0).to_numpy(), num_shards))

    ship_library(df.sparkSession)
    key_col = col(key)
    if isinstance(df.select(key_col).schema[0].dataType, IntegralType):
        return jump_hash_udf(key_col.cast("long"))
    return jump_hash_udf(when(key_col.isNotNull(), xxhash64(key_col)))
