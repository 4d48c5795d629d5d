"""Join a large table to a lookup table of any size with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

BROADCAST_LIMIT_BYTES = 64 * 2**20
NUM_SALT_BUCKETS = 32


def build_table_size_expr(df: DataFrame) -> Column:
    """Build an aggregate that bounds the byte size of a table of scalars and short numeric arrays."""
    string_lengths = [
        f"nvl(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{32 * len(df.columns)}L", *string_lengths])
    return expr(f"coalesce(sum({row_bytes}), 0)")


def estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(build_table_size_expr(df)).first()[0]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    size_bytes: int,
    how: str = "left",
) -> DataFrame:
    """Broadcast ``lookup`` if its measured size allows, otherwise use a salted sort-merge join.

    The salt is derived from the source partition ID. It spreads a skewed key, such as a hub
    airport, over many tasks even if its rows are identical. Adaptive query execution splits any
    partitions that remain skewed.
    """
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup), list(join_keys), how)
    salted_rows = rows.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_rows.join(
        salted_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
