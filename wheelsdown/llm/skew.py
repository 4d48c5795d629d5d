"""Joins on skewed data, where one key (such as a heavily duplicated text) may dominate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wheelsdown.session import get_shuffle_partitions

ROWS_PER_SALT = 256


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    count: str,
    spread_by: str,
    never_broadcast: bool = False,
) -> DataFrame:
    """Inner or left join ``rows`` to a materialized ``table``, salting skewed join keys.

    ``count`` names the column of ``table`` that holds the row count for each ``key``. Rows with a
    hot key are salted by the hash of ``spread_by``, and the matching table row is replicated for
    each salt. Salting broadcasts only the list of hot keys. That list has at most one entry per
    shuffle partition, so an unlisted key has no more rows than an average partition. The counts
    affect only load balancing, not the result.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    desired_salts = greatest(ceil(col(count) / ROWS_PER_SALT), lit(1))
    num_salts = least(desired_salts, lit(4 * num_partitions))
    hot_keys = table.filter(col(count) > ROWS_PER_SALT).orderBy(desc(count), key)
    hot_keys = hot_keys.limit(num_partitions).select(key, num_salts.alias("_salts"))

    row_salt = pmod(xxhash64(spread_by), coalesce("_salts", lit(1)))
    salted = rows.join(broadcast(hot_keys), key, "left").withColumn("_salt", row_salt)
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    replicated = replicated.hint("merge") if never_broadcast else replicated
    return salted.drop("_salts").join(replicated, [key, "_salt"], how).drop("_salt")
