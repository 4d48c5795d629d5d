"""Deterministic range partitioning with boundaries that depend only on the keys.

``repartitionByRange`` samples its boundaries randomly and does not expose them. Fixed, known
boundaries are needed by writers that must produce identical files on every run, and by joins that
replicate a rule to each range it spans.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    lit,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from wheelsdown.llm.columns import hash_sample, let
from wheelsdown.session import get_shuffle_partitions

SAMPLED_KEYS_PER_RANGE = 64


@dataclass(frozen=True)
class Ranges:
    count: int
    first_keys: Column

    @classmethod
    def over(cls, df: DataFrame, key: Column, count: int | None = None) -> "Ranges":
        """Build up to ``count`` balanced ranges over a struct key (default: shuffle partition count)."""
        count = count or get_shuffle_partitions(df.sparkSession)
        keys = df.select(key.alias("key"))
        sample = hash_sample(
            keys, col("key"), SAMPLED_KEYS_PER_RANGE * count
        ).distinct()
        sorted_sample = (
            sample.coalesce(1).sortWithinPartitions("key").select(to_json("key"))
        )
        sampled_keys = [value for (value,) in sorted_sample.collect()]
        count = max(1, min(count, len(sampled_keys)))
        boundaries = ",".join(
            sampled_keys[len(sampled_keys) * i // count] for i in range(1, count)
        )
        return cls(
            count, from_json(lit(f"[{boundaries}]"), ArrayType(keys.schema[0].dataType))
        )

    def of(self, key: Column) -> Column:
        """Return the index of the range containing ``key``, using binary search."""
        steps = [lit(2**bit) for bit in reversed(range(self.count.bit_length()))]

        def binary_search(value: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                reaches_boundary = (
                    try_element_at(self.first_keys, index + step) <= value
                )
                return when(reaches_boundary, index + step).otherwise(index)

            return aggregate(array(*steps), lit(0), advance)

        return let(key, binary_search)

    def sort(self, df: DataFrame, *sort_cols: str | Column) -> DataFrame:
        """Repartition into one partition per ``range`` value and sort within each partition."""
        return df.repartitionById(self.count, "range").sortWithinPartitions(*sort_cols)
