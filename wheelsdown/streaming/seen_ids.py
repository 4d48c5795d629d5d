"""Deduplicate a stream using a table of seen IDs instead of Spark's state store.

Duplicates have the same ``received_at``, so the table is partitioned by day and sorted by hour,
and each batch reads only the hours it contains. IDs never expire, so calls and their duplicates
can arrive arbitrarily late, yet the cost per batch does not grow with the age of the stream.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wheelsdown.session import stage
from wheelsdown.sources import files

_EPOCH_DAY_SQL = "unix_date(date(received_at))"
_EPOCH_HOUR_SQL = f"24L * {_EPOCH_DAY_SQL} + hour(received_at)"


@dataclass(frozen=True)
class SeenIdStore:
    """One batch's view of the seen IDs. A replay ignores IDs written by its failed attempt."""

    location: str
    key: str
    batch_id: int

    def first_copies(self, batch: DataFrame) -> DataFrame:
        """Deduplicate the batch and drop rows whose key appeared in an earlier batch."""
        spark = batch.sparkSession
        distinct_rows = stage(batch.distinct(), "batch")
        hours = [
            hour
            for (hour,) in distinct_rows.selectExpr(_EPOCH_HOUR_SQL)
            .distinct()
            .collect()
        ]
        partition_paths = {f"{self.location}/day={hour // 24}" for hour in hours}
        existing_paths = [path for path in partition_paths if files.exists(spark, path)]
        if not existing_paths:
            return distinct_rows
        seen_ids = spark.read.schema(
            f"{self.key} bigint, batch_id bigint, hour bigint"
        ).parquet(*existing_paths)
        hour_filter = f"hour IN ({', '.join(map(str, hours))})"
        previous_ids = seen_ids.filter(f"batch_id < {self.batch_id} AND {hour_filter}")
        return stage(
            distinct_rows.join(previous_ids, self.key, "left_anti").select(
                *batch.columns
            ),
            "new-rows",
        )

    def add(self, df: DataFrame) -> None:
        exprs = (
            self.key,
            f"{self.batch_id}L AS batch_id",
            f"{_EPOCH_HOUR_SQL} AS hour",
            f"{_EPOCH_DAY_SQL} AS day",
        )
        rebalanced_ids = df.selectExpr(*exprs).hint("rebalance", "day")
        sorted_ids = rebalanced_ids.sortWithinPartitions("day", "hour")
        sorted_ids.write.parquet(self.location, mode="append", partitionBy="day")
