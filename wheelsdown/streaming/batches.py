"""Run streams with exactly-once semantics for each micro-batch and each request in it."""

from collections.abc import Callable, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wheelsdown.operators.counters import IncrementalAggregation
from wheelsdown.session import (
    run_concurrently,
    releasing_scratch,
    materialise_to_parquet,
)
from wheelsdown.sources.outputs import Output, write_tables
from wheelsdown.streaming.seen_ids import SeenIdStore

CURRENT_TABLE = "current"

# Takes the batch, its output folder, and the previous batch's folder (None for the first batch).
BatchWriter = Callable[[DataFrame, str, str | None], None]


def start(
    stream_df: DataFrame,
    output: Output,
    write_batch: BatchWriter,
    interval: str | None = None,
    mode: str = "append",
    once_per: str | None = None,
) -> StreamingQuery:
    """Start a query that commits one version of ``output`` per batch, numbered by batch id.

    Each batch's results and state are committed atomically. Spark replays a batch if the query
    stopped before checkpointing it; the write is skipped if that version is already committed.
    Without an ``interval``, the query stops after processing all available data. If ``once_per``
    names an id column, rows are deduplicated on it across batches before ``write_batch`` runs.
    """
    folder_by_batch_id: dict[int, str] = {}

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only the first batch after a start or restart has to look up versions in storage.
        previous_folder = folder_by_batch_id.pop(batch_id - 1, None)
        if previous_folder is None and output.version(batch_id):
            # Already committed, but the batch must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        if previous_folder is None and batch_id:
            previous_folder = output.version(batch_id - 1)
        with output.new_version(batch_id) as folder, releasing_scratch(output.spark):
            if once_per:
                seen_ids = SeenIdStore(f"{output.location}/ids", once_per, batch_id)
                deduped_df = seen_ids.first_copies(batch_df)
                writes = partial(
                    write_batch, deduped_df, folder, previous_folder
                ), partial(seen_ids.add, deduped_df)
                run_concurrently(batch_df.sparkSession, call, writes)
            else:
                write_batch(batch_df, folder, previous_folder)
        folder_by_batch_id[batch_id] = folder

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", output.checkpoint_location)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output: Output,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each batch's updated groups to ``changed`` and upsert them into ``current``."""

    def upsert_batch(
        batch_df: DataFrame, folder: str, previous_folder: str | None
    ) -> None:
        current_df = changed_df = materialise_to_parquet(batch_df, f"{folder}/changed")
        if previous_folder:
            previous_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
                f"{previous_folder}/{CURRENT_TABLE}"
            )
            join_condition = [
                previous_df[key].eqNullSafe(changed_df[key]) for key in keys
            ]
            current_df = previous_df.join(
                changed_df, join_condition, "left_anti"
            ).union(changed_df)
        current_df.write.parquet(f"{folder}/{CURRENT_TABLE}")

    return start(aggregated_df, output, upsert_batch, interval, mode="update")


def start_aggregation_stream(
    requests_df: DataFrame,
    aggregation: IncrementalAggregation,
    output: Output,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge deduplicated requests into running ``totals`` and write ``current`` and ``changed``."""

    def update_totals(
        batch_df: DataFrame, folder: str, previous_folder: str | None
    ) -> None:
        partials_df = batch_df.select(
            aggregation.key, *aggregation.folds, lit(True).alias("changed")
        )
        if previous_folder:
            previous_df = batch_df.sparkSession.read.schema(partials_df.schema).parquet(
                f"{previous_folder}/totals"
            )
            partials_df = partials_df.union(
                previous_df.withColumn("changed", lit(False))
            )
        totals_df = materialise_to_parquet(
            aggregation.fold(partials_df, F.max("changed").alias("changed")),
            f"{folder}/totals",
        )
        changed_df = totals_df.filter("changed")
        write_tables(
            folder,
            {
                CURRENT_TABLE: aggregation.shown(totals_df),
                "changed": aggregation.shown(changed_df),
            },
        )

    return start(
        aggregation.parts(requests_df),
        output,
        update_totals,
        interval,
        once_per="request_id",
    )
