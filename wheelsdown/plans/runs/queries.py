"""Upsert, rank and summarise tracked training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wheelsdown.jobs.monitor import merge_run_records
from wheelsdown.operators import runs
from wheelsdown.sources.outputs import create_scratch_output
from wheelsdown.sources.tables import read_table


def upsert_run_records(
    spark: SparkSession, data_dir: str, cutover: str = "2024-07-01"
) -> DataFrame:
    """Build the runs table from the records stored before ``cutover``, then upsert the rest."""
    records = read_table(spark, data_dir, "tracked_runs")
    in_initial_load = col("stored_at") < lit(cutover).cast("timestamp_ntz")
    table = create_scratch_output(spark, "runs")
    merge_run_records(records.filter(in_initial_load), table)
    return merge_run_records(records.filter(~in_initial_load), table).read("runs")


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three finished runs per experiment by F1."""
    return runs.get_best_runs(read_table(spark, data_dir, "tracked_runs"))


def run_setting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise run completion and F1 for each hyperparameter combination."""
    return runs.summarise_by_hyperparameters(
        read_table(spark, data_dir, "tracked_runs")
    )
