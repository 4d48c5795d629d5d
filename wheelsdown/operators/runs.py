"""Query training run records, where each update to a run is stored as a new revision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, max_by, struct, when

from wheelsdown.functions.expressions import is_number
from wheelsdown.operators.ordering import get_top_n_per_key
from wheelsdown.settings import NO_WEIGHTING

HYPERPARAMETER_COLUMNS = ("max_iter", "c_value", "class_weight")


def flatten_run_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten metrics into columns and normalise "no class weighting" values to null."""
    class_weight = when(~col("class_weight").isin(*NO_WEIGHTING), col("class_weight"))
    return records.withColumn("class_weight", class_weight).select(
        "run_id",
        "revision",
        "recorded_at",
        "experiment",
        "run_name",
        "run_status",
        *HYPERPARAMETER_COLUMNS,
        "scores.*",
        *extra_columns,
    )


def get_latest_run_records(flattened: DataFrame) -> DataFrame:
    """Return each run's latest record in full, by revision because timestamps are unreliable."""
    record = struct(*[column for column in flattened.columns if column != "run_id"])
    latest = flattened.groupBy("run_id").agg(max_by(record, "revision").alias("record"))
    return latest.select("run_id", "record.*")


def get_best_runs(records: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` finished runs by F1 per experiment; ties go to the older run."""
    output_columns = ["run_id", "run_name", *HYPERPARAMETER_COLUMNS, "f1"]
    flattened = flatten_run_records(records).select(
        *output_columns, "revision", "experiment", "run_status"
    )
    finished_runs = get_latest_run_records(flattened).filter(_has_result())
    ranked = get_top_n_per_key(
        finished_runs, ["experiment"], [desc("f1"), "run_id"], n, "run_rank"
    )
    return ranked.select("experiment", "run_rank", *output_columns)


def summarise_by_hyperparameters(records: DataFrame) -> DataFrame:
    """Aggregate run status counts and F1 statistics per hyperparameter combination."""
    flattened = flatten_run_records(records).select(
        "run_id", "revision", "run_status", *HYPERPARAMETER_COLUMNS, "f1"
    )
    f1 = when(_has_result(), col("f1"))
    return (
        get_latest_run_records(flattened)
        .groupBy("c_value", "max_iter", "class_weight")
        .agg(
            count("*").alias("run_count"),
            expr("count_if(run_status = 'FINISHED') AS finished_count"),
            expr("count_if(run_status = 'FAILED') AS failed_count"),
            avg(f1).alias("mean_f1"),
            F.min(f1).alias("min_f1"),
            F.max(f1).alias("max_f1"),
        )
    )


def _has_result() -> Column:
    return (col("run_status") == "FINISHED") & is_number("f1")
