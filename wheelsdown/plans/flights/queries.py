"""Sample, label, split and profile raw flights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wheelsdown.columns import LABEL, RAW_COLUMNS
from wheelsdown.operators import dataset, profiles
from wheelsdown.operators.split import plan_splits, with_split
from wheelsdown.operators.validation import audit_as_requests
from wheelsdown.settings import SplitSettings
from wheelsdown.sources.tables import read_table


def head_sample(
    spark: SparkSession,
    data_dir: str,
    sample_size: int | None = dataset.DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Return the first raw flights in file order for quick training runs; ``None`` returns all."""
    flights = read_table(spark, data_dir, "flights").select("row_id", *RAW_COLUMNS)
    return dataset.get_earliest_flights(flights, sample_size)


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed flights with no missing values, labelled 1 if more than 15 minutes late."""
    return _read_labelled_flights(spark, data_dir, "row_id")


def dataset_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights retained and dropped during preparation, by month and drop reason."""
    return dataset.count_monthly_filter_outcomes(read_table(spark, data_dir, "flights"))


def stratified_split(
    spark: SparkSession, data_dir: str, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Assign each labelled flight to train or test using an exact split stratified by label."""
    assigned = with_split(
        _read_labelled_flights(spark, data_dir, "row_id"), ["row_id"], settings
    )
    return assigned.select("row_id", LABEL, "split")


def prepare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual class distribution of each split to verify stratification."""
    grouped = stratified_split(spark, data_dir).groupBy("split", LABEL)
    counts = grouped.agg(count("*").alias("flight_count"))
    split_total = F.sum("flight_count").over(Window.partitionBy("split"))
    return counts.withColumn("side_share", col("flight_count") / split_total)


def split_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row counts per class and split if each airline were split independently."""
    return plan_splits(_read_labelled_flights(spark, data_dir), "airline")


def audit_flights_as_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled flights per airline that the service would reject, recode or flag."""
    return audit_as_requests(_read_labelled_flights(spark, data_dir), "airline")


def delay_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay rates by feature value."""
    return profiles.compute_delay_rates(_read_labelled_flights(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per airline, for comparison with the label threshold."""
    return profiles.estimate_delay_quantiles(
        read_table(spark, data_dir, "flights"), "airline"
    )


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly cardinality of categorical features and their combinations.

    Useful for sizing the model and detecting changes in the coding scheme.
    """
    return profiles.estimate_feature_cardinality(
        _read_labelled_flights(spark, data_dir, "flight_year"), dataset.MONTH
    )


def _read_labelled_flights(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return dataset.label_flights(read_table(spark, data_dir, "flights"), extra_columns)
