"""Build a labelled dataset from raw flight records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from wheelsdown.columns import FEATURES, LABEL
from wheelsdown.functions.flights import drop_reason, is_delayed, is_usable
from wheelsdown.operators.selection import build_top_n_filter

DEFAULT_SAMPLE_SIZE = 200_000
MONTH = ("flight_year", "flight_month")


def get_earliest_flights(
    flights: DataFrame, sample_size: int | None = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``sample_size`` flights by ``row_id``, or all flights if it is ``None``.

    Unusable flights are included. Files are in date order, so this selects the earliest period
    rather than a random sample.
    """
    if sample_size is None:
        return flights
    return flights.filter(build_top_n_filter(flights, ["row_id"], sample_size))


def label_flights(flights: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select ``extra_columns``, features and the label for completed flights with complete data."""
    return flights.filter(is_usable()).select(
        *extra_columns, *FEATURES, is_delayed().cast("int").alias(LABEL)
    )


def count_monthly_filter_outcomes(flights: DataFrame) -> DataFrame:
    """Count retained flights by label and dropped flights by reason for each month."""
    retained_outcome = when(is_delayed(), "kept_delayed").otherwise("kept_on_time")
    counts = flights.groupBy(
        *MONTH, coalesce(drop_reason(), retained_outcome).alias("outcome")
    ).agg(count("*").alias("flight_count"))
    month_total = F.sum("flight_count").over(Window.partitionBy(*MONTH))
    return counts.withColumn("month_share", col("flight_count") / month_total)
