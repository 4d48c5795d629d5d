"""Build labelled, stratified training and test sets from raw flights."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wheelsdown.columns import SPLITS
from wheelsdown.operators.dataset import label_flights
from wheelsdown.operators.split import with_split
from wheelsdown.settings import SplitSettings
from wheelsdown.sources.prepared import PreparedSets
from wheelsdown.sources.raw_flights import RawFlightSource

logger = logging.getLogger(__name__)


def prepare_splits(
    source: RawFlightSource,
    datasets: PreparedSets,
    sample_size: int | None = None,
    split_settings: SplitSettings = SplitSettings(),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite ``datasets`` and return every usable flight with its key and ``split``.

    ``sample_size`` limits the input to the first N raw rows, counted before filtering. For CSV
    sources, ``incomplete_files`` and ``malformed_records`` are written alongside the datasets.
    """
    raw = source.read(sample_size)
    split_df = with_split(label_flights(raw.flights, raw.key), raw.key, split_settings)
    train_df, test_df = (
        split_df.filter(col("split") == name).drop("split") for name in SPLITS
    )
    datasets.write(train_df, test_df, file_format, **raw.rejects)
    for table in raw.rejects:
        if rejected_count := datasets.read(table).count():
            logger.warning(
                "Left out %d: see %s/%s", rejected_count, datasets.current(), table
            )
    return split_df
