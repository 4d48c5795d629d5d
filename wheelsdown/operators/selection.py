"""Select the top n rows in a sort order without sorting or shuffling the full input.

A histogram of the leading sort column identifies the bucket containing the n-th row. That bucket
is refined until it is small enough to rank. Each pass is a map-side aggregation that shuffles only
bucket counts and narrows the search by a factor of about 4,000.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, shiftright, struct

HISTOGRAM_BITS = 12
MAX_RANKED_ROWS = 200_000


def build_top_n_filter(rows: DataFrame, order: Sequence[str], n: int) -> Column:
    """Build a predicate matching exactly the first ``n`` rows, or all rows if there are fewer."""
    return build_quota_filter(
        rows, lit(True), order, lambda sizes: dict.fromkeys(sizes, n)
    )


def build_quota_filter(
    rows: DataFrame,
    stratum: Column,
    order: Sequence[str],
    quota_fn: Callable[[dict], Mapping],
) -> Column:
    """Build a predicate matching the first rows of each stratum, up to its quota.

    ``stratum`` should have low cardinality, and ``quota_fn`` maps stratum sizes to quotas.
    ``order`` must be unique, non-null, and start with a nearly unique bigint column.
    """
    sort_keys = rows.select(stratum.alias("_stratum"), *order)
    histograms = _compute_histograms(sort_keys, order[0], bits=64)
    sizes = {
        name: sum(bucket.size for bucket in histogram)
        for name, histogram in histograms.items()
    }
    quotas = quota_fn(sizes)
    cutoff_ranks = {
        name: quota for name, quota in quotas.items() if 0 < quota < sizes[name]
    }
    conditions = [
        stratum == name for name, quota in quotas.items() if quota >= sizes[name]
    ]
    for cutoff_row in (
        _find_rows_at_ranks(sort_keys, order, cutoff_ranks, histograms)
        if cutoff_ranks
        else []
    ):
        upper_bound = struct(*[lit(cutoff_row[name]).alias(name) for name in order])
        # The first comparison is redundant, but unlike the struct one it allows predicate pushdown.
        within_quota = (col(order[0]) <= cutoff_row[order[0]]) & (
            struct(*order) <= upper_bound
        )
        conditions.append((stratum == cutoff_row["_stratum"]) & within_quota)
    return _any_of(conditions)


def _find_rows_at_ranks(
    sort_keys: DataFrame, order: Sequence[str], ranks: Mapping, histograms: Mapping
) -> list[Row]:
    """Find the row at the given rank in each stratum, searching all strata in each pass."""
    stratum = col("_stratum")
    value = col(order[0])
    while True:
        bucket_ranks = {
            name: _find_bucket_for_rank(histograms[name], rank)
            for name, rank in ranks.items()
        }
        ranks = {name: rank for name, (_, rank) in bucket_ranks.items()}
        target_buckets = [bucket for bucket, _ in bucket_ranks.values()]
        candidates = sort_keys.filter(
            _any_of(
                [
                    (stratum == b["_stratum"]) & value.between(b.low, b.high)
                    for b in target_buckets
                ]
            )
        )
        if all(b.size <= MAX_RANKED_ROWS or b.low == b.high for b in target_buckets):
            break
        histograms = _compute_histograms(
            candidates,
            order[0],
            max(b.high - b.low for b in target_buckets).bit_length(),
        )
    rank_window = Window.partitionBy(stratum).orderBy(*order)
    is_target_rank = _any_of(
        [(stratum == name) & (col("_rank") == rank) for name, rank in ranks.items()]
    )
    return (
        candidates.withColumn("_rank", row_number().over(rank_window))
        .filter(is_target_rank)
        .collect()
    )


def _compute_histograms(sort_keys: DataFrame, value: str, bits: int) -> dict:
    """Return ascending histogram buckets per stratum for a column spanning at most ``2**bits``."""
    bucket_stats = sort_keys.groupBy(
        "_stratum", shiftright(value, max(bits - HISTOGRAM_BITS, 0))
    ).agg(
        count("*").alias("size"), F.min(value).alias("low"), F.max(value).alias("high")
    )
    histograms = {}
    for bucket in sorted(bucket_stats.collect(), key=lambda b: b.low):
        histograms.setdefault(bucket["_stratum"], []).append(bucket)
    return histograms


def _find_bucket_for_rank(buckets: Sequence[Row], rank: int) -> tuple[Row, int]:
    """Return the bucket containing the row at ``rank`` and the row's rank within that bucket."""
    for bucket in buckets:
        if rank <= bucket.size:
            return bucket, rank
        rank -= bucket.size
    raise RuntimeError("The input changed between two passes over it")


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
