"""Split large buckets of texts that are similar but fall below the near-duplicate threshold.

Pages generated from one template share most MinHash tokens, so tree splitting cannot separate
them, and block-wise comparison takes quadratic time. They are regrouped with the prefix and
positional filters of Xiao, Wang, Lin and Yu (2008), which produce no false negatives:

Sort the shingles of each set by ascending frequency in the bucket. If the first shingle shared by
sets A and B is preceded by ``a`` shingles in A and ``b`` in B, their Jaccard similarity is at most
(|A| - a) / (|A| + b). A is therefore assigned to a shingle's group only if that bound meets the
threshold for the smallest ``b`` in the group. A text's unique content sorts first, which keeps the
text out of the groups for template shingles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)

from wheelsdown.llm.chosen_path import shingle_sets
from wheelsdown.llm.skew import salted_join
from wheelsdown.llm.tasks import Batches, map_batches, materialize, slice_by_text_bytes
from wheelsdown.llm.words import build_list_array, lengths_to_offsets
from wheelsdown.session import spread

_join_shingles = partial(
    salted_join, key="shingle", count="count", spread_by="member", never_broadcast=True
)


def regroup_by_prefix_filter(
    members: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Assign (``member``, ``seats``, ``text``) rows to new leaves so every matching pair shares one.

    Each ``leaf`` is identified by the hash of the member with the fewest rarer shingles. That
    member is the closest to the others, which makes it the best pivot.
    """

    def can_meet_threshold(other_position: Column) -> Column:
        max_overlap = col("size") - col("rarer")
        min_union = col("size") + other_position
        return max_overlap * threshold.denominator >= min_union * threshold.numerator

    prefixes = materialize(
        _rank_shingles_by_frequency(members, shingle_words).filter(
            can_meet_threshold(lit(0))
        ),
        "prefixes",
    )
    pivot = F.min(struct("rarer", xxhash64("member").alias("leaf"))).alias("closest")
    groups = prefixes.groupBy("shingle").agg(pivot, count("*").alias("count"))
    grouped = _join_shingles(
        prefixes, materialize(groups.filter("count > 1"), "groups")
    )
    leaves = grouped.filter(can_meet_threshold(col("closest.rarer")))
    return materialize(
        leaves.select("closest.leaf", "member", "seats").distinct(), "leaves"
    )


def _rank_shingles_by_frequency(members: DataFrame, shingle_words: int) -> DataFrame:
    """Return each member's shared shingles with their rank (``rarer``) among its ``size`` shingles."""
    schema = "member binary, seats long, size long, shingles array<long>"
    sets = map_batches(spread(members), _list_shingles, schema, shingle_words)
    occurrences = sets.select(
        "member", "seats", "size", explode("shingles").alias("shingle")
    )
    shared_counts = materialize(
        occurrences.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    per_member = _join_shingles(occurrences, shared_counts).groupBy(
        "member", "seats", "size"
    )
    sorted_shingles = per_member.agg(
        expr("sort_array(collect_list(struct(count, shingle))) AS ordered")
    )
    n_unique = (col("size") - size("ordered")).alias("own")
    ranked = sorted_shingles.select(
        "member", "seats", "size", n_unique, col("ordered.shingle").alias("shared")
    )
    ranked = ranked.select("*", posexplode("shared").alias("place", "shingle"))
    return ranked.selectExpr(
        "member", "seats", "size", "shingle", "own + place AS rarer"
    )


def _list_shingles(batches: Batches, shingle_words: int) -> Iterator[dict]:
    for batch in slice_by_text_bytes(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        sizes = [len(shingles) for shingles in sets]
        yield {
            "member": batch["member"],
            "seats": batch["seats"],
            "size": sizes,
            "shingles": build_list_array(
                np.concatenate(sets).view(np.int64), lengths_to_offsets(sizes)
            ),
        }
