"""Stratified train/test splits with exact sizes.

The test set gets ``ceil(n * test_share)`` of the ``n`` rows. Class 0 gets its proportional share
of the training rows, rounded half up, and class 1 gets the remainder.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, when, xxhash64

from wheelsdown.columns import LABEL
from wheelsdown.errors import DataError
from wheelsdown.operators.selection import build_quota_filter
from wheelsdown.settings import SplitSettings


def training_quotas(class_rows: Mapping[int, int], test_share: float) -> dict[int, int]:
    """Return the number of training rows for each class."""
    total_rows = sum(class_rows.values())
    if total_rows == 0:
        return {}
    test_rows = math.ceil(total_rows * Fraction(str(test_share)))
    train_rows = total_rows - test_rows
    if 1 in class_rows.values():
        raise DataError(
            f"A class of one row cannot be split; rows per class: {dict(class_rows)}"
        )
    if min(train_rows, test_rows) < len(class_rows):
        raise DataError(
            f"{train_rows} training and {test_rows} test rows cannot hold each class"
        )
    on_time_quota = math.floor(
        Fraction(class_rows.get(0, 0) * train_rows, total_rows) + Fraction(1, 2)
    )
    return {
        label: train_rows - on_time_quota if label else on_time_quota
        for label in class_rows
    }


def with_split(
    labelled: DataFrame, key: Sequence[str], settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add ``split``, assigning the rows with the lowest ``key`` hashes in each class to 'train'.

    Only the cutoff hash for each class has to be found. Assignment is then a row-level
    comparison, so it needs no shuffle and does not depend on partitioning or row order.
    """
    hashed = labelled.withColumn("_draw", xxhash64(lit(settings.seed), *key))
    quota_fn = partial(training_quotas, test_share=settings.test_share)
    is_train = build_quota_filter(hashed, col(LABEL), ["_draw", *key], quota_fn)
    return hashed.withColumn("split", when(is_train, "train").otherwise("test")).drop(
        "_draw"
    )


def plan_splits(
    labelled: DataFrame, group_column: str, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Compute per-class train and test sizes as if each group were split independently.

    The sizes are null for groups that are too small to split.
    """
    test_share = Fraction(str(settings.test_share))
    group_counts = labelled.groupBy(group_column).agg(
        count("*").cast("decimal(19,0)").alias("n"),
        count_if(col(LABEL) == 0).alias("on_time"),
        count_if(col(LABEL) == 1).alias("delayed"),
    )
    train_rows = expr(
        f"n * {test_share.denominator - test_share.numerator} div {test_share.denominator}"
    )
    group_quotas = group_counts.withColumn("train", train_rows).withColumns(
        {
            "splittable": expr("""on_time != 1 AND delayed != 1
                   AND least(train, n - train) >= sign(on_time) + sign(delayed)"""),
            "on_time_train": expr(
                "(2 * on_time::decimal(19,0) * train + n) div (2 * n)"
            ),
        }
    )
    class_quotas = group_quotas.selectExpr(
        group_column,
        "splittable",
        f"""stack(2, 0, on_time, on_time_train, 1, delayed, train - on_time_train)
            AS ({LABEL}, class_rows, quota)""",
    )
    return class_quotas.filter("class_rows > 0").selectExpr(
        group_column,
        LABEL,
        "class_rows",
        "splittable",
        "if(splittable, quota, NULL) AS train_rows",
        "if(splittable, class_rows - quota, NULL) AS test_rows",
    )
