"""Tests that range-partitioned operators match plain Python results regardless of partitioning."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import collect_list, lag, lit, spark_partition_id

from wheelsdown.operators import lookup, selection
from wheelsdown.operators.ordering import (
    RANGE_POSITION_COLUMN,
    apply_lookback_window,
    with_global_row_number,
    with_running_totals,
)
from wheelsdown.session import default_settings, create_local_dataframe

SCHEMA = "key int, step bigint, amount int"


def make_skewed_rows(count):
    rng = random.Random(count)
    steps = rng.sample(range(-count, count), count)
    return [(rng.choice([1, 1, 1, 1, 0, 2]), step, rng.randint(0, 9)) for step in steps]


@pytest.fixture(params=["2", "40"])
def partitions(spark, request):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize(
    "count, reach", [(0, 3), (1, 3), (35, 19), (400, 1), (400, 60)]
)
def test_lookback_window_contains_expected_preceding_rows(
    spark, partitions, count, reach
):
    rows = make_skewed_rows(count)

    def collect_steps(df, window):
        return df.withColumn(
            "seen", collect_list("step").over(window.rowsBetween(-reach, 0))
        )

    actual = apply_lookback_window(
        create_local_dataframe(spark, rows, SCHEMA),
        ["key"],
        ["step"],
        reach,
        collect_steps,
    ).collect()
    actual.sort(key=lambda row: row[RANGE_POSITION_COLUMN])
    assert [(row.key, row.step, row.amount) for row in actual] == sorted(rows)
    for row in actual:
        step_history = sorted(
            step for key, step, _ in rows if key == row.key and step <= row.step
        )
        assert row.seen == step_history[-reach - 1 :]


def test_lookback_is_correct_when_shuffle_partitions_change_before_execution(
    spark, partitions
):
    def add_previous_id(df, window):
        return df.withColumn("previous", lag("id", 1, -1).over(window))

    result_df = apply_lookback_window(spark.range(3000), [], ["id"], 1, add_previous_id)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert sorted(row.previous for row in result_df.collect()) == list(
            range(-1, 2999)
        )


def test_lookback_distributes_single_key_across_partitions(spark):
    input_df = spark.range(8000).withColumn("key", lit(1))

    def add_previous_id(df, window):
        return df.withColumn("previous", lag("id").over(window))

    result_df = apply_lookback_window(
        input_df, ["key"], ["id"], 1, add_previous_id
    ).withColumn("task", spark_partition_id())
    assert max(Counter(row.task for row in result_df.collect()).values()) < 2000


@pytest.mark.parametrize("count", [0, 1, 300])
def test_global_row_numbers_are_consecutive_in_sort_order(spark, partitions, count):
    rows = make_skewed_rows(count)
    numbered_df = with_global_row_number(
        create_local_dataframe(spark, rows, SCHEMA), ["key", "step"], "position"
    )
    assert [row.position for row in sorted(numbered_df.collect())] == list(
        range(1, count + 1)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_range_partitions(spark, partitions, keys):
    df = create_local_dataframe(spark, make_skewed_rows(300), SCHEMA)
    actual = with_running_totals(df, keys, ["step"], {"total": "amount"}).collect()
    assert len(actual) == 300
    for key in (0, 1, 2):
        group_rows = sorted(
            (row for row in actual if not keys or row.key == key),
            key=lambda row: row.step,
        )
        assert [row.total for row in group_rows] == list(
            accumulate(row.amount for row in group_rows)
        )


@pytest.mark.parametrize("n", [0, 1, 2, 120, 402, 403, 500])
def test_top_n_filter_handles_clustered_and_extreme_values(spark, monkeypatch, n):
    monkeypatch.setattr(selection, "MAX_RANKED_ROWS", 5)
    values = [
        -(2**63),
        *range(-100, 100),
        *range(2**40, 2**40 + 200_000, 1000),
        2**50,
        2**63 - 1,
    ]
    df = create_local_dataframe(
        spark, [(value,) for value in reversed(values)], "value bigint"
    )
    top_n_df = df.filter(selection.build_top_n_filter(df, ["value"], n))
    assert sorted(row.value for row in top_n_df.collect()) == values[:n]


def test_top_n_filter_breaks_ties_on_next_sort_column(spark):
    rows = [(1, "c"), (1, "a"), (1, "b"), (0, "z")]
    df = create_local_dataframe(spark, rows, "value bigint, name string")
    top_n_df = df.filter(selection.build_top_n_filter(df, ["value", "name"], 3))
    assert {row.name for row in top_n_df.collect()} == {"z", "a", "b"}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_broadcast_join(spark, capsys, how):
    skewed_df = create_local_dataframe(spark, make_skewed_rows(200), SCHEMA)
    lookup_df = create_local_dataframe(
        spark, [(1, "busy"), (2, "quiet"), (3, "unused")], "key int, name string"
    )
    broadcast_df = lookup.join_lookup(
        skewed_df, lookup_df, ["key"], lookup.estimate_size_bytes(lookup_df), how
    )
    salted_df = lookup.join_lookup(
        skewed_df, lookup_df, ["key"], lookup.BROADCAST_LIMIT_BYTES + 1, how
    )
    salted_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert Counter(salted_df.collect()) == Counter(broadcast_df.collect())


def test_size_estimate_includes_string_bytes(spark):
    assert (
        lookup.estimate_size_bytes(
            create_local_dataframe(spark, [("é" * 5000,), (None,)], "code string")
        )
        > 10_000
    )
