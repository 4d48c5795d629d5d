"""Tests for labelling, sampling, splitting and writing the prepared datasets."""

import math
from collections import Counter

import pytest

from tests.building import RAW_HEADER, make_flight, make_raw_line, table
from wheelsdown.columns import LABEL, PREPARED_COLUMNS
from wheelsdown.errors import DataError
from wheelsdown.jobs.prepare import prepare_splits
from wheelsdown.operators.dataset import get_earliest_flights, label_flights
from wheelsdown.operators.split import plan_splits, training_quotas, with_split
from wheelsdown.plans.deliveries.queries import prepare_data, scan_raw_csv
from wheelsdown.plans.flights.queries import build_dataset, stratified_split
from wheelsdown.session import create_local_dataframe
from wheelsdown.settings import SplitSettings
from wheelsdown.sources.prepared import PreparedSets
from wheelsdown.sources.raw_flights import FlightTableSource, open_raw_source


def classes(spark, on_time_count, delayed_count):
    labels = [0] * on_time_count + [1] * delayed_count
    return create_local_dataframe(
        spark, enumerate(labels), f"row_id bigint, {LABEL} int"
    )


def assert_exactly_stratified(rows):
    split_counts = Counter((row.split, row[LABEL]) for row in rows)
    train_count = len(rows) - math.ceil(len(rows) / 5)
    on_time_count = split_counts["train", 0] + split_counts["test", 0]
    assert split_counts["train", 0] + split_counts["train", 1] == train_count
    assert split_counts["train", 0] == (
        2 * on_time_count * train_count + len(rows)
    ) // (2 * len(rows))


def test_labels_only_completed_flights_with_required_fields(spark):
    flights = [
        make_flight(1, arrival_delay=15.0),
        make_flight(2, arrival_delay=15.5, flight_year=None),
        make_flight(3, arrival_delay=float("nan")),
        make_flight(4, arrival_delay=None),
        make_flight(5, cancelled=None),
        make_flight(6, diverted=2),
        make_flight(7, airline=None),
    ]
    labelled_df = label_flights(table(spark, "flights", flights), ["row_id"])
    assert {row.row_id: row[LABEL] for row in labelled_df.collect()} == {1: 0, 2: 1}


def test_samples_before_filtering(spark):
    flights_df = table(
        spark,
        "flights",
        [make_flight(9), make_flight(-2, cancelled=1), make_flight(40), make_flight(5)],
    )
    assert {row.row_id for row in get_earliest_flights(flights_df, 2).collect()} == {
        -2,
        5,
    }
    assert get_earliest_flights(flights_df, None).count() == 4


@pytest.mark.parametrize(
    "sizes, share, quotas",
    [
        ({0: 26, 1: 14}, 0.2, {0: 21, 1: 11}),
        ({0: 5, 1: 5}, 0.3, {0: 4, 1: 3}),
        ({0: 50, 1: 50}, 0.07, {0: 47, 1: 46}),
        ({1: 2}, 0.2, {1: 1}),
        ({0: 3 * 10**12, 1: 10**12}, 0.2, {0: 24 * 10**11, 1: 8 * 10**11}),
    ],
)
def test_training_quotas_are_exact(sizes, share, quotas):
    assert training_quotas(sizes, share) == quotas


@pytest.mark.parametrize("on_time, delayed", [(30, 1), (3, 2), (1, 0)])
def test_split_raises_on_too_few_rows(spark, on_time, delayed):
    with pytest.raises(DataError):
        with_split(classes(spark, on_time, delayed), ["row_id"])


def test_plan_splits_matches_training_quotas(spark):
    sizes = [(a, b) for a in range(9) for b in range(9) if a + b]
    rows = [(f"{a},{b}", label) for a, b in sizes for label in [0] * a + [1] * b]
    labelled_df = create_local_dataframe(spark, rows, f"sizes string, {LABEL} int")
    for row in plan_splits(labelled_df, "sizes").collect():
        class_counts = {
            label: int(n) for label, n in enumerate(row.sizes.split(",")) if int(n)
        }
        if row.splittable:
            assert row.train_rows == training_quotas(class_counts, 0.2)[row[LABEL]]
        else:
            with pytest.raises(DataError):
                training_quotas(class_counts, 0.2)


def test_split_depends_on_seed_but_not_partitioning(spark):
    labelled_df = classes(spark, 260, 140)
    baseline = set(with_split(labelled_df, ["row_id"]).collect())
    assert set(with_split(labelled_df.repartition(5), ["row_id"]).collect()) == baseline
    assert (
        set(with_split(labelled_df, ["row_id"], SplitSettings(seed=1)).collect())
        != baseline
    )


def test_splits_all_valid_flights_uniformly_over_time(spark, medium_data):
    rows = sorted(stratified_split(spark, medium_data).collect())
    labelled_df = build_dataset(spark, medium_data).select("row_id", LABEL)
    assert [row[:2] for row in rows] == sorted(labelled_df.collect())
    assert_exactly_stratified(rows)
    for start in range(0, len(rows) - 5000, 5000):
        test_count = sum(row.split == "test" for row in rows[start : start + 5000])
        assert test_count == pytest.approx(1000, abs=120)


def test_splits_all_valid_raw_records(spark, awkward_data):
    rows = prepare_data(spark, awkward_data).collect()
    labelled_df = label_flights(
        scan_raw_csv(spark, awkward_data), ["file_name", "line_no"]
    )
    assert sorted(row[:-1] for row in rows) == sorted(labelled_df.collect())
    assert_exactly_stratified(rows)


def test_casts_wider_source_types_to_prepared_schema(spark, tmp_path):
    flights_df = table(spark, "flights", [make_flight(row_id) for row_id in range(10)])
    source = FlightTableSource(
        "wide", lambda: flights_df.withColumn("distance", flights_df.row_id)
    )
    datasets = PreparedSets(spark, str(tmp_path))
    prepare_splits(source, datasets)
    assert all(row.distance == row.row_id for row in datasets.load("train").collect())


def test_prepare_splits_writes_both_datasets_and_rejects(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    lines = [
        make_raw_line(distance=100 + n, arrival_delay=60 * (n % 4 == 0))
        for n in range(50)
    ]
    (raw_dir / "a.csv").write_text(
        "\n".join([RAW_HEADER, *lines[:20], make_raw_line(distance="far")])
    )
    (raw_dir / "b.csv").write_text("MONTH,DAY\n1,2\n")
    (raw_dir / "c.csv").write_text("\n".join([RAW_HEADER, *lines[20:]]))
    source = open_raw_source(spark, str(raw_dir))
    datasets = PreparedSets(spark, str(tmp_path / "new" / "sets"))

    split_df = prepare_splits(source, datasets, file_format="csv")
    for split, expected_count in (("train", 40), ("test", 10)):
        split_rows = (
            split_df.filter(split_df.split == split).select(*PREPARED_COLUMNS).collect()
        )
        assert (
            sorted(datasets.load(split).collect()) == sorted(split_rows)
            and len(split_rows) == expected_count
        )
        assert datasets.missing_columns(split) == []
    assert [row.file_name for row in datasets.read("incomplete_files").collect()] == [
        "b.csv"
    ]
    assert datasets.read("malformed_records").collect() == [
        ("a.csv", 22, ["DISTANCE"], make_raw_line(distance="far"))
    ]

    prepare_splits(source, datasets, sample_size=31)
    combined_df = datasets.load("train").union(datasets.load("test"))
    assert sorted(row.distance for row in combined_df.collect()) == list(
        range(100, 130)
    )
