"""Tests for training on externally prepared CSV files. All malformed records are synthetic."""

import csv
import json
from collections import Counter
from dataclasses import astuple
from pathlib import Path

import pandas as pd
import pytest

from tests.building import make_flight, make_labelled_flights
from tests.optimum import ReferenceModel
from wheelsdown.columns import PREPARED_COLUMNS, header_name
from wheelsdown.errors import DataError
from wheelsdown.jobs.delivered_batches import Deliverables, train_from_batches
from wheelsdown.sources.prepared import read_dataset
from wheelsdown.sources.workspace import Workspace, open_registry


def write_csv(path, rows, columns=PREPARED_COLUMNS, **dialect):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        records = [[row.get(name) for name in columns] for row in rows]
        csv.writer(file, **dialect).writerows([map(header_name, columns), *records])
    return str(path)


def count_prepared_rows(rows):
    return Counter(tuple(row[name] for name in PREPARED_COLUMNS) for row in rows)


@pytest.fixture
def paths(tmp_path):
    names = "fit.csv", "held-out", "model", "scores.json", "report.txt"
    return Deliverables(*(str(tmp_path / "out" / name) for name in names))


def test_read_dataset_maps_columns_by_header_and_handles_crlf(spark, tmp_path):
    rows = make_labelled_flights(20)
    columns = ["row_id", *reversed(PREPARED_COLUMNS)]
    path = write_csv(tmp_path / "train.csv", rows, columns, lineterminator="\r\n")
    assert count_prepared_rows(
        read_dataset(spark, path).collect()
    ) == count_prepared_rows(rows)
    with pytest.raises(DataError, match="line_no=3"):
        read_dataset(
            spark,
            write_csv(tmp_path / "test.csv", [rows[0], rows[1] | {"distance": None}]),
        )


def test_trains_on_combined_valid_batches_and_writes_outputs(spark, tmp_path, paths):
    train_rows = make_labelled_flights(120)
    test_rows = make_labelled_flights(40, seed=2)
    landing_dir = tmp_path / "landing"
    invalid_rows = [
        make_flight(1, arrival_delayed=2),
        make_flight(2, arrival_delayed=1, distance="?"),
        make_flight(3),
    ]
    write_csv(
        landing_dir / "a/train.csv",
        train_rows[:70] + invalid_rows,
        lineterminator="\r\n",
    )
    write_csv(
        landing_dir / "a/test.csv",
        test_rows[:30],
        PREPARED_COLUMNS[::-1],
        lineterminator="\n",
    )
    write_csv(
        landing_dir / "b/train.csv/part-0", train_rows[70:100], quoting=csv.QUOTE_ALL
    )
    write_csv(landing_dir / "b/train.csv/part-1", train_rows[100:])
    write_csv(landing_dir / "b/test.csv", test_rows[30:])
    write_csv(landing_dir / "c/train.csv", train_rows, PREPARED_COLUMNS[1:])
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    result = train_from_batches(str(landing_dir), paths, workspace)

    assert count_prepared_rows(
        read_dataset(spark, paths.train_set).collect()
    ) == count_prepared_rows(train_rows)
    assert count_prepared_rows(
        read_dataset(spark, paths.test_set).collect()
    ) == count_prepared_rows(test_rows)
    reference = ReferenceModel(pd.DataFrame(train_rows))
    terms_df = open_registry(spark, paths.model).serving().terms
    assert reference.weights_of(terms_df.toPandas()) == pytest.approx(
        reference.weights, abs=1e-4
    )
    reference.assert_counts(result, pd.DataFrame(test_rows))
    assert json.loads(Path(paths.metrics).read_text())["f1"] == result.f1
    assert f"f1: {result.f1:.4f}" in Path(paths.report).read_text()
    assert (
        workspace.runs.records().where("run_status = 'FINISHED' AND converged").count()
        == 1
    )
    assert sorted(workspace.rejects.read("failed_batches").collect()) == [
        ("c", "test", "missing_file", [], 0),
        ("c", "train", "missing_columns", ["MONTH"], 120),
    ]
    skipped_rows = workspace.rejects.read("skipped_records").collect()
    assert sorted(row.line_no for row in skipped_rows) == [72, 73, 74]
    with pytest.raises(FileExistsError):
        train_from_batches(str(landing_dir), paths, workspace)


def test_single_class_input_raises_and_writes_no_outputs(spark, tmp_path, paths):
    for name in ("train.csv", "test.csv"):
        write_csv(
            tmp_path / "landing" / "a" / name, [make_flight(1, arrival_delayed=1)]
        )
    with pytest.raises(DataError, match="classes"):
        train_from_batches(
            str(tmp_path / "landing"), paths, Workspace(spark, str(tmp_path / "w"))
        )
    assert not any(Path(path).exists() for path in astuple(paths))
