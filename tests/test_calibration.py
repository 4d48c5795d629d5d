"""Test probability calibration against a reference pool-adjacent-violators implementation."""

import numpy as np
import pytest

from tests import building
from tests.building import make_flight, table
from wheelsdown.columns import LABEL
from wheelsdown.errors import DataError
from wheelsdown.jobs.calibrate import Correction, fit_calibration
from wheelsdown.operators.dataset import label_flights
from wheelsdown.plans.evaluation.queries import calibrate_probabilities
from wheelsdown.sources.outputs import Output
from wheelsdown.sources.registry import ModelRegistry
from wheelsdown.sources.tables import read_table


def pool_adjacent_violators(sums, counts):
    blocks = []
    for block in zip(sums, counts, [1] * len(sums)):
        while blocks and blocks[-1][0] / blocks[-1][1] >= block[0] / block[1]:
            block = np.add(blocks.pop(), block)
        blocks.append(block)
    return [total / count for total, count, n_points in blocks for _ in range(n_points)]


def test_calibration_matches_isotonic_regression(spark, medium_data):
    model = ModelRegistry.from_tables(spark, medium_data).serving()
    scored_df = model.score(label_flights(read_table(spark, medium_data, "flights")))
    grouped_labels = (
        scored_df.select("probability", LABEL).toPandas().groupby("probability")[LABEL]
    )
    actual_df = (
        calibrate_probabilities(spark, medium_data)
        .toPandas()
        .sort_values("probability")
    )
    curve = grouped_labels.sum().index, pool_adjacent_violators(
        grouped_labels.sum(), grouped_labels.count()
    )
    expected = np.interp(actual_df.probability, *curve)
    assert list(actual_df.calibrated_probability) == pytest.approx(expected, abs=1e-9)
    assert actual_df.calibrated_probability.is_monotonic_increasing


def test_single_point_calibration_is_constant_and_rejects_other_models(spark, tmp_path):
    model = building.model(spark)
    output = Output(spark, str(tmp_path))
    train_rows = [make_flight(i, arrival_delayed=i // 3) for i in range(4)]
    train_df = table(spark, "train_flights", train_rows)
    fit_calibration(train_df, model, output)
    test_df = table(
        spark,
        "test_flights",
        [make_flight(1, distance=1), make_flight(2, distance=9000)],
    )
    calibrated = Correction.load(output).score(test_df, model).collect()
    assert [row.calibrated_probability for row in calibrated] == [0.25, 0.25]
    with pytest.raises(DataError, match="model 7"):
        Correction.load(output).score(test_df, building.model(spark, model_id=8))
