"""Tests that compare fitted models with the exact optimum of their objective function."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import spark_partition_id

from tests.awkward import write_tables
from tests.building import make_flight, make_labelled_flights, table
from tests.optimum import ReferenceModel, load_pandas_splits
from wheelsdown.columns import LABEL, NUMERIC_FEATURES
from wheelsdown.errors import DataError
from wheelsdown.operators.fitting import fit_model, fit_models
from wheelsdown.operators.group_models import fit_groups, get_trainable_groups
from wheelsdown.plans.training import queries
from wheelsdown.settings import FitSettings


@pytest.mark.parametrize("spelling", ["none", "None", "", None])
def test_unweighted_aliases_normalise_to_none(spelling):
    assert FitSettings(class_weight=spelling).class_weight is None


@pytest.mark.parametrize(
    "wrong", [{"class_weight": "even"}, {"c_value": 0}, {"max_iter": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        FitSettings(**wrong)


def test_weights_match_reference_across_settings(spark):
    rows = make_labelled_flights(1500)
    grid = [
        FitSettings(),
        FitSettings(c_value=0.001),
        FitSettings(c_value=100, class_weight=None),
    ]
    for fit in fit_models(table(spark, "train_flights", rows), grid):
        reference = ReferenceModel(
            pd.DataFrame(rows), fit.settings.c_value, fit.settings.class_weight
        )
        assert reference.weights_of(fit.model.terms.toPandas()) == pytest.approx(
            reference.weights, abs=1e-4
        )
        expected_objective = reference.objective() / (fit.settings.c_value * len(rows))
        assert fit.mean_objective == pytest.approx(expected_objective, rel=1e-7)


def test_fits_with_only_two_rows(spark):
    rows = [
        make_flight(1, arrival_delayed=0),
        make_flight(2, arrival_delayed=1, airline="", distance=90),
    ]
    terms_pdf = fit_model(table(spark, "train_flights", rows)).model.terms.toPandas()
    reference = ReferenceModel(pd.DataFrame(rows))
    assert reference.weights_of(terms_pdf) == pytest.approx(reference.weights, abs=1e-4)
    assert terms_pdf.set_index("feature").spread["flight_month"] == 0


def test_solver_stops_at_max_iter_and_logs_non_convergence(spark, caplog):
    train_df = table(spark, "train_flights", make_labelled_flights(200))
    fit = fit_model(train_df, FitSettings(max_iter=3))
    assert (fit.iterations, fit.converged) == (3, False) and "max_iter=3" in caplog.text


@pytest.mark.parametrize("labels", [[], [1, 1, 1]])
def test_training_requires_both_classes(spark, labels):
    rows = [
        make_flight(row_id, arrival_delayed=label)
        for row_id, label in enumerate(labels)
    ]
    with pytest.raises(DataError):
        fit_model(table(spark, "train_flights", rows))


@pytest.mark.parametrize("folder", ["medium_data", "awkward_data"])
def test_fitted_terms_minimise_objective(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_pdf, _ = load_pandas_splits(data_dir)
    terms_pdf = queries.fit_logistic(spark, data_dir).toPandas()
    reference = ReferenceModel(train_pdf)
    assert reference.objective(terms_pdf) == pytest.approx(
        reference.objective(), rel=1e-7
    )
    numeric_terms_pdf = terms_pdf.set_index("feature").loc[list(NUMERIC_FEATURES)]
    assert list(numeric_terms_pdf.center) == pytest.approx(
        list(train_pdf[list(NUMERIC_FEATURES)].mean())
    )
    assert list(numeric_terms_pdf.spread) == pytest.approx(
        list(train_pdf[list(NUMERIC_FEATURES)].std(ddof=0))
    )


def test_reloaded_model_predictions_match_reference(spark, small_data):
    train_pdf, test_pdf = load_pandas_splits(small_data)
    predictions_pdf = (
        queries.predict_test_flights(spark, small_data).toPandas().set_index("row_id")
    )
    expected = ReferenceModel(train_pdf).probabilities(test_pdf)
    assert predictions_pdf.probability[test_pdf.row_id].to_numpy() == pytest.approx(
        expected, abs=1e-4
    )
    assert (predictions_pdf.prediction == (predictions_pdf.probability > 0.5)).all()


def test_regularization_path_minimises_objective_for_each_c_value(spark, small_data):
    train_pdf, test_pdf = load_pandas_splits(small_data)
    rows = queries.regularization_path(spark, small_data).collect()
    assert tuple(row.c_value for row in rows) == queries.REGULARISATION_PATH_C_VALUES
    for row in rows:
        reference = ReferenceModel(train_pdf, row.c_value)
        probabilities = reference.probabilities(test_pdf)
        test_loss = -np.log(
            np.where(test_pdf[LABEL], probabilities, 1 - probabilities)
        ).mean()
        assert row.mean_objective == pytest.approx(
            reference.objective() / row.c_value / len(train_pdf)
        )
        assert row.test_log_loss == pytest.approx(test_loss, rel=1e-4)
        assert row.iterations < 60


def test_cross_validation_excludes_held_out_fold_from_training(spark, awkward_data):
    train_pdf, _ = load_pandas_splits(awkward_data)
    rows = queries.cross_validate_grid(spark, awkward_data).collect()
    assert len({(row.c_value, row.fold) for row in rows}) == len(rows) == 9
    for row in rows:
        is_held_out = train_pdf.row_id % 3 == row.fold
        assert row.train_rows == (~is_held_out).sum()
        ReferenceModel(
            train_pdf[~is_held_out], row.c_value, row.class_weight
        ).assert_counts(row, train_pdf[is_held_out])


def test_backtest_trains_only_on_earlier_quarters(spark, tmp_path):
    rows = [
        row
        for row in make_labelled_flights(800)
        if row["flight_month"] not in (7, 8, 9)
    ]
    rows += [make_flight(-1, flight_year=2023, arrival_delayed=0)]
    excluded_rows = [
        make_flight(-2, flight_year=None),
        make_flight(-3, flight_month=13),
    ]
    excluded_rows += [make_flight(-4, flight_year=2025)]
    data_dir = write_tables(spark, str(tmp_path), {"flights": rows + excluded_rows})
    flights_pdf = pd.DataFrame(rows)
    quarter = (flights_pdf.flight_month + 2) // 3 * (flights_pdf.flight_year == 2024)
    results = queries.backtest_by_quarter(spark, data_dir).collect()
    assert [row.test_quarter for row in results] == [2, 4]
    for row in results:
        train_pdf = flights_pdf[quarter < row.test_quarter]
        assert row.train_rows == len(train_pdf)
        ReferenceModel(train_pdf).assert_counts(
            row, flights_pdf[quarter == row.test_quarter]
        )


def test_weights_match_reference_for_large_and_small_groups(spark):
    rows = make_labelled_flights(1200) + [
        make_flight(-1, airline="only late", arrival_delayed=1)
    ]
    rows += [
        make_flight(-2 - i, airline="two", distance=i, arrival_delayed=i)
        for i in (0, 1)
    ]
    train_df = table(spark, "train_flights", rows)
    train_pdf = pd.DataFrame(rows)
    groups = get_trainable_groups(train_df, "airline")
    terms_pdf = fit_groups(train_df, groups).toPandas()
    assert set(terms_pdf.airline) == set(train_pdf.airline) - {"only late"}
    assert train_pdf.airline.value_counts().max() > 400
    for airline, airline_terms_pdf in terms_pdf.groupby("airline"):
        reference = ReferenceModel(train_pdf[train_pdf.airline == airline])
        assert reference.weights_of(airline_terms_pdf) == pytest.approx(
            reference.weights, abs=1e-4
        )


@pytest.mark.parametrize("folder", ["medium_data", "awkward_data"])
def test_evaluates_each_airline_with_its_own_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_pdf, test_pdf = load_pandas_splits(data_dir)
    groups = {
        airline: pdf
        for airline, pdf in train_pdf.groupby("airline")
        if pdf[LABEL].nunique() == 2
    }
    results = queries.fit_per_airline(spark, data_dir).collect()
    assert sorted(row.airline for row in results) == sorted(groups)
    for row in results:
        assert row.train_rows == len(groups[row.airline])
        ReferenceModel(groups[row.airline]).assert_counts(
            row, test_pdf[test_pdf.airline == row.airline]
        )


@pytest.mark.parametrize("per_group", [False, True])
def test_solver_partition_size_is_bounded_for_large_input(
    spark, monkeypatch, per_group
):
    max_rows, partition_sizes = 100, []

    class LogisticRegressionSpy(LogisticRegression):
        def fit(self, dataset):
            sizes = dataset.groupBy(spark_partition_id()).count().collect()
            partition_sizes.extend(size for _, size in sizes)
            return super().fit(dataset)

    monkeypatch.setattr(
        "wheelsdown.operators.solver.LogisticRegression", LogisticRegressionSpy
    )
    monkeypatch.setattr("wheelsdown.operators.solver.MIN_ROWS_PER_TASK", max_rows // 10)
    monkeypatch.setattr("wheelsdown.operators.solver.MAX_ROWS_PER_TASK", max_rows)
    # Use enough rows to need more than one partition per core. Half are duplicates of one flight.
    half_count = 120 * spark.sparkContext.defaultParallelism
    rows = [row | {"airline": "QA1"} for row in make_labelled_flights(half_count)]
    rows += [make_flight(-1 - i, arrival_delayed=0) for i in range(half_count)]
    train_df = table(spark, "train_flights", rows)
    if per_group:
        terms_df = fit_groups(train_df, get_trainable_groups(train_df, "airline"))
    else:
        terms_df = fit_model(train_df).model.terms
    assert max(partition_sizes) <= max_rows
    reference = ReferenceModel(pd.DataFrame(rows))
    assert reference.weights_of(terms_df.toPandas()) == pytest.approx(
        reference.weights, abs=1e-4
    )


def test_solver_partition_size_is_bounded_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch
):
    max_rows, partition_sizes = 30, []

    class LogisticRegressionSpy(LogisticRegression):
        def fit(self, dataset):
            flights_df = dataset.where("weight = 1")
            sizes = flights_df.groupBy(spark_partition_id()).count().collect()
            partition_sizes.extend(size for _, size in sizes)
            return super().fit(dataset)

    monkeypatch.setattr(
        "wheelsdown.operators.solver.LogisticRegression", LogisticRegressionSpy
    )
    monkeypatch.setattr("wheelsdown.operators.solver.MIN_ROWS_PER_TASK", max_rows // 10)
    monkeypatch.setattr("wheelsdown.operators.solver.MAX_ROWS_PER_TASK", max_rows)
    monkeypatch.setattr("wheelsdown.operators.lookup.BROADCAST_LIMIT_BYTES", 0)
    # All flights have the same categorical codes, so joining on them causes partition skew.
    rows = [make_flight(i, distance=100 + i, arrival_delayed=i % 2) for i in range(400)]
    fit_model(
        table(spark, "train_flights", rows).coalesce(1), FitSettings(class_weight=None)
    )
    assert sum(partition_sizes) == len(rows)
    assert max(partition_sizes) <= max_rows
