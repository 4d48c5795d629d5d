"""Tests that queries on empty tables return no spurious rows and fail only if they train a model."""

import pytest

from tests.awkward import write_tables
from tests.building import make_request, make_labelled_flights
from wheelsdown.errors import DataError
from wheelsdown.plans import all_queries

REQUIRES_TRAINING_DATA = {
    "calibrate_probabilities",
    "cross_validate_grid",
    "fit_logistic",
    "predict_test_flights",
    "prepare_train_evaluate",
    "regularization_path",
    "retrain_and_publish",
    "run_experiments",
    "train_model",
}
FIXED_ROW_COUNTS = {
    "class_report": 3,
    "compare_stored_models": 5,
    "drift_setting_backtest": 9,
    "evaluate_model": 1,
    "gated_training_run": 10,
    "metrics_by_segment": 1,
    "publish_model": 2,
    "ranking_quality": 5,
    "report_text": 11,
    "scaler_stats": 6,
    "threshold_sweep": 19,
}


@pytest.mark.parametrize("name, query", all_queries().items(), ids=all_queries())
def test_query_on_empty_tables(spark, empty_data, name, query):
    if name in REQUIRES_TRAINING_DATA:
        with pytest.raises(DataError):
            query(spark, empty_data)
    else:
        assert len(query(spark, empty_data).collect()) == FIXED_ROW_COUNTS.get(name, 0)


def test_only_model_dependent_queries_fail_without_models(spark, tmp_path):
    tables = {
        "api_requests": [make_request(1)],
        "test_flights": make_labelled_flights(3),
    }
    data_dir = write_tables(
        spark, str(tmp_path), tables | {"stored_models": [], "model_terms": []}
    )
    queries = all_queries()
    with pytest.raises(
        FileNotFoundError, match="no published model and no candidate model"
    ):
        queries["score_requests"](spark, data_dir)
    assert queries["compare_stored_models"](spark, data_dir).collect() == []
    assert queries["replay_loaded_models"](spark, data_dir).collect() == [
        (1, 1, None, None, None)
    ]
