"""Tests for the physical plan properties that keep queries scalable."""

import re

import pytest

from wheelsdown.plans import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(name, *args):
        QUERIES[name](spark, small_data, *args).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, most",
    [
        ("build_dataset", 0),
        ("stratified_split", 0),
        ("parse_request_bodies", 0),
        ("assemble_features", 0),
        ("calibration_bins", 1),
        ("profile_raw_csv", 1),
        ("top_risk_flights", 1),
        ("validation_errors", 1),
        ("distance_drift_by_server", 3),
        ("service_metrics", 4),
    ],
)
def test_plan_limits_shuffles_and_avoids_unscalable_operators(plan_of, name, most):
    plan = plan_of(name)
    assert count_shuffles(plan) <= most
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(cancelled,0)" in plan_of("build_dataset")
    assert "LessThanOrEqual(row_id," in plan_of("head_sample", 100)
    plan = plan_of("validation_summary")
    assert "EqualTo(route,/predict)" in plan and "latency_ms" not in plan


def test_daily_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_risk_flights")


def test_request_body_is_parsed_once(plan_of):
    assert plan_of("parse_request_bodies").count("parseJson") == 1


def test_flights_are_not_broadcast(plan_of):
    assert "SortMergeJoin" in plan_of("live_accuracy")
