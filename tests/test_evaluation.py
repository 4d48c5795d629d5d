"""Tests for scoring, metrics and reports."""

import math
import random

import pytest

from tests import building
from tests.building import make_flight, table
from wheelsdown.columns import LABEL
from wheelsdown.functions.metrics import METRICS, metric_columns
from wheelsdown.operators import evaluation, lookup
from wheelsdown.plans.evaluation import queries
from wheelsdown.session import create_local_dataframe


def counts(spark, tp, fp, fn, tn):
    counts_df = create_local_dataframe(
        spark, [(tp, fp, fn, tn)], "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    return counts_df.withColumns(metric_columns())


def report(spark, *confusion_counts):
    metrics_df = counts(spark, *confusion_counts)
    return evaluation.format_report_lines(
        metrics_df.first(), evaluation.class_report(metrics_df).collect()
    )


@pytest.mark.parametrize("broadcast_limit", [lookup.BROADCAST_LIMIT_BYTES, 0])
def test_score_sums_matching_terms(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    flights = [
        make_flight(1, scheduled_departure=1780, distance=1300),
        make_flight(
            2, scheduled_departure=1300, airline="qa1", destination_airport="AAA"
        ),
        make_flight(3, distance=-(2**31)),
    ]
    scored_df = (
        building.model(spark).score(table(spark, "flights", flights)).orderBy("row_id")
    )
    known, unknown, extreme = scored_df.collect()
    assert known.z == pytest.approx(-0.25 + 0.5 + 0.125 + 0.4 + 0.3 + 0.02)
    assert known.probability == pytest.approx(1 / (1 + math.exp(-known.z)))
    assert (known.prediction, known.unknown_codes) == (1, 0)
    assert (unknown.z, unknown.prediction, unknown.unknown_codes) == (
        pytest.approx(-0.23),
        0,
        2,
    )
    assert (extreme.probability, extreme.prediction) == (0, 0)


def test_probability_of_one_half_predicts_on_time(spark):
    row = (
        building.model(spark, terms=[])
        .score(table(spark, "flights", [make_flight(1)]))
        .first()
    )
    assert (row.probability, row.prediction) == (0.5, 0)


@pytest.mark.parametrize(
    "cells, expected",
    [
        (
            (7231, 9760, 4320, 17570),
            [
                0.6378693963632622,
                0.425578247307398,
                0.6260064063717427,
                0.5066918926494289,
            ],
        ),
        ((4, 0, 0, 9), [1, 1, 1, 1]),
        ((0, 0, 1, 3), [0.75, 0, 0, 0]),
        ((0, 0, 0, 0), [0, 0, 0, 0]),
    ],
)
def test_metrics(spark, cells, expected):
    assert list(counts(spark, *cells).select(*METRICS).first()) == expected


def test_report_rounds_half_to_even(spark):
    assert report(spark, 1, 7, 3, 21) == [
        "accuracy: 0.6875",
        "precision: 0.1250",
        "recall: 0.2500",
        "f1: 0.1667",
        "",
        "              precision    recall  f1-score   support",
        "",
        "           0       0.88      0.75      0.81        28",
        "           1       0.12      0.25      0.17         4",
        "",
        "    accuracy                           0.69        32",
        "   macro avg       0.50      0.50      0.49        32",
        "weighted avg       0.78      0.69      0.73        32",
    ]


def test_report_omits_absent_class(spark):
    names = [line[:12].strip() for line in report(spark, 0, 0, 0, 5)[7:]]
    assert names == ["0", "", "accuracy", "macro avg", "weighted avg"]


def test_report_text_matches_returned_metrics(spark, small_data):
    result = queries.evaluate_model(spark, small_data).first()
    expected = report(spark, result.tp, result.fp, result.fn, result.tn)
    assert queries.report_text(spark, small_data).collect() == list(
        enumerate(expected, start=1)
    )


def test_roc_auc_matches_pairwise_calculation(spark):
    rng = random.Random(0)
    scores = [0.0] * 6 + [-0.0, -900.0, 900.0]
    rows = [
        (row_id, row_id % 2, rng.choice([*scores, rng.gauss()]), rng.randint(0, 1))
        for row_id in range(500)
    ] + [(500, 2, 1.0, 1)]
    scored_df = create_local_dataframe(
        spark, rows, f"row_id bigint, model int, z double, {LABEL} int"
    )
    metrics_df = evaluation.ranking_quality(scored_df, "model", "row_id")
    *two_class_rows, single_class_row = sorted(metrics_df.collect())
    for row in two_class_rows:
        positive_scores, negative_scores = (
            [
                z
                for _, model, z, label in rows
                if (model, label) == (row.model, target_label)
            ]
            for target_label in (1, 0)
        )
        u_statistic = sum(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        assert row.roc_auc == pytest.approx(
            u_statistic / (len(positive_scores) * len(negative_scores)), rel=1e-12
        )
        assert 10 < row.log_loss < 900
    assert (
        single_class_row.positives,
        single_class_row.negatives,
        single_class_row.roc_auc,
    ) == (1, 0, None)


def test_probability_equal_to_threshold_predicts_negative(spark):
    scored_df = create_local_dataframe(
        spark, [(0.35, 1), (0.0, 0)], f"probability double, {LABEL} int"
    )
    sweep = {
        row.threshold_pct: row
        for row in evaluation.threshold_sweep(scored_df).collect()
    }
    assert (sweep[30].tp, sweep[35].tp) == (1, 0)
    assert [threshold_pct for threshold_pct, row in sweep.items() if row.best_f1] == [5]
