"""Tests comparing approximate quantiles and distinct counts with exact values."""

import pytest

from wheelsdown.functions.flights import is_usable
from wheelsdown.operators.calls import (
    get_accepted_requests,
    call_date,
    deduplicate_calls,
)
from wheelsdown.operators.dataset import MONTH, label_flights
from wheelsdown.operators.profiles import (
    DISTINCT_COUNTS,
    SKETCH_BITS,
    estimate_feature_cardinality,
)
from wheelsdown.plans.flights.queries import (
    approx_delay_quantiles,
    approx_feature_cardinality,
)
from wheelsdown.plans.monitoring.queries import approx_latency_quantiles
from wheelsdown.sources.tables import read_table


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_data):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_data


def assert_near_quantile(estimate, values, percentile):
    rank_tolerance = 0.001 * len(values) + 1
    assert (values == estimate).any()
    assert (values < estimate).sum() <= percentile / 100 * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= percentile / 100 * len(values) - rank_tolerance


def test_delay_quantiles(spark, data_dir):
    usable_pdf = (
        read_table(spark, data_dir, "flights").where(is_usable()).toArrow().to_pandas()
    )
    delays_by_airline = dict(list(usable_pdf.groupby("airline").arrival_delay))
    rows = approx_delay_quantiles(spark, data_dir).collect()
    assert len(rows) == len(delays_by_airline)
    for row in rows:
        delays = delays_by_airline[row.airline]
        assert (row.flight_count, row.delayed_share) == (
            len(delays),
            (delays > 15).mean(),
        )
        for percentile in (50, 75, 90, 99):
            assert_near_quantile(row[f"p{percentile}_delay"], delays, percentile)


def test_latency_quantiles(spark, data_dir):
    requests_df = read_table(spark, data_dir, "api_requests")
    successful_df = get_accepted_requests(requests_df).where("fault IS NULL")
    latency_pdf = (
        deduplicate_calls(successful_df, call_date(), "latency_ms")
        .toArrow()
        .to_pandas()
        .dropna()
    )
    latencies_by_date = dict(list(latency_pdf.groupby("call_date").latency_ms))
    rows = approx_latency_quantiles(spark, data_dir).collect()
    assert len(rows) == len(latencies_by_date)
    for row in rows:
        latencies = latencies_by_date[row.call_date]
        assert (row.request_count, row.max_ms) == (len(latencies), latencies.max())
        for percentile in (50, 95, 99):
            assert_near_quantile(row[f"p{percentile}_ms"], latencies, percentile)


def test_monthly_cardinality(spark, data_dir):
    usable_df = (
        read_table(spark, data_dir, "flights")
        .where(is_usable())
        .fillna(-1, "flight_year")
    )
    flights_by_month = dict(list(usable_df.toArrow().to_pandas().groupby(list(MONTH))))
    rows = (
        approx_feature_cardinality(spark, data_dir).fillna(-1, "flight_year").collect()
    )
    assert len(rows) == len(flights_by_month)
    for row in rows:
        month_pdf = flights_by_month[row.flight_year, row.flight_month]
        assert row.flight_count == len(month_pdf)
        for name, columns in DISTINCT_COUNTS.items():
            assert row[name] == pytest.approx(
                len(month_pdf.drop_duplicates(list(columns))), rel=0.04
            )


def test_full_sketch_is_unaffected_by_duplicates_and_partitioning(spark, data_root):
    labelled_df = label_flights(read_table(spark, str(data_root / "sf0.1"), "flights"))
    estimate = (
        estimate_feature_cardinality(labelled_df.coalesce(1), []).first().feature_rows
    )
    duplicated_df = labelled_df.union(labelled_df).repartition(7)
    assert (
        estimate_feature_cardinality(duplicated_df, []).first().feature_rows
        == estimate
        > 2**SKETCH_BITS
    )
    assert estimate == pytest.approx(
        labelled_df.drop("arrival_delayed").distinct().count(), rel=0.04
    )
