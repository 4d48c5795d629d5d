"""Tests for request validation rules and raw body parsing. The malformed bodies are synthetic."""

import calendar
import json
import random
import sys

import pytest

from tests.building import DEFAULT_FLIGHT, bodies, body_text, make_request, table
from wheelsdown.columns import CATEGORICAL_FEATURES, FEATURES
from wheelsdown.functions.request_rules import WHITE_SPACE
from wheelsdown.operators.validation import (
    parse_bodies,
    with_errors,
    with_validation_result,
)


def validate(spark, overrides):
    requests_df = table(
        spark,
        "api_requests",
        [make_request(i, **override) for i, override in enumerate(overrides)],
    )
    return with_validation_result(requests_df), with_errors(requests_df)


def parse(spark, payloads):
    return sorted(
        parse_bodies(table(spark, "request_bodies", bodies(payloads))).collect()
    )


def test_each_field_reports_its_first_rule_violation(spark):
    cases = [
        ({}, []),
        ({"flight_month": 0}, ["greater_than_equal"]),
        ({"flight_month": 13, "destination_airport": "AAA"}, ["less_than_equal"]),
        ({"scheduled_departure": 975}, ["bad_minutes"]),
        ({"scheduled_arrival": 2475}, ["less_than_equal"]),
        ({"scheduled_departure": 0, "scheduled_arrival": 2359, "distance": 10000}, []),
        (
            {"distance": 0, "airline": None, "day_of_week": 8},
            ["less_than_equal", "missing", "greater_than"],
        ),
        ({"airline": "?"}, ["string_too_short"]),
        ({"airline": "  QA1 "}, ["string_too_long"]),
        ({"airline": "   "}, ["not_alphanumeric"]),
        ({"airline": "Q\nA"}, ["not_alphanumeric"]),
        (
            {"destination_airport": "aaa ", "flight_month": 4, "flight_day": 31},
            ["same_airports"],
        ),
        ({"flight_month": 4, "flight_day": 31}, ["day_not_in_month"]),
    ]
    validated_df, errors_df = validate(spark, [override for override, _ in cases])
    assert [row.accepted for row in sorted(validated_df.collect())] == [
        not rules for _, rules in cases
    ]
    violated_rules = [
        [error.rule for error in row.errors] for row in sorted(errors_df.collect())
    ]
    assert violated_rules == [rules for _, rules in cases]


def test_dates_are_validated_against_leap_year_calendar(spark):
    dates = [
        {"flight_month": m, "flight_day": d}
        for m in range(1, 13)
        for d in range(27, 32)
    ]
    for row in validate(spark, dates)[0].collect():
        assert row.accepted == (
            row.flight_day <= calendar.monthrange(2024, row.flight_month)[1]
        )


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_code_normalization_and_validation_match_python(spark):
    rng = random.Random(0)
    alphabet = WHITE_SPACE + "aaaZZZ777ßéǆǰıﬁ²Ⅷ𠮷Ｑ🛫-_" + chr(0x200B) + chr(0x301)
    raw_codes = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)
    ]
    validated_df = validate(spark, [{"airline": code} for code in raw_codes])[0]
    for code, row in zip(raw_codes, sorted(validated_df.collect()), strict=True):
        normalized = code.strip().upper()
        accepted = 2 <= len(code) <= 5 and normalized.isalnum()
        assert (row.accepted, row.airline) == (
            accepted,
            normalized if accepted else code,
        )


def test_body_must_be_exactly_one_strict_json_object(spark):
    valid_body = body_text()
    parseable = [
        valid_body,
        f" \r\n{valid_body}\t",
        "{}",
        '{"a": {"b": 1, "b": 2}, "a": [1e999]}',
    ]
    malformed = [
        None,
        "",
        "null",
        "7",
        '"{}"',
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body.replace('"', "'"),
    ]
    malformed += [
        valid_body + suffix
        for suffix in ("x", "}", "]", ",", ",1", ",1]", valid_body, "//", chr(0))
    ]
    malformed += [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        "{a: 1}",
        '{"a": "\t"}',
        '{"a": +1}',
    ]
    malformed += [chr(0xFEFF) + valid_body, "\f" + valid_body]
    parsed_rows = parse(spark, parseable + malformed)
    assert [row.body_text for row in parsed_rows if row.readable] == parseable
    for row in parsed_rows[len(parseable) :]:
        assert row.readable is False
        assert {
            row[name] for name in (*FEATURES, "absent_fields", "mistyped_fields")
        } == {None}


def test_mutated_bodies_are_parseable_exactly_when_python_parses_them(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_body = body_text(note={"list": [1.5, None, "a\\b"]})
    replacements = ["", *'"{}[],0\n']
    payloads = [
        valid_body[:i] + char + valid_body[i + 1 :]
        for i in range(len(valid_body))
        for char in replacements
    ]
    assert [row.readable for row in parse(spark, payloads)] == [
        is_json_object(payload) for payload in payloads
    ]


def test_numbers_are_coerced_only_when_lossless(spark):
    expected = dict.fromkeys(
        ["6", "6.0", "6e0", "0.6E1", '"6"', '" +06 "', '"6.00"'], 6
    )
    expected |= {"true": 1, "false": 0, "-0.0": 0, "600.0": 600, "1e18": 10**18}
    expected |= {
        str(2**63 - 1): 2**63 - 1,
        f'"{-(2**63)}"': -(2**63),
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    expected |= dict.fromkeys(
        ["6.5", "1e-1", "null", "[6]", "{}", str(2**63), "1e19", "1e999"]
    )
    expected |= dict.fromkeys(
        ['""', '"6.5"', '"6e0"', '"true"', '"6 6"', r'"6\n"', f'"{2**63}"']
    )
    parsed_rows = parse(spark, [f'{{"month": {value}}}' for value in expected])
    assert dict(zip(expected, (row.flight_month for row in parsed_rows))) == expected
    assert all(
        row.mistyped_fields == ["month"] * (row.flight_month is None)
        for row in parsed_rows
    )


def test_keys_match_exactly_and_duplicates_use_last_value(spark):
    (row,) = parse(
        spark, ['{"day": 1, "DAY": 3, "day": 2, "Month": 4, "x": {"distance": 5}}']
    )
    assert (row.flight_day, row.flight_month, row.distance) == (2, None, None)
    assert row.absent_fields == ["month", *FEATURES[2:]] and row.mistyped_fields == []


@pytest.mark.parametrize("code", CATEGORICAL_FEATURES)
def test_categorical_feature_must_be_a_json_string(spark, code):
    parsed_rows = parse(
        spark,
        [
            body_text(**{code: value})
            for value in (DEFAULT_FLIGHT[code], 123, None, ["x"])
        ],
    )
    assert [row.mistyped_fields for row in parsed_rows] == [[], [code], [code], [code]]
