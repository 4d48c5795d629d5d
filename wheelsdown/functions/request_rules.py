"""Validation rules for prediction requests, defined as SQL conditions.

Each field reports only its first violation. Cross-field rules are evaluated only if every
field is valid. In addition to the raw fields, conditions can reference each normalized code as
``_clean_<code>`` and the result of ``has_plain_codes`` as ``_plain``.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wheelsdown.columns import CATEGORICAL_FEATURES
from wheelsdown.functions.expressions import quoted

# Whitespace trimmed from codes: control characters, then Unicode separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Requests have no year field, so dates are validated against a leap year.
CALENDAR_YEAR = 2024


@dataclass(frozen=True)
class Rule:
    name: str
    broken_if: str
    message: str
    error_type: str = "value_error"
    bound_name: str | None = None
    bound: int | None = None


def has_plain_codes() -> Column:
    """Return true if all codes contain only uppercase ASCII letters and digits.

    This is the common case, and it needs no normalization or Unicode lookups.
    """
    return expr(
        f"concat_ws('', {', '.join(CATEGORICAL_FEATURES)}) NOT RLIKE '[^A-Z0-9]'"
    )


def normalize_code(code_col: str) -> Column:
    """Trim surrounding whitespace from a code and convert it to uppercase."""
    return expr(
        f"if(_plain, {code_col}, upper(btrim({code_col}, {quoted(WHITE_SPACE)})))"
    )


def _bound_rule(
    name: str, comparison: str, message_template: str, bound_name: str, bound: int
) -> Rule:
    return Rule(
        name,
        f"{comparison} {bound}",
        message_template.format(bound),
        name,
        bound_name,
        bound,
    )


def _max_value_rule(field: str, max_value: int) -> Rule:
    return _bound_rule(
        "less_than_equal", f"{field} >", "Must be at most {}", "le", max_value
    )


def _range_rules(field: str, min_value: int, max_value: int) -> list[Rule]:
    min_rule = _bound_rule(
        "greater_than_equal", f"{field} <", "Must be at least {}", "ge", min_value
    )
    return [min_rule, _max_value_rule(field, max_value)]


def _time_of_day_rules(field: str) -> list[Rule]:
    minutes_rule = Rule(
        "bad_minutes", f"{field} % 100 >= 60", "Must be HHMM with minutes below 60"
    )
    return [*_range_rules(field, 0, 2359), minutes_rule]


def _code_rules(field: str, min_length: int, max_length: int) -> list[Rule]:
    length = f"length({field})"
    return [
        _bound_rule(
            "string_too_short",
            f"{length} <",
            "Needs {} characters",
            "min_length",
            min_length,
        ),
        _bound_rule(
            "string_too_long",
            f"{length} >",
            "Exceeds {} characters",
            "max_length",
            max_length,
        ),
        Rule(
            "not_alphanumeric",
            rf"NOT _plain AND _clean_{field} NOT RLIKE r'\A[\p{{L}}\p{{N}}]+\z'",
            "Must hold only letters and digits",
        ),
    ]


FIELD_RULES = {
    "flight_month": _range_rules("flight_month", 1, 12),
    "flight_day": _range_rules("flight_day", 1, 31),
    "day_of_week": _range_rules("day_of_week", 1, 7),
    "airline": _code_rules("airline", 2, 5),
    "origin_airport": _code_rules("origin_airport", 3, 5),
    "destination_airport": _code_rules("destination_airport", 3, 5),
    "scheduled_departure": _time_of_day_rules("scheduled_departure"),
    "scheduled_arrival": _time_of_day_rules("scheduled_arrival"),
    "distance": [
        _bound_rule("greater_than", "distance <=", "Must be above {}", "gt", 0),
        _max_value_rule("distance", 10000),
    ],
}

CROSS_FIELD_RULES = [
    Rule(
        "same_airports",
        "_clean_origin_airport = _clean_destination_airport",
        "Origin and destination must differ",
    ),
    Rule(
        "day_not_in_month",
        f"flight_day > day(last_day(make_date({CALENDAR_YEAR}, int(flight_month), 1)))",
        "The month has no such day",
    ),
]


def missing(field: str) -> Rule:
    return Rule("missing", f"{field} IS NULL", "Is required", "missing")


def wrong_type(key: str) -> Rule:
    """Build a type mismatch rule for requests parsed from JSON, which have ``mistyped_fields``."""
    violation_condition = f"array_contains(mistyped_fields, '{key}')"
    return Rule("wrong_type", violation_condition, "Has the wrong type", "wrong_type")


UNREADABLE_BODY_RULE = Rule(
    "unreadable", "NOT readable", "Must be one JSON object", "unreadable"
)
