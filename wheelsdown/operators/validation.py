"""Validate prediction requests and build error details for the rejected ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    posexplode_outer,
    transform,
    when,
)

from wheelsdown.columns import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    json_key,
)
from wheelsdown.functions import json_fields
from wheelsdown.functions import request_rules as rules
from wheelsdown.functions.expressions import (
    case_when_sql,
    matching_condition_names,
    quoted,
    with_columns_evaluated_once,
)
from wheelsdown.functions.monitors import is_anomalous

_CLEANING_COLUMNS = ("_plain", *[f"_clean_{code}" for code in CATEGORICAL_FEATURES])


def with_validation_result(requests: DataFrame) -> DataFrame:
    """Add ``accepted``, ``rejection`` and ``recoded``, and normalise the codes of accepted rows.

    ``rejection`` is 'field' or the name of the violated cross-field rule. ``recoded`` is true if
    normalisation changed a code. Rejected rows keep their original values.
    """
    any_field_invalid = " OR ".join(
        rule.broken_if
        for field in FEATURES
        for rule in [rules.missing(field), *rules.FIELD_RULES[field]]
    )
    cases = [(any_field_invalid, "'field'")]
    cases += [(rule.broken_if, quoted(rule.name)) for rule in rules.CROSS_FIELD_RULES]
    validated = with_columns_evaluated_once(
        _with_cleaned_codes(requests), {"rejection": expr(case_when_sql(cases))}
    )
    any_code_changed = " OR ".join(
        f"{code} != _clean_{code}" for code in CATEGORICAL_FEATURES
    )
    return validated.withColumns(
        {
            "accepted": expr("rejection IS NULL"),
            "recoded": expr(f"rejection IS NULL AND ({any_code_changed})"),
            **{
                code: expr(f"if(rejection IS NULL, _clean_{code}, {code})")
                for code in CATEGORICAL_FEATURES
            },
        }
    ).drop(*_CLEANING_COLUMNS)


def with_errors(requests: DataFrame, parsed_from_json: bool = False) -> DataFrame:
    """Add ``errors``: one entry per invalid field in feature order, or else one body-level error.

    This is more expensive than ``with_validation_result``, so it is intended for rejected rows.
    """

    def build_field_error_sql(field: str) -> str:
        type_rules = [rules.wrong_type(json_key(field))] if parsed_from_json else []
        return _build_first_error_sql(
            [*type_rules, rules.missing(field), *rules.FIELD_RULES[field]], field
        )

    field_errors = expr(
        f"array_compact(array({', '.join(map(build_field_error_sql, FEATURES))}))"
    )
    cases = [
        ("size(_field_errors) > 0", "_field_errors"),
        (
            "true",
            f"array_compact(array({_build_first_error_sql(rules.CROSS_FIELD_RULES)}))",
        ),
    ]
    if parsed_from_json:
        cases.insert(
            0,
            (
                rules.UNREADABLE_BODY_RULE.broken_if,
                f"array({_build_error_sql(rules.UNREADABLE_BODY_RULE)})",
            ),
        )
    validated = with_columns_evaluated_once(
        _with_cleaned_codes(requests), {"_field_errors": field_errors}
    )
    input_entries = ", ".join(f"'{field}', string({field})" for field in FEATURES)
    errors = transform(
        expr(case_when_sql(cases)),
        lambda error: error.withField(
            "input", expr(f"map({input_entries})")[error.field]
        ),
    )
    return validated.withColumn("errors", errors).drop(
        "_field_errors", *_CLEANING_COLUMNS
    )


def explode_errors(rejected: DataFrame, key: str) -> DataFrame:
    """Explode ``errors`` into one row per error, with a 1-based ``error_no``."""
    return rejected.select(key, posexplode_outer("errors")).selectExpr(
        key, "pos + 1 AS error_no", "col.*"
    )


def format_error_details() -> Column:
    """Format ``errors`` for client responses and logs, with all context values as strings."""
    return expr("""transform(errors, error -> named_struct(
               'type', error.error_type, 'loc', error.location, 'msg', error.message,
               'input', error.input, 'ctx', error.context))""")


def parse_bodies(bodies: DataFrame) -> DataFrame:
    """Parse ``body_text`` into feature columns, with null for missing or mistyped values.

    ``absent_fields`` and ``mistyped_fields`` list the affected JSON keys. Both are null unless
    the body is ``readable``, meaning it is exactly one JSON object.
    """
    keys = {field: json_key(field) for field in FEATURES}
    parsed = json_fields.with_json_object(
        bodies, "body_text", list(keys.values()), "_body"
    )
    field_paths = {field: f"_body.{key}" for field, key in keys.items()}
    categorical_columns = {
        code: expr(json_fields.json_string(field_paths[code]))
        for code in CATEGORICAL_FEATURES
    }
    raw_numeric_columns = {
        f"_{name}": expr(json_fields.type_and_text_sql(field_paths[name]))
        for name in NUMERIC_FEATURES
    }
    typed = with_columns_evaluated_once(
        with_columns_evaluated_once(parsed, categorical_columns | raw_numeric_columns),
        {
            name: expr(json_fields.lenient_integer_sql(f"_{name}"))
            for name in NUMERIC_FEATURES
        },
    )
    absent_conditions = {key: f"_body.{key} IS NULL" for key in keys.values()}
    mistyped_conditions = {
        key: f"_body.{key} IS NOT NULL AND {field} IS NULL"
        for field, key in keys.items()
    }
    is_readable = col("_body").isNotNull()
    return with_columns_evaluated_once(
        typed,
        {
            "readable": is_readable,
            "absent_fields": when(
                is_readable, matching_condition_names(absent_conditions)
            ),
            "mistyped_fields": when(
                is_readable, matching_condition_names(mistyped_conditions)
            ),
        },
    ).drop("_body", *raw_numeric_columns)


def validate_bodies(bodies: DataFrame) -> DataFrame:
    """Parse and validate request bodies, keeping ``body_text`` only for rejected rows."""
    validated = with_validation_result(parse_bodies(bodies))
    return validated.withColumn("body_text", expr("if(accepted, NULL, body_text)"))


def get_rejected_bodies(validated: DataFrame) -> DataFrame:
    """Return the rejected bodies with their raw text and ``errors``, for quarantine."""
    rejected = with_errors(validated.filter("NOT accepted"), parsed_from_json=True)
    return rejected.select("body_id", "received_at", "body_text", "errors")


def audit_as_requests(flights: DataFrame, group_column: str) -> DataFrame:
    """Validate flights as requests and count rejected, recoded and anomalous rows per group."""
    validated = with_validation_result(flights.withColumn("_group", col(group_column)))
    counts = validated.groupBy(col("_group").alias(group_column)).agg(
        count("*").alias("flight_count"),
        count("rejection").alias("rejected_count"),
        count_if("recoded").alias("recoded_count"),
        count_if(col("accepted") & is_anomalous()).alias("anomalous_count"),
    )
    return counts.withColumn("rejected_share", expr("rejected_count / flight_count"))


def _with_cleaned_codes(requests: DataFrame) -> DataFrame:
    return requests.withColumn("_plain", rules.has_plain_codes()).withColumns(
        {f"_clean_{code}": rules.normalize_code(code) for code in CATEGORICAL_FEATURES}
    )


def _build_first_error_sql(
    ordered_rules: Sequence[rules.Rule], field: str | None = None
) -> str:
    return case_when_sql(
        (rule.broken_if, _build_error_sql(rule, field)) for rule in ordered_rules
    )


def _build_error_sql(rule: rules.Rule, field: str | None = None) -> str:
    """Build the SQL for the constant fields of an error struct."""
    location = ["body", json_key(field)] if field else ["body"]
    bound = "string(NULL)" if rule.bound is None else f"'{rule.bound}'"
    context = "NULL" if rule.bound is None else f"map('{rule.bound_name}', {bound})"
    return f"""named_struct(
        'field', '{field or "body"}', 'rule', '{rule.name}', 'error_type', '{rule.error_type}',
        'location', array({", ".join(map(quoted, location))}), 'message', {quoted(rule.message)},
        'bound', {bound}, 'context', cast({context} AS map<string, string>))"""
