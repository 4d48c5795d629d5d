"""Flight column definitions and their mappings to CSV header names and JSON keys."""

FEATURES = (
    "flight_month",
    "flight_day",
    "day_of_week",
    "airline",
    "origin_airport",
    "destination_airport",
    "scheduled_departure",
    "scheduled_arrival",
    "distance",
)
CATEGORICAL_FEATURES = ("airline", "origin_airport", "destination_airport")
NUMERIC_FEATURES = tuple(
    feature for feature in FEATURES if feature not in CATEGORICAL_FEATURES
)
LABEL = "arrival_delayed"

RAW_COLUMNS = (*FEATURES, "arrival_delay", "cancelled", "diverted")
PREPARED_COLUMNS = (*FEATURES, LABEL)
SPLITS = ("train", "test")

TERM_SCHEMA = (
    "feature string, category string, weight double, center double, spread double"
)


def json_key(column: str) -> str:
    """Return the JSON request key for a column, e.g. ``month`` for ``flight_month``."""
    return column.removeprefix("flight_")


def header_name(column: str) -> str:
    """Return the CSV header name for a column, e.g. ``MONTH`` for ``flight_month``."""
    return json_key(column).upper()


def sql_type(column: str) -> str:
    if column in CATEGORICAL_FEATURES:
        return "string"
    return "double" if column == "arrival_delay" else "int"


def build_schema_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} {sql_type(column)}" for column in columns)
