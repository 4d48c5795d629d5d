"""Split CSV lines into fields and cast them to explicit types, without schema inference."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

from wheelsdown.functions.expressions import quoted

# Missing-value markers commonly written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
FIELD_AND_COMMA = r'\G("(?:[^"]++|"")*+"|[^,]*+),'
DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
NUMBER_PARTS = r"\A[ +-]*+(\d*+)\.?(\d*+)[eE]?(\S*+)"


def is_not_blank(line_col: str) -> Column:
    """Return false if the line is null, empty, or contains only spaces and tabs."""
    return coalesce(col(line_col).rlike("[^ \t]"), lit(False))


def split_fields(line_col: str) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes use a plain split."""
    return expr(f"""if(contains({line_col}, '"'),
               regexp_extract_all({line_col} || ',', {quoted(FIELD_AND_COMMA)}),
               split({line_col}, ','))""")


def unquote_sql(field: str) -> str:
    """Return SQL that strips a field's enclosing quotes and unescapes doubled quotes."""
    return f"""if(startswith({field}, '"'),
                  replace(substr({field}, 2, length({field}) - 2), '""', '"'),
                  {field})"""


def null_if_missing(text_col: str) -> Column:
    return expr(
        f"if({text_col} IN ({', '.join(map(quoted, MISSING_TOKENS))}), NULL, {text_col})"
    )


def parse_double(text_col: str) -> Column:
    """Parse a decimal string as a double. Other input gives null, even if castable (``1d``)."""
    return expr(
        f"if({text_col} RLIKE {quoted(DECIMAL_NUMBER)}, double({text_col}), NULL)"
    )


def to_exact_int(double_col: str, text_col: str) -> Column:
    """Cast the double parsed from ``text_col`` to a 32-bit integer, or null if the cast is lossy.

    A double can round away a tiny fractional part, so the original digits are checked instead:
    after applying the exponent, only zeros may follow the decimal point.
    """
    pattern = quoted(NUMBER_PARTS)
    int_part, frac_part, exponent = (
        f"regexp_extract({text_col}, {pattern}, {group})" for group in (1, 2, 3)
    )
    digit_count = f"length(trim(TRAILING '0' FROM {int_part} || {frac_part}))"
    decimal_pos = f"length({int_part}) + nvl(try_cast({exponent} AS double), 0)"
    is_integer = f"try_cast({text_col} AS int) IS NOT NULL OR {digit_count} <= greatest({decimal_pos}, 0)"
    return expr(
        f"if({double_col} IS NOT NULL AND ({is_integer}), try_cast({double_col} AS int), NULL)"
    )
