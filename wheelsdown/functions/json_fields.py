"""Strictly parse untrusted JSON, preserving the JSON type of every value.

Values remain variants until explicitly converted, so ``"7"``, ``7``, ``null`` and a missing
key are distinguishable. The converters take and return SQL expression strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wheelsdown.functions.expressions import quoted, with_columns_evaluated_once

INTEGER_PATTERN = r"\A *+([+-]?\d++)(?:\.0++)? *+\z"


def with_json_object(
    df: DataFrame, json_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, a struct with one variant field per key.

    The struct is null unless the input is exactly one JSON object. Spark's parser ignores
    anything after the first value, so to detect trailing content the input is wrapped in an
    array with its own hash: the hash is the second element only if the input is a single value.

    For duplicate keys, the last value is kept. Spark only supports this through a session
    config, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = f"xxhash64({json_col})"
    # Failed parses are slow, so skip input that cannot be an object.
    may_be_object = rf"{json_col} RLIKE r'\A\s*\{{'"
    pair_sql = f"try_parse_json(if({may_be_object}, '[' || {json_col} || ',' || {sentinel} || ']', NULL))"
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)
    object_sql = f"""if(try_variant_get(_pair, '$[1]', 'bigint') = {sentinel},
                   try_variant_get(_pair, '$[0]', 'struct<{fields_ddl}>'), NULL)"""
    parsed_df = df.withColumn("_pair", expr(pair_sql))
    return with_columns_evaluated_once(parsed_df, {output_col: expr(object_sql)}).drop(
        "_pair"
    )


def _variant_type_sql(value: str) -> str:
    return f"schema_of_variant({value})"


def json_string(value: str) -> str:
    return f"if({_variant_type_sql(value)} = 'STRING', string({value}), NULL)"


def json_int(value: str) -> str:
    """Return SQL that extracts a 32-bit integer, accepting ``500``, ``500.0`` or ``5e2``."""
    return f"if({json_number(value)} % 1 = 0, try_cast({value} AS int), NULL)"


def json_number(value: str) -> str:
    base_type = f"substring_index({_variant_type_sql(value)}, '(', 1)"
    return f"if({base_type} IN ('BIGINT', 'DECIMAL', 'DOUBLE'), double({value}), NULL)"


def json_list(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"


def json_strings(value: str) -> str:
    """Return SQL that extracts an array of nullable strings, or null for any other type."""
    is_string_array = f"{_variant_type_sql(value)} IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
    return f"if({is_string_array}, try_cast({value} AS array<string>), NULL)"


def type_and_text_sql(value: str) -> str:
    return f"named_struct('kind', {_variant_type_sql(value)}, 'text', string({value}))"


def lenient_integer_sql(value: str) -> str:
    """Return SQL that coerces ``6``, ``6.0``, ``" 6 "``, ``"6.0"`` or a boolean to a bigint.

    Values that cannot be coerced become null. ``value`` is a column built by
    ``type_and_text_sql``. Operating directly on the variant would generate a method too large
    for the JVM to compile.
    """
    text_col = f"{value}.text"
    return f"""try_cast(CASE {value}.kind
        WHEN 'BIGINT' THEN {text_col}
        WHEN 'BOOLEAN' THEN if({text_col} = 'true', '1', '0')
        WHEN 'DOUBLE' THEN if(double({text_col}) % 1 = 0, printf('%.0f', double({text_col})), NULL)
        ELSE regexp_extract({text_col}, {quoted(INTEGER_PATTERN)})
    END AS bigint)"""
