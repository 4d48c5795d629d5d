"""Column expressions shared across operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def words(value: Column) -> Column:
    return regexp_extract_all(value, lit(WORD_PATTERN), 0)


def ascii_lower(value: Column) -> Column:
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits. Collisions are negligible even for trillions of texts."""
    return unhex(substring(sha2(value, 256), 1, 32))


def text_key() -> Column:
    """Return a content hash shared by all exact duplicates of a text."""
    return fingerprint(text()).alias("text_key")


def row_key() -> Column:
    """Return a hash of ID and text, so duplicate texts with different IDs spread across tasks."""
    return fingerprint(concat(format_string("%s:", doc_id()), text())).alias("row_key")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, **updates: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing those given in ``updates``."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def hash_sample(rows: DataFrame, key: Column, expected_rows: int) -> DataFrame:
    """Deterministically sample about ``expected_rows`` rows by key, regardless of partitioning."""
    num_buckets = max(1, -(-rows.count() // expected_rows))
    return rows.filter(pmod(xxhash64(key), lit(num_buckets)) == 0)
