"""Parse typed records from CSV files whose column order may vary between files.

Spark's CSV reader applies one column order to all files and silently converts bad values to null.
Parsing raw lines (``file_name``, ``line_no``, ``line_text``) lets each file use its own header and
preserves the file name and line number of every malformed record. Lines are never shuffled by
file: headers are extracted with a map-side aggregation and joined back, so a single large file
can be parsed by many tasks.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    when,
)

from wheelsdown.columns import (
    CATEGORICAL_FEATURES,
    LABEL,
    PREPARED_COLUMNS,
    SPLITS,
    header_name,
    sql_type,
)
from wheelsdown.functions import csv_fields
from wheelsdown.functions.expressions import (
    matching_condition_names,
    with_columns_evaluated_once,
)
from wheelsdown.operators.lookup import join_lookup, estimate_size_bytes
from wheelsdown.operators.ordering import with_running_totals
from wheelsdown.operators.selection import build_top_n_filter
from wheelsdown.session import checkpoint

BATCH_FILE_PATTERN = r"\Aprocessed/([^/]+)/(train|test)\.csv\z"


def parse_file_headers(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Parse each file's header (its first non-blank line) and return one row per file.

    ``positions`` holds the 1-based field index of each of ``columns``, or 0 for those listed in
    ``missing_columns``. ``header_line`` is null if the file has no non-blank lines.
    """
    content_line = when(csv_fields.is_not_blank("line_text"), col("line_no"))
    headers = (
        lines.withColumn("content_line", content_line)
        .groupBy("file_name")
        .agg(
            F.min("content_line").alias("header_line"),
            regexp_replace(min_by("line_text", "content_line"), "^\ufeff", "").alias(
                "header"
            ),
            greatest(count("content_line") - 1, lit(0)).alias("record_count"),
        )
        .withColumn("names", csv_fields.split_fields("nvl(header, '')"))
        .withColumn(
            "names", expr(f"transform(names, name -> {csv_fields.unquote_sql('name')})")
        )
    )
    required_names = [header_name(column) for column in columns]
    positions = ", ".join(
        f"int(array_position(names, '{name}'))" for name in required_names
    )
    missing_columns = matching_condition_names(
        {
            name: f"NOT array_contains(names, '{name}')"
            for name in sorted(required_names)
        }
    )
    return headers.select(
        "file_name",
        "header_line",
        "record_count",
        expr(f"array({positions})").alias("positions"),
        missing_columns.alias("missing_columns"),
    ).withColumn("complete", size("missing_columns") == 0)


@dataclass(frozen=True)
class CsvFiles:
    """CSV files represented as a DataFrame of lines, along with their required ``columns``."""

    lines: DataFrame
    columns: tuple[str, ...]

    @cached_property
    def headers(self) -> DataFrame:
        return checkpoint(parse_file_headers(self.lines, self.columns))

    def incomplete(self) -> DataFrame:
        return self.headers.filter("NOT complete").select(
            "file_name", "missing_columns"
        )

    def records(self, limit: int | None = None) -> DataFrame:
        """Parse records from the files that have all required columns.

        If ``limit`` is set, return only the first ``limit`` records by file name and line number.
        Missing and malformed fields are null. Malformed fields are listed in ``malformed_columns``,
        and only malformed records retain their ``line_text``.
        """
        layouts = self.headers.filter("complete").select(
            "file_name", "header_line", "positions"
        )
        lines = self.lines.filter(csv_fields.is_not_blank("line_text"))
        lines = join_lookup(
            lines, layouts, ["file_name"], estimate_size_bytes(layouts), "inner"
        )
        lines = lines.filter("line_no > header_line")
        if limit is not None:
            lines = lines.filter(self._among_first(lines, limit))
        return self._typed(lines)

    def _typed(self, lines: DataFrame) -> DataFrame:
        columns = self.columns
        numeric_columns = [
            column for column in columns if column not in CATEGORICAL_FEATURES
        ]
        tokenized = with_columns_evaluated_once(
            lines, {"fields": csv_fields.split_fields("line_text")}
        )
        string_fields = tokenized.selectExpr(
            "file_name",
            "line_no",
            "line_text",
            *[
                f"get(fields, positions[{i}] - 1) AS _{name}"
                for i, name in enumerate(columns)
            ],
        ).withColumns(
            {f"_{name}": expr(csv_fields.unquote_sql(f"_{name}")) for name in columns}
        )
        string_fields = with_columns_evaluated_once(
            string_fields,
            {name: csv_fields.null_if_missing(f"_{name}") for name in columns},
        )
        parsed = with_columns_evaluated_once(
            string_fields,
            {
                f"_number_{name}": csv_fields.parse_double(name)
                for name in numeric_columns
            },
        )
        parsed = parsed.withColumns(
            {
                f"_number_{name}": csv_fields.to_exact_int(f"_number_{name}", name)
                for name in numeric_columns
                if sql_type(name) == "int"
            }
        )
        malformed_conditions = {
            header_name(name): f"{name} IS NOT NULL AND _number_{name} IS NULL"
            for name in numeric_columns
        }
        validated = with_columns_evaluated_once(
            parsed,
            {"malformed_columns": matching_condition_names(malformed_conditions)},
        )
        return validated.selectExpr(
            "file_name",
            "line_no",
            *[
                f"_number_{name} AS {name}" if name in numeric_columns else name
                for name in columns
            ],
            "malformed_columns",
            "size(malformed_columns) > 0 AS malformed",
            "if(size(malformed_columns) > 0, line_text, NULL) AS line_text",
        )

    def _among_first(self, records: DataFrame, limit: int) -> Column:
        record_counts = self.headers.filter("complete").select(
            "file_name", "record_count"
        )
        running = with_running_totals(
            record_counts, [], ["file_name"], {"reached": "record_count"}
        )
        last_file = running.filter(col("reached") >= limit).orderBy("file_name").first()
        if last_file is None:
            return lit(True)
        in_last_file = col("file_name") == last_file.file_name
        remaining = limit - (last_file.reached - last_file.record_count)
        within_limit = build_top_n_filter(
            records.filter(in_last_file), ["line_no"], remaining
        )
        return (col("file_name") < last_file.file_name) | (in_last_file & within_limit)


def malformed_records(records: DataFrame) -> DataFrame:
    """Return malformed records for quarantine, with their location, bad columns and raw text."""
    return records.filter("malformed").select(
        "file_name", "line_no", "malformed_columns", "line_text"
    )


def is_valid_prepared_record() -> Column:
    """Check that a record has all features and a label of 0 or 1. The result is never null."""
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in PREPARED_COLUMNS)
    return expr(f"{all_not_null} AND {LABEL} IN (0, 1)")


def profile_fields(files: CsvFiles) -> DataFrame:
    """Count missing and malformed values per file and required column."""
    column_stats = [
        f"""struct('{header}' AS column_name, count_if({name} IS NULL) AS nulls,
                   count_if(array_contains(malformed_columns, '{header}')) AS malformed_count)"""
        for name, header in zip(files.columns, map(header_name, files.columns))
    ]
    file_stats = (
        files.records()
        .groupBy("file_name")
        .agg(
            count("*").alias("record_count"),
            expr(f"array({', '.join(column_stats)}) AS cells"),
        )
    )
    return file_stats.select("*", inline("cells")).selectExpr(
        "file_name",
        "column_name",
        "record_count",
        "nulls - malformed_count AS missing_count",
        "malformed_count",
    )


def validate_file_headers(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Report whether each file has a header with all required columns."""
    status = (
        when(col("header_line").isNull(), "empty")
        .when(col("complete"), "ok")
        .otherwise("missing_columns")
    )
    return parse_file_headers(lines, columns).select(
        "file_name", status.alias("status"), "missing_columns", "record_count"
    )


def extract_batch_name() -> Column:
    return regexp_extract("file_name", BATCH_FILE_PATTERN, 1).alias("batch")


def filter_batch_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines from files named ``processed/<batch>/train.csv`` or ``test.csv``."""
    file_name = col("file_name")
    return lines.filter(
        file_name.startswith("processed/") & file_name.rlike(BATCH_FILE_PATTERN)
    )


def validate_batches(lines: DataFrame) -> DataFrame:
    """Report whether each prepared batch has non-empty train and test files with all columns."""
    split = regexp_extract("file_name", BATCH_FILE_PATTERN, 2).alias("split")
    headers = parse_file_headers(filter_batch_lines(lines), PREPARED_COLUMNS)
    return validate_split_headers(headers.select("*", extract_batch_name(), split))


def validate_split_headers(headers: DataFrame) -> DataFrame:
    """Run the ``validate_batches`` checks on the output of ``parse_file_headers``.

    ``headers`` must also have ``batch`` and ``split`` columns. A split may span multiple files.
    """
    split_stats = headers.groupBy("batch", "split").agg(
        expr(
            "sort_array(array_distinct(flatten(collect_set(missing_columns)))) missing_columns"
        ),
        F.sum("record_count").alias("record_count"),
    )
    status = (
        when(size("missing_columns") > 0, "missing_columns")
        .when(col("record_count") == 0, "empty")
        .otherwise("ok")
    )
    result = struct(status.alias("status"), "missing_columns", "record_count")
    missing_file = expr(
        "struct('missing_file' AS status, array() AS missing_columns, 0L AS record_count)"
    )

    def get_split_result(split: str) -> Column:
        return coalesce(F.max(when(col("split") == split, result)), missing_file).alias(
            split
        )

    return (
        split_stats.groupBy("batch")
        .agg(*map(get_split_result, SPLITS))
        .withColumn("batch_passed", expr("train.status = 'ok' AND test.status = 'ok'"))
        .unpivot(["batch", "batch_passed"], list(SPLITS), "split", "verdict")
        .select("batch", "split", "verdict.*", "batch_passed")
    )
