"""Tests for CSV reading and writing. All malformed lines are synthetic."""

import csv
import gzip
import io
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.building import RAW_HEADER, csv_lines, make_flight, make_raw_line, table
from wheelsdown.columns import CATEGORICAL_FEATURES, PREPARED_COLUMNS, RAW_COLUMNS
from wheelsdown.errors import MissingColumnsError
from wheelsdown.functions import csv_fields
from wheelsdown.operators.csv_records import CsvFiles
from wheelsdown.session import default_settings, create_local_dataframe
from wheelsdown.sources.prepared import read_dataset, write_dataset
from wheelsdown.sources.text_lines import list_empty_files, hidden_files, read_lines

MALFORMED = "malformed"
FRAGMENTS = [*',,""\\ \t#\'aN7é', "NA", "null", "𠮷", chr(0), chr(0xFEFF), chr(0x2028)]


def random_texts(count, fragments):
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(count)]


def read_values(spark, column, tokens):
    lines = csv_lines(
        {"f": [RAW_HEADER] + [make_raw_line(**{column: token}) for token in tokens]}
    )
    records_df = (
        CsvFiles(table(spark, "csv_lines", lines), RAW_COLUMNS)
        .records()
        .orderBy("line_no")
    )
    values = [
        MALFORMED if row.malformed else row[column] for row in records_df.collect()
    ]
    return dict(zip(tokens, values, strict=True))


def test_parses_integer_fields(spark):
    equivalent_tokens = [
        "930",
        "0930",
        " 930 ",
        "+930",
        "930.",
        "930.0",
        "9.3e2",
        "9300e-1",
        '"930"',
    ]
    expected = dict.fromkeys(equivalent_tokens, 930)
    expected |= {"-2147483648": -(2**31), "2147483647": 2**31 - 1, "-0": 0, ".0e-7": 0}
    expected |= dict.fromkeys(["", '""', "NA", '"nan"', "#N/A N/A", "-1.#IND"])
    invalid_tokens = [
        "3.5",
        "2147483648",
        "1e999",
        " ",
        " NA",
        "9d",
        "0x1F",
        "1_0",
        "\t9",
        "inf",
        ".",
        "٩",
    ]
    invalid_tokens += ["500.00000000000000001", "1e-999", "93001e-2", "-2147483649"]
    expected |= dict.fromkeys(invalid_tokens, MALFORMED)
    assert read_values(spark, "distance", list(expected)) == expected


def test_parses_delays_as_floats(spark):
    expected = {
        "-.5": -0.5,
        "1e10": 1e10,
        "NaN": None,
        "NAN": MALFORMED,
        "Infinity": MALFORMED,
    }
    assert read_values(spark, "arrival_delay", list(expected)) == expected


def test_parses_categorical_codes_as_strings(spark):
    expected = {
        "007": "007",
        "1E5": "1E5",
        " NA": " NA",
        '"a,""b"': 'a,"b',
        "None": None,
    }
    assert read_values(spark, "airline", list(expected)) == expected


def test_split_fields_parses_csv_writer_output(spark):
    texts = random_texts(3000, FRAGMENTS) + ['",' * 50_000, "x" * 100_000, ""]
    records = [texts[start : start + 3] for start in range(0, len(texts), 3)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    numbered_lines = enumerate(buffer.getvalue().split("\n")[:-1])
    lines_df = create_local_dataframe(spark, numbered_lines, "no int, line string")
    fields_df = lines_df.withColumn("fields", csv_fields.split_fields("line")).select(
        "no", expr(f"transform(fields, field -> {csv_fields.unquote_sql('field')})")
    )
    assert [fields for _, fields in sorted(fields_df.collect())] == records


def test_round_trip_preserves_arbitrary_categorical_codes(spark, tmp_path):
    codes = random_texts(3000, [*FRAGMENTS, "\n", "\r", "\r\n"])
    rows = [
        make_flight(
            start, **dict(zip(CATEGORICAL_FEATURES, codes[start:])), arrival_delayed=1
        )
        for start in range(0, len(codes), 3)
    ]
    prepared_df = table(spark, "train_flights", rows + rows[:5]).select(
        *PREPARED_COLUMNS
    )
    path = tmp_path / "train.csv"
    write_dataset(prepared_df, str(path))
    assert Counter(read_dataset(spark, str(path)).collect()) == Counter(
        prepared_df.collect()
    )
    header = next(path.glob("part-*")).read_text(encoding="utf-8").split("\n")[0]
    assert header == RAW_HEADER.replace(
        "ARRIVAL_DELAY,CANCELLED,DIVERTED", "ARRIVAL_DELAYED"
    )


def test_read_dataset_raises_on_missing_columns(spark, tmp_path):
    path = tmp_path / "train.csv"
    path.write_text(f"{RAW_HEADER}\n{make_raw_line()}\n")
    with pytest.raises(MissingColumnsError, match="ARRIVAL_DELAYED"):
        read_dataset(spark, str(path))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    long_file_lines = [
        f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3000)
    ]
    input_dir = tmp_path / "é 1%"
    (input_dir / "in a+b").mkdir(parents=True)
    (input_dir / "long.csv").write_text("\n".join(long_file_lines))
    (input_dir / "in a+b" / "é[1]%20.csv").write_bytes(b"x\r\ny\r\n")
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b"z\n"))
    (input_dir / "no bytes.csv").touch()
    for name in ("_SUCCESS", "_b.csv", "in a+b/.c.csv"):
        (input_dir / name).write_text("unseen")
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = read_lines(spark, str(input_dir)).collect()
    expected = {
        "in a+b/é[1]%20.csv": ["x", "y"],
        "long.csv": long_file_lines,
        "no bytes.csv": [None],
        "packed.csv.gz": ["z"],
    }
    assert [row.asDict() for row in sorted(actual)] == csv_lines(expected)
    assert read_lines(spark, str(input_dir), ["in a+b/é[1]%20.csv"]).count() == 2
    assert read_lines(spark, str(input_dir / "packed.csv.gz")).collect() == [
        ("packed.csv.gz", 1, "z")
    ]
    assert list_empty_files(spark, str(input_dir)).collect() == [("no bytes.csv",)]
    assert hidden_files(spark, str(input_dir)).collect() == [
        ("_b.csv",),
        ("in a+b/.c.csv",),
    ]
