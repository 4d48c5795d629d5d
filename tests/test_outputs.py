"""Tests that outputs are replaced atomically and that a run deletes only its own files."""

import pytest

from wheelsdown.session import (
    releasing_scratch,
    make_scratch_path,
    shared_folder,
    stage,
)
from wheelsdown.sources import files
from wheelsdown.sources.outputs import Output


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = Output(spark, str(tmp_path)).replace(
        {"a": spark.range(1), "b.json": spark.range(2)}
    )
    failing_df = spark.sql("SELECT int(raise_error('broken')) AS id")
    with pytest.raises(Exception, match="broken"):
        output.replace({"a": spark.range(5), "b.json": failing_df})
    assert (output.read("a").count(), output.read("b.json").count()) == (1, 2)
    assert output.replace({"a": spark.range(3)}).read("a").count() == 3


def test_withdraw_hides_versions_from_other_runs_without_deleting_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("someone else's")
    Output(spark, str(tmp_path)).replace({"a": spark.range(1)})
    output = Output(spark, str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    output.withdraw()
    with pytest.raises(FileNotFoundError):
        output.read("a")
    assert output.replace({"a": spark.range(2)}).read_all("a").count() == 2
    assert paths_before < set(tmp_path.rglob("*"))


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = make_scratch_path(spark, "x")
    second_path = make_scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(shared_folder(spark))


def test_releasing_scratch_deletes_only_its_own_staged_files_on_error(spark):
    outer_df = stage(spark.range(2), "earlier")
    with pytest.raises(ZeroDivisionError), releasing_scratch(spark):
        inner_paths = stage(spark.range(2), "inside").inputFiles()
        raise ZeroDivisionError
    assert outer_df.count() == 2 and not any(
        files.exists(spark, path) for path in inner_paths
    )
