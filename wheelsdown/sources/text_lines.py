"""Read text files as a DataFrame of numbered lines."""

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from wheelsdown.operators.lookup import join_lookup, estimate_size_bytes
from wheelsdown.session import checkpoint, create_local_dataframe, stage
from wheelsdown.sources import files


def read_lines(
    spark: SparkSession, location: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read a file, or a folder recursively, as ``file_name``, ``line_no`` and ``line_text``.

    Names are relative to the folder, and ``file_names`` restricts the read to those files. An
    empty file yields one row with null text. Large files are read in parallel blocks, so a line's
    number is its position within its block plus the line count of the preceding blocks.
    """
    paths = (
        [location]
        if file_names is None
        else [f"{location}/{files.escape_glob(name)}" for name in file_names]
    )
    text_df = spark.read.option("recursiveFileLookup", True).text(paths)
    lines_df = stage(
        text_df.select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        ),
        "lines",
    )
    root = files.get_folder_path(spark, location)
    cumulative_window = Window.partitionBy("uri").orderBy("block")
    offsets_df = checkpoint(
        lines_df.groupBy("uri", "block")
        .agg(
            (F.sum(count("*")).over(cumulative_window) - F.max("serial")).alias("shift")
        )
        .select("*", _build_file_name_column("uri", root))
    )
    joined_df = join_lookup(
        lines_df, offsets_df, ["uri", "block"], estimate_size_bytes(offsets_df), "inner"
    )
    empty_files_df = _list_input_files(text_df, root).join(
        offsets_df, "file_name", "left_anti"
    )
    return joined_df.selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    ).union(empty_files_df.selectExpr("file_name", "1L", "string(NULL)"))


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each zero-byte file, which Spark lists but reads no rows from."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    root = files.get_folder_path(spark, folder)
    non_empty_df = files_df.select(_build_file_name_column("_metadata.file_path", root))
    return _list_input_files(files_df, root).join(
        non_empty_df, "file_name", "left_anti"
    )


def hidden_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``file_name`` of each hidden file or folder that ``read_lines`` skips."""
    names = [(name,) for name in files.list_hidden_entries(spark, location)]
    return create_local_dataframe(spark, names, "file_name string")


def get_relative_name(uri: str, root: str) -> str:
    return unquote(urlsplit(uri).path)[len(root) + 1 :]


def _build_file_name_column(uri_column: str, root: str) -> Column:
    path_expr = f"url_decode(replace(parse_url({uri_column}, 'PATH'), '+', '%2B'))"
    return expr(f"substr({path_expr}, {len(root) + 2}) AS file_name")


def _list_input_files(df: DataFrame, root: str) -> DataFrame:
    names = [(get_relative_name(uri, root),) for uri in df.inputFiles()]
    return create_local_dataframe(df.sparkSession, names, "file_name string")
