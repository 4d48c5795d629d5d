"""How the operators use Spark: Arrow tasks, durable intermediate tables, files written by tasks."""

import io
import itertools
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from wheelsdown.session import (
    default_settings,
    releasing_scratch,
    make_scratch_path,
    shared_folder,
)
from wheelsdown.sources import files

Batches = Iterable[pa.RecordBatch]

# The work arrays for this much text still fit into the processor's cache.
SLICE_BYTES = 2**20

_WRITE_SETTINGS = {
    # A frequent key is split even where that costs the next step a shuffle of its own.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Once a table is written, nothing will read the shuffle files behind it again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_registered_contexts = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Let executors import this library, also where it is not installed on them."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    # A library that was itself loaded from an archive has been shipped by its launcher.
    if context in _registered_contexts or not package.is_dir():
        return
    with zipfile.ZipFile(content := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    location = f"{shared_folder(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, location, content.getvalue())
    context.addPyFile(location)
    _registered_contexts.add(context)


def map_batches(rows: DataFrame, function: Callable, schema, *arguments) -> DataFrame:
    """``function(batches, *arguments)`` over each partition. It yields dicts of columns."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        return map(pa.record_batch, function(batches, *arguments))

    run.__name__ = function.__name__
    ship_library(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def save(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and go on from the files."""
    with default_settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(folder))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once into the shared folder.

    Besides cutting the lineage, this tells Spark the size of a table before it plans a join with
    it, and lets adaptive execution split the frequent keys of that join.
    """
    return save(rows, make_scratch_path(rows.sparkSession, purpose))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Stage what ``build`` returns, and remove the tables that it staged on the way."""
    folder = make_scratch_path(spark, purpose)
    with releasing_scratch(spark):
        return save(build(), folder)


def slice_by_text_bytes(
    batches: Batches, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``, plus at most one long row."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        windows = (np.cumsum(lengths) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(windows)) + 1), len(batch)]
        for start, end in itertools.pairwise(cuts):
            yield batch.slice(start, end - start)


def slice_by_row_count(batches: Batches, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def rebatch_by_key(
    batches: Batches, key: str, at_least: int = 1
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by a numeric key where it changes, after ``at_least`` rows."""
    held, count, last = [], 0, None
    for batch in filter(len, batches):
        keys, start = batch[key].to_numpy(), 0
        for change in np.flatnonzero(
            np.r_[keys[0] != last, keys[1:] != keys[:-1]]
        ).tolist():
            if count + change - start >= at_least:
                yield pa.concat_batches([*held, batch.slice(start, change - start)])
                held, count, start = [], 0, change
        held.append(batch.slice(start))
        count, last = count + len(batch) - start, keys[-1]
    if held:
        yield pa.concat_batches(held)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Rows as dicts, converted a few at a time."""
    for batch in slice_by_row_count(batches, 128):
        yield from batch.to_pylist()


def to_column_batches(
    rows: Iterable[dict], schema: pa.Schema, size: int = 256
) -> Iterator[dict]:
    """Rows as dicts of Arrow columns, ``size`` rows at a time."""
    for chunk in itertools.batched(rows, size):
        yield {f.name: pa.array([row[f.name] for row in chunk], f.type) for f in schema}


def resolve_arrow_uri(spark: SparkSession, location: str) -> str:
    """The URI under which Arrow's file systems reach a Hadoop location from inside a task."""
    return quote(files.get_qualified_uri(spark, location), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def open_file(uri: str) -> pa.NativeFile:
    system, path = FileSystem.from_uri(uri)
    return system.open_input_file(path)


@contextmanager
def committed_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """A stream whose file gets its name only once it is complete.

    Each attempt of a task writes under a temporary name of its own. Callers write the same bytes
    in every attempt, so it does not matter which of them renames last.
    """
    system, folder = FileSystem.from_uri(folder_uri)
    system.create_dir(folder)
    temporary = f"{folder}/_{name}.{uuid.uuid4().hex}.open"
    with system.open_output_stream(
        temporary, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    system.move(temporary, f"{folder}/{name}")
