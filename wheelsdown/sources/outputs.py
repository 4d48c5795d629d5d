"""Versioned outputs with atomic commits.

Every write goes to a new numbered folder, which becomes visible only once its ``_COMMITTED``
marker exists. Readers use the latest committed version, so they see all tables of a run or none,
and a job that fails midway leaves the previous result intact. Cleanup of superseded versions is
left to the storage retention policy.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wheelsdown.session import run_concurrently, make_scratch_path
from wheelsdown.sources import files

COMMITTED_MARKER = "_COMMITTED"
WITHDRAWN_MARKER = "_WITHDRAWN"
SCHEMA_FILE = "_schema"
NUMBER_WIDTH = 19


@dataclass(frozen=True)
class Output:
    """A versioned output location. Supports only one writer at a time."""

    spark: SparkSession
    location: str
    _own_folders: list[str] = field(
        default_factory=list, init=False, compare=False, repr=False
    )

    @property
    def checkpoint_location(self) -> str:
        return f"{self.location}/checkpoint"

    def is_streamed(self) -> bool:
        return files.exists(self.spark, self.checkpoint_location)

    def versions(self) -> list[str]:
        """Return the version folders committed since the last withdrawal, oldest first."""
        folders = []
        for marker in self._markers("*"):
            folder, marker_name = marker.rsplit("/", 1)
            if marker_name == WITHDRAWN_MARKER:
                folders.clear()
            else:
                folders.append(folder)
        return folders

    def version(self, number: int) -> str | None:
        markers = self._markers(f"{number:0{NUMBER_WIDTH}d}-*")
        return markers[0].rsplit("/", 1)[0] if markers else None

    def exists(self) -> bool:
        return bool(self.versions())

    def current(self) -> str:
        return self._required_versions()[-1]

    def last_number(self) -> int:
        """Return the highest version number, including withdrawn ones, or 0 for a new output."""
        markers = self._markers("*")
        return int(markers[-1].split("/")[-2][:NUMBER_WIDTH]) if markers else 0

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[str]:
        """Yield a new version folder and commit it if the context exits without error."""
        folder = self._fresh_folder(number)
        self._own_folders.append(folder)
        yield folder
        files.write_text(self.spark, f"{folder}/{COMMITTED_MARKER}", "")

    def replace(self, tables: Mapping[str, DataFrame]) -> "Output":
        """Write ``tables`` and commit them as the current version."""
        with self.new_version() as folder:
            write_tables(folder, tables)
        return self

    def withdraw(self) -> None:
        """Make the output appear empty to readers until the next write.

        Versions written through this instance are deleted. Versions owned by other runs are
        only hidden by a tombstone marker.
        """
        if self.exists():
            files.write_text(
                self.spark, f"{self._fresh_folder(None)}/{WITHDRAWN_MARKER}", ""
            )
        while self._own_folders:
            fs, path = files.resolve_hadoop_path(self.spark, self._own_folders.pop())
            fs.delete(path, True)

    def read(self, table_name: str) -> DataFrame:
        return self._read(table_name, [self.current()])

    def read_all(self, table_name: str) -> DataFrame:
        """Read a table across all versions, for streams that commit one version per batch."""
        return self._read(table_name, self._required_versions())

    def _read(self, table_name: str, folders: list[str]) -> DataFrame:
        paths = [f"{folder}/{table_name}" for folder in folders]
        if table_name.endswith(".log"):
            return self.spark.read.text(paths)
        if table_name.endswith(".json"):
            schema = StructType.fromJson(
                files.read_json(self.spark, f"{paths[-1]}/{SCHEMA_FILE}")
            )
            return self.spark.read.json(paths, schema, mode="FAILFAST")
        return self.spark.read.parquet(*paths)

    def _required_versions(self) -> list[str]:
        folders = self.versions()
        if not folders:
            raise FileNotFoundError(f"Nothing has been written to {self.location}")
        return folders

    def _markers(self, folder_glob: str) -> list[str]:
        return files.glob_paths(
            self.spark,
            f"{self.location}/{folder_glob}/{{{COMMITTED_MARKER},{WITHDRAWN_MARKER}}}",
        )

    def _fresh_folder(self, number: int | None) -> str:
        number = self.last_number() + 1 if number is None else number
        return f"{self.location}/{number:0{NUMBER_WIDTH}d}-{uuid.uuid4().hex[:8]}"


def create_scratch_output(spark: SparkSession, prefix: str) -> Output:
    return Output(spark, make_scratch_path(spark, prefix))


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Write tables concurrently, choosing the format by name suffix and defaulting to Parquet.

    A ``.json`` table is written as JSON Lines, and a single-column ``.log`` table as text.
    """
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> None:
        path, df = f"{folder}/{name}", tables[name]
        if name.endswith(".json"):
            df.write.json(path, ignoreNullFields=False)
            files.write_json(spark, f"{path}/{SCHEMA_FILE}", df.schema.jsonValue())
        elif name.endswith(".log"):
            df.write.text(path)
        else:
            df.write.parquet(path)

    run_concurrently(spark, write_table, tables)
